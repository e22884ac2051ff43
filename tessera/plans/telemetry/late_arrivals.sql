-- Lines delivered in a folder hour after their event hour.
WITH l AS (SELECT date_trunc('hour', CASE WHEN regexp_matches(time_stamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?\+0000$') THEN coalesce(try_strptime(time_stamp, '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(time_stamp, '%Y-%m-%dT%H:%M:%S%z')) END) AS event_hour, TRY_CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 1) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 2) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 3) || ' ' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 4) || ':00:00+00' AS TIMESTAMPTZ) AS folder_hour FROM log_lines)
SELECT event_hour, folder_hour, CAST((epoch(folder_hour) - epoch(event_hour)) / 3600 AS INTEGER) AS delay_hours,
       CAST(count(*) AS BIGINT) AS lines
FROM l WHERE folder_hour > event_hour GROUP BY event_hour, folder_hour
