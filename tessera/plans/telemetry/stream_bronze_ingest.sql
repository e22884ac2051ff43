-- Every delivered line typed as bronze, partitioned by its delivery folder.
SELECT category, body_message, session_id AS title_session_id, transaction_id AS title_transaction_id,
       service_name,
       CASE WHEN regexp_matches(trim(body_message), '^\{\s*''Name''\s*:\s*(?:''[^'']*''\s*|[^,}'']*)(?:,\s*''[^'']*''\s*:\s*(?:''[^'']*''\s*|[^,}'']*))*\}$') THEN CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''Name''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''Name''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''Name''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''Name''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END END AS event_name,
       CASE WHEN regexp_matches(time_stamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?\+0000$') THEN coalesce(try_strptime(time_stamp, '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(time_stamp, '%Y-%m-%dT%H:%M:%S%z')) END AS event_timestamp_utc,
       file_path AS file_name,
       CAST(TRY_CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 1) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 2) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 3) || ' ' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 4) || ':00:00+00' AS TIMESTAMPTZ) AS DATE) AS p_ingest_date_utc,
       CAST(hour(TRY_CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 1) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 2) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 3) || ' ' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 4) || ':00:00+00' AS TIMESTAMPTZ)) AS INTEGER) AS p_ingest_hour_utc
FROM log_lines
