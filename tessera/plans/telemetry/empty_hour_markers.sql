-- Hours of 2024-03-01 00 .. 2024-03-28 23 whose delivery folder holds no line.
WITH present AS (SELECT DISTINCT TRY_CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 1) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 2) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 3) || ' ' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 4) || ':00:00+00' AS TIMESTAMPTZ) AS fh FROM log_lines),
hours AS (SELECT h FROM range(TIMESTAMPTZ '2024-03-01 00:00:00+00', TIMESTAMPTZ '2024-03-29 00:00:00+00', INTERVAL 1 HOUR) t(h))
SELECT CAST(h AS DATE) AS p_ingest_date_utc, CAST(hour(h) AS INTEGER) AS p_ingest_hour_utc
FROM hours WHERE h NOT IN (SELECT fh FROM present WHERE fh IS NOT NULL)
