-- Lines delivered in folders dated 2024-03-05 to 2024-03-06 inclusive.
WITH l AS (SELECT *, TRY_CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 1) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 2) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 3) || ' ' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 4) || ':00:00+00' AS TIMESTAMPTZ) AS fh FROM log_lines)
SELECT file_path, CAST(fh AS DATE) AS p_ingest_date_utc, CAST(hour(fh) AS INTEGER) AS p_ingest_hour_utc,
       category, time_stamp, service_name, session_id, transaction_id, body_message
FROM l WHERE CAST(fh AS DATE) BETWEEN DATE '2024-03-05' AND DATE '2024-03-06'
