-- Events delivered more than once.
SELECT session_id, transaction_id, time_stamp, body_message, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM log_lines GROUP BY session_id, transaction_id, time_stamp, body_message HAVING count(*) > 1
