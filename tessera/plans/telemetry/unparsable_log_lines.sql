-- Lines whose time or body cannot be parsed.
WITH l AS (
  SELECT file_path, session_id, transaction_id, time_stamp, body_message,
         (CASE WHEN regexp_matches(time_stamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?\+0000$') THEN coalesce(try_strptime(time_stamp, '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(time_stamp, '%Y-%m-%dT%H:%M:%S%z')) END) IS NULL AS bad_time,
         NOT coalesce(regexp_matches(trim(body_message), '^\{\s*''Name''\s*:\s*(?:''[^'']*''\s*|[^,}'']*)(?:,\s*''[^'']*''\s*:\s*(?:''[^'']*''\s*|[^,}'']*))*\}$'), false) AS bad_body
  FROM log_lines
)
SELECT file_path, session_id, transaction_id, time_stamp, body_message,
       CASE WHEN bad_time AND bad_body THEN 'both' WHEN bad_time THEN 'bad_time' ELSE 'bad_body' END AS reason
FROM l WHERE bad_time OR bad_body
