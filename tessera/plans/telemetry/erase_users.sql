-- Silver events: lines with a client-format time and a complete body,
-- deduplicated on session, transaction, time text and body, each in its
-- earliest delivery hour, with the body's fields as columns.
WITH dedup AS (
  SELECT session_id, transaction_id, time_stamp, body_message, min(TRY_CAST(regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 1) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 2) || '-' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 3) || ' ' || regexp_extract(file_path, '(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]*$', 4) || ':00:00+00' AS TIMESTAMPTZ)) AS folder_hour
  FROM log_lines
  WHERE (CASE WHEN regexp_matches(time_stamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?\+0000$') THEN coalesce(try_strptime(time_stamp, '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(time_stamp, '%Y-%m-%dT%H:%M:%S%z')) END) IS NOT NULL
    AND regexp_matches(trim(body_message), '^\{\s*''Name''\s*:\s*(?:''[^'']*''\s*|[^,}'']*)(?:,\s*''[^'']*''\s*:\s*(?:''[^'']*''\s*|[^,}'']*))*\}$')
  GROUP BY session_id, transaction_id, time_stamp, body_message
), events AS (
  SELECT TRY_CAST(CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''UserId''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''UserId''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''UserId''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''UserId''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END AS BIGINT) AS user_id,
         CASE WHEN regexp_matches(time_stamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?\+0000$') THEN coalesce(try_strptime(time_stamp, '%Y-%m-%dT%H:%M:%S.%g%z'), try_strptime(time_stamp, '%Y-%m-%dT%H:%M:%S%z')) END AS ts,
         session_id,
         CASE WHEN regexp_matches(transaction_id, '^[0-9]+$') THEN TRY_CAST(transaction_id AS BIGINT) END AS seq,
         CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''Name''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''Name''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''Name''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''Name''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END AS event_name,
         CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''Version''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''Version''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''Version''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''Version''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END AS version,
         CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''Device''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''Device''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''Device''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''Device''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END AS device,
         CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''Feature''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''Feature''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''Feature''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''Feature''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END AS feature,
         CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''Experiment''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''Experiment''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''Experiment''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''Experiment''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END AS experiment,
         CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''Variant''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''Variant''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''Variant''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''Variant''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END AS variant,
         CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''InstallSource''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''InstallSource''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''InstallSource''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''InstallSource''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END AS install_source,
         CAST(folder_hour AS DATE) AS p_ingest_date_utc,
         CAST(hour(folder_hour) AS INTEGER) AS p_ingest_hour_utc,
         CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''Kind''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''Kind''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''Kind''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''Kind''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END AS kind,
         CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''TargetVersion''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''TargetVersion''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''TargetVersion''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''TargetVersion''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END AS target_version,
         CASE WHEN NOT regexp_matches(body_message, '[{,]\s*''Severity''\s*:\s*(''[^'']*''|[^,}'']*)') THEN NULL WHEN starts_with(regexp_extract(body_message, '[{,]\s*''Severity''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '''') THEN regexp_extract(regexp_extract(body_message, '[{,]\s*''Severity''\s*:\s*(''[^'']*''|[^,}'']*)', 1), '^''([^'']*)''', 1) ELSE trim(regexp_extract(body_message, '[{,]\s*''Severity''\s*:\s*(''[^'']*''|[^,}'']*)', 1)) END AS severity,
         transaction_id, time_stamp, body_message
  FROM dedup
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ts
                               ORDER BY seq DESC NULLS LAST, list_transform(string_split(version, '.'), lambda p: TRY_CAST(p AS INTEGER)) DESC, version DESC) AS rn
  FROM events
  WHERE event_name = 'SoftwareVersion' AND user_id IS NOT NULL AND version IS NOT NULL
), reports AS (
  -- one counting report per user and instant: highest transaction number, then highest version
  SELECT user_id, ts, version, device, seq FROM ranked WHERE rn = 1
)
SELECT user_id, ts, session_id, seq, event_name, version, device, feature, experiment, variant,
       install_source, p_ingest_date_utc, p_ingest_hour_utc
FROM events
WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM erasure_requests WHERE user_id IS NOT NULL)
