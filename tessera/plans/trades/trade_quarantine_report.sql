-- Rows that cannot be counted, per calendar day and broken rule.
WITH broken AS (
  SELECT CAST("timestamp" AS DATE) AS trade_date,
         unnest(list_filter([CASE WHEN account_id IS NULL THEN 'null_account' END,
                      CASE WHEN symbol IS NULL THEN 'null_symbol' END,
                             CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' END,
                             CASE WHEN side IS NULL OR lower(trim(side)) NOT IN ('buy', 'sell') THEN 'bad_side' END], lambda x: x IS NOT NULL)) AS reason
  FROM trades
)
SELECT trade_date, reason, CAST(count(*) AS BIGINT) AS rows FROM broken GROUP BY trade_date, reason
