-- Each valid trade with the previous trade of its account and symbol, across days.
WITH v AS (
  SELECT account_id, symbol, lower(trim(side)) AS side, qty, "timestamp"
  FROM trades
  WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND "timestamp" IS NOT NULL
    AND lower(trim(side)) IN ('buy', 'sell')
), p AS (
  SELECT *, coalesce(lag(side) OVER w, side) AS previous_side,
            coalesce(lag("timestamp") OVER w, "timestamp") AS previous_timestamp
  FROM v
  WINDOW w AS (PARTITION BY account_id, symbol ORDER BY "timestamp", side, qty NULLS FIRST)
)
SELECT account_id, symbol, side, qty, "timestamp", previous_side, previous_timestamp,
       CAST("timestamp" AS DATE) AS trade_date, CAST(previous_timestamp AS DATE) AS previous_date,
       CAST(CASE WHEN side <> previous_side AND CAST("timestamp" AS DATE) = CAST(previous_timestamp AS DATE)
                 THEN 1 ELSE 0 END AS INTEGER) AS pair_flag
FROM p
