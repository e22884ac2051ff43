-- First-flip day trades per account: a flip (side change within account,
-- symbol and day) counts when the trade before it is not a flip.
WITH v AS (
  SELECT account_id, symbol, lower(trim(side)) AS side, qty, "timestamp",
         CAST("timestamp" AS DATE) AS trade_date
  FROM trades
  WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND "timestamp" IS NOT NULL
    AND lower(trim(side)) IN ('buy', 'sell')
), f AS (
  SELECT *, CASE WHEN lag(side) OVER w IS NOT NULL AND lag(side) OVER w <> side THEN 1 ELSE 0 END AS pair_flag
  FROM v
  WINDOW w AS (PARTITION BY account_id, symbol, trade_date ORDER BY "timestamp", side, qty NULLS FIRST)
), m AS (
  SELECT *, coalesce(lag(pair_flag) OVER w, 0) AS previous_pair_flag
  FROM f
  WINDOW w AS (PARTITION BY account_id, symbol, trade_date ORDER BY "timestamp", side, qty NULLS FIRST, pair_flag DESC)
)
SELECT account_id,
       CAST(sum(CASE WHEN pair_flag = 1 AND previous_pair_flag = 0 THEN 1 ELSE 0 END) AS BIGINT) AS total_day_trades
FROM m
GROUP BY account_id
