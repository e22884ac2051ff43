-- Accounts whose first-flip and greedy totals differ.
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
), runs AS (
  SELECT *, sum(1 - pair_flag) OVER (PARTITION BY account_id, symbol, trade_date
                                     ORDER BY "timestamp", side, qty NULLS FIRST, pair_flag DESC
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM f
), lengths AS (
  SELECT account_id, symbol, trade_date, run_id, sum(pair_flag) AS flips
  FROM runs GROUP BY account_id, symbol, trade_date, run_id
), totals AS (
  SELECT account_id,
         CAST(sum(CASE WHEN flips > 0 THEN 1 ELSE 0 END) AS BIGINT) AS first_flip,
         CAST(sum(CAST(ceil(flips / 2.0) AS BIGINT)) AS BIGINT) AS greedy
  FROM lengths GROUP BY account_id
)
SELECT account_id, first_flip, greedy, greedy - first_flip AS difference
FROM totals WHERE greedy <> first_flip
