-- Row-level greedy marks: within each run of consecutive flips the 1st, 3rd, 5th ... flip is marked.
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
), positioned AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, symbol, trade_date, run_id
                               ORDER BY "timestamp", side, qty NULLS FIRST, pair_flag DESC) - 1 AS pos
  FROM runs
)
SELECT account_id, symbol, side, qty, "timestamp", trade_date,
       CAST(CASE WHEN pos % 2 = 1 THEN 1 ELSE 0 END AS INTEGER) AS day_trades
FROM positioned
