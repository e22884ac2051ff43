-- Accounts with four or more first-flip day trades within five successive trading days.
WITH valid AS (
  SELECT account_id, symbol, "timestamp" AS ts, lower(trim(side)) AS side, CAST("timestamp" AS DATE) AS day FROM trades
  WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND "timestamp" IS NOT NULL AND lower(trim(side)) IN ('buy', 'sell')
), flips AS (
  SELECT *, coalesce(CAST(side <> lag(side) OVER w AS INT), 0) AS flip FROM valid
  WINDOW w AS (PARTITION BY account_id, symbol, day ORDER BY ts, side)
), marks AS (
  SELECT *, CAST(flip = 1 AND coalesce(lag(flip) OVER w, 0) = 0 AS INT) AS mark FROM flips
  WINDOW w AS (PARTITION BY account_id, symbol, day ORDER BY ts, side)
), days AS (
  SELECT day, row_number() OVER (ORDER BY day) AS day_no FROM (SELECT DISTINCT day FROM valid)
), daily AS (
  SELECT account_id, day_no, sum(mark) AS n FROM marks JOIN days USING (day) GROUP BY ALL
), totals AS (
  SELECT a.account_id, d.day, sum(a.n) AS total FROM daily a JOIN days d ON a.day_no BETWEEN d.day_no - 4 AND d.day_no GROUP BY ALL
)
SELECT account_id, min(day) FILTER (total >= 4) AS flagged_on, CAST(max(total) AS BIGINT) AS peak_day_trades
FROM totals GROUP BY account_id HAVING max(total) >= 4
