-- Rows exported more than once (nulls compare equal under GROUP BY).
SELECT account_id, symbol, side, qty, "timestamp", CAST(count(*) AS BIGINT) AS copies
FROM trades
GROUP BY account_id, symbol, side, qty, "timestamp"
HAVING count(*) > 1
