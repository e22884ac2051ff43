-- Nulls per trade column.
SELECT 'account_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(account_id) AS BIGINT) AS nulls FROM trades
UNION ALL SELECT 'symbol', count(*), count(*) - count(symbol) FROM trades
UNION ALL SELECT 'side', count(*), count(*) - count(side) FROM trades
UNION ALL SELECT 'qty', count(*), count(*) - count(qty) FROM trades
UNION ALL SELECT 'timestamp', count(*), count(*) - count("timestamp") FROM trades
