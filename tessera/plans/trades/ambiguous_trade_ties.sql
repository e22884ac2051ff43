-- Instants where one account traded both sides of one symbol.
SELECT account_id, symbol, "timestamp",
       CAST(count(*) FILTER (WHERE lower(trim(side)) = 'buy') AS BIGINT) AS buys,
       CAST(count(*) FILTER (WHERE lower(trim(side)) = 'sell') AS BIGINT) AS sells
FROM trades
WHERE account_id IS NOT NULL AND symbol IS NOT NULL AND "timestamp" IS NOT NULL
  AND lower(trim(side)) IN ('buy', 'sell')
GROUP BY account_id, symbol, "timestamp"
HAVING count(*) FILTER (WHERE lower(trim(side)) = 'buy') > 0
   AND count(*) FILTER (WHERE lower(trim(side)) = 'sell') > 0
