-- Rows that cannot be counted, with the rules they break in rule order.
WITH r AS (
  SELECT account_id, symbol, side, qty, "timestamp",
         list_filter([CASE WHEN account_id IS NULL THEN 'null_account' END,
                      CASE WHEN symbol IS NULL THEN 'null_symbol' END,
                      CASE WHEN "timestamp" IS NULL THEN 'null_timestamp' END,
                      CASE WHEN side IS NULL OR lower(trim(side)) NOT IN ('buy', 'sell') THEN 'bad_side' END,
                      CASE WHEN qty IS NULL THEN 'null_qty' END], lambda x: x IS NOT NULL) AS reasons
  FROM trades
)
SELECT * FROM r WHERE len(reasons) > 0
