SELECT symbol, row_number() OVER (ORDER BY symbol COLLATE C) AS rn FROM (
  SELECT DISTINCT symbol FROM (
    SELECT upper(symbol) AS symbol FROM watchlist
    UNION ALL
    SELECT upper(substr(table_name, 7)) FROM bar_store WHERE starts_with(table_name, 'stock_'))
  WHERE symbol IS NOT NULL)
