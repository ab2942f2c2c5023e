SELECT symbol, symbol || '_topic' AS topic, 'stock_' || lower(symbol) AS table_name,
       upper(substr('stock_' || lower(symbol), 7)) AS from_table
FROM watchlist
