SELECT symbol, 'stock_' || lower(symbol) AS table_name FROM watchlist
