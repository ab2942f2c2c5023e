SELECT symbol, strftime(m, '%Y-%m') AS month, '60min' AS bar_interval
FROM watchlist, unnest(generate_series(DATE '2025-02-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS t(m)
