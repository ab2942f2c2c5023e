WITH bars AS ({{full_store_refresh}}),
daily AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date, first(open ORDER BY ts, id) AS open, last(close ORDER BY ts, id) AS close, sum(volume) AS volume
  FROM bars WHERE open > 0 AND close > 0 GROUP BY ALL),
moved AS (
  SELECT *, close / open - 1 AS change, CASE WHEN close / open - 1 > 0 THEN 'up' ELSE 'down' END AS direction
  FROM daily WHERE close / open - 1 <> 0)
SELECT trade_date, direction, row_number() OVER (PARTITION BY trade_date, direction ORDER BY abs(change) DESC, symbol) AS rank,
       symbol, open, close, change, volume
FROM moved QUALIFY rank <= 10
