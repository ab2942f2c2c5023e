WITH bars AS ({{full_store_refresh}}),
daily AS (
  SELECT symbol, CAST(ts AS DATE) AS day, last(close ORDER BY ts, id) AS close
  FROM bars WHERE close > 0 AND symbol IN (SELECT upper(symbol) FROM watchlist) GROUP BY ALL),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS number FROM (SELECT DISTINCT day FROM daily)),
numbered AS (SELECT symbol, number, close FROM daily JOIN days USING (day)),
returns AS (
  SELECT a.symbol, a.number, a.close / b.close - 1 AS change
  FROM numbered a JOIN numbered b ON a.symbol = b.symbol AND a.number = b.number + 1)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM returns a JOIN returns b ON a.number = b.number AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 2
