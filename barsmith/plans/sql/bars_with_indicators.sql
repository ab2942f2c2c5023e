WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
  FROM bar_store
), bars AS (
  SELECT upper(symbol) AS symbol, id, ts, time_zone, "open", high, low, "close", volume
  FROM parsed
  WHERE ts IS NOT NULL AND isfinite("open") AND isfinite(high) AND isfinite(low)
    AND isfinite("close") AND isfinite(volume)
), ranged AS (
  SELECT b.* FROM bars b
  JOIN (SELECT symbol, CAST(CAST(max(ts) AS DATE) AS TIMESTAMP) AS cutoff FROM bars GROUP BY symbol) c USING (symbol)
  WHERE b.ts <= c.cutoff
)
SELECT symbol, id, row_number() OVER p AS rn, ts, time_zone, "open", high, low, "close", volume,
       CASE WHEN count("close") OVER f = 20 THEN avg("close") OVER f END AS sma_20,
       list_reduce(list("close") OVER p, lambda e, x: (1 - 2e0/21) * e + 2e0/21 * x) AS ema_20
FROM ranged
WINDOW f AS (PARTITION BY symbol ORDER BY ts, id ROWS 19 PRECEDING),
       p AS (PARTITION BY symbol ORDER BY ts, id ROWS UNBOUNDED PRECEDING)
