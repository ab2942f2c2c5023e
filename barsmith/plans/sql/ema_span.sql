WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
  FROM bar_store
), bars AS (
  SELECT upper(symbol) AS symbol, id, ts, time_zone, "open", high, low, "close", volume
  FROM parsed
  WHERE ts IS NOT NULL AND isfinite("open") AND isfinite(high) AND isfinite(low)
    AND isfinite("close") AND isfinite(volume)
)
SELECT symbol, id, ts, list_reduce(list("close") OVER p, lambda e, x: (1 - 2e0/201) * e + 2e0/201 * x) AS ema
FROM bars
WINDOW p AS (PARTITION BY symbol ORDER BY ts, id ROWS UNBOUNDED PRECEDING)
