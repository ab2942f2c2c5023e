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
SELECT symbol, CAST(ts AS DATE) AS day, arg_min("open", (ts, id)) AS "open", max(high) AS high, min(low) AS low,
       arg_max("close", (ts, id)) AS "close", sum(volume) AS volume, count(*) AS bars
FROM bars GROUP BY symbol, CAST(ts AS DATE)
