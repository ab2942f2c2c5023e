WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
  FROM bar_store
), bars AS (
  SELECT upper(symbol) AS symbol, id, ts, time_zone, "open", high, low, "close", volume
  FROM parsed
  WHERE ts IS NOT NULL AND isfinite("open") AND isfinite(high) AND isfinite(low)
    AND isfinite("close") AND isfinite(volume)
), r AS (SELECT symbol, min(ts) AS min_ts, max(ts) AS max_ts FROM bars GROUP BY symbol),
d AS (SELECT DISTINCT upper(symbol) AS symbol FROM watchlist)
SELECT coalesce(d.symbol, r.symbol) AS symbol,
       coalesce(CAST(r.min_ts AS DATE), DATE '2026-04-15' - INTERVAL 7 DAY)::DATE AS start_date,
       coalesce(CAST(r.max_ts AS DATE), DATE '2026-04-15') AS end_date,
       r.max_ts IS NOT NULL AS has_bars
FROM d FULL OUTER JOIN r ON d.symbol = r.symbol
