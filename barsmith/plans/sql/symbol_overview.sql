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
), s AS (SELECT symbol, count(*) AS bars,
       arg_max("close", (ts, id)) AS current_price,
       arg_max("close" - "open", (ts, id)) AS last_bar_change,
       max(high) AS period_high, min(low) AS period_low
FROM ranged GROUP BY symbol),
r AS (SELECT symbol, min(ts) AS min_ts, max(ts) AS max_ts FROM bars GROUP BY symbol),
d AS (SELECT DISTINCT upper(symbol) AS symbol FROM watchlist),
u AS (SELECT coalesce(d.symbol, r.symbol) AS symbol, d.symbol IS NOT NULL AS declared,
             coalesce(CAST(r.min_ts AS DATE), DATE '2026-04-15' - INTERVAL 7 DAY)::DATE AS start_date,
             coalesce(CAST(r.max_ts AS DATE), DATE '2026-04-15') AS end_date
      FROM d FULL OUTER JOIN r ON d.symbol = r.symbol)
SELECT u.symbol, u.declared, u.start_date, u.end_date, coalesce(s.bars, 0) AS bars,
       s.current_price, s.last_bar_change, s.period_high, s.period_low
FROM u LEFT JOIN s USING (symbol)
