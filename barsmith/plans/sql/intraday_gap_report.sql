WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
  FROM bar_store
), bars AS (
  SELECT upper(symbol) AS symbol, id, ts
  FROM parsed
  WHERE ts IS NOT NULL AND isfinite("open") AND isfinite(high) AND isfinite(low)
    AND isfinite("close") AND isfinite(volume)
), steps AS (
  SELECT symbol, CAST(ts AS DATE) AS day,
         date_diff('second', lag(ts) OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts, id), ts) AS step
  FROM bars
), modal AS (
  SELECT symbol, arg_max(step, (n, -step)) AS interval_seconds
  FROM (SELECT symbol, step, count(*) AS n FROM steps WHERE step > 0 GROUP BY symbol, step)
  GROUP BY symbol
)
SELECT s.symbol, s.day, count(*) AS bars, m.interval_seconds,
       CAST(coalesce(sum(CASE WHEN s.step > m.interval_seconds THEN floor(s.step / m.interval_seconds) - 1 ELSE 0 END), 0) AS BIGINT) AS missing,
       max(s.step) AS largest_gap_seconds
FROM steps s LEFT JOIN modal m USING (symbol)
GROUP BY s.symbol, s.day, m.interval_seconds
