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
FROM ranged GROUP BY symbol)
SELECT symbol, '$' || printf('%.2f', current_price) AS price_text, '$' || printf('%.2f', last_bar_change) AS change_text,
       '$' || printf('%.2f', period_high) AS high_text, '$' || printf('%.2f', period_low) AS low_text
FROM s
