WITH parsed AS (
  SELECT *, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                 THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
  FROM bar_store
), bars AS (
  SELECT upper(symbol) AS symbol, id, ts, time_zone, "open", high, low, "close", volume
  FROM parsed
  WHERE ts IS NOT NULL AND isfinite("open") AND isfinite(high) AND isfinite(low)
    AND isfinite("close") AND isfinite(volume)
), r AS (SELECT * FROM bars
  WHERE ts >= TIMESTAMP '2024-10-01 00:00:00' AND ts <= TIMESTAMP '2024-12-31 00:00:00')
SELECT symbol, count(*) AS bars,
       arg_max("close", (ts, id)) AS current_price,
       arg_max("close" - "open", (ts, id)) AS last_bar_change,
       max(high) AS period_high, min(low) AS period_low
FROM r GROUP BY symbol
