SELECT table_name, id,
  CASE WHEN NOT coalesce(regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                         AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) THEN 'bad_timestamp'
       ELSE 'bad_number' END AS reason
FROM bar_store
WHERE NOT coalesce(regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                   AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
   OR NOT coalesce(isfinite("open") AND isfinite(high) AND isfinite(low) AND isfinite("close") AND isfinite(volume), false)
