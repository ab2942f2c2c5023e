SELECT table_name, "timestamp", count(*) AS rows, count(DISTINCT symbol) AS symbols
FROM bar_store
WHERE regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
  AND try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY table_name, "timestamp" HAVING count(*) >= 2
