SELECT table_name, id, "timestamp",
  CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
FROM bar_store
