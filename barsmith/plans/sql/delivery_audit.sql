SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       count(*) - count(DISTINCT "offset") AS replayed, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       min("timestamp") AS first_append, max("timestamp") AS last_append
FROM bar_messages GROUP BY topic, "partition"
