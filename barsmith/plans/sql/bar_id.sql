SELECT table_name, id, md5(symbol || '_' || "timestamp") AS expected_id,
       coalesce(id = md5(symbol || '_' || "timestamp"), false) AS matches
FROM bar_store
