WITH p AS (
  SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_obj
  FROM feed_payloads
), m AS (
  SELECT *, CASE WHEN is_obj THEN json_extract(body, '$."Time Series (' || bar_interval || ')"') END AS series,
            CASE WHEN is_obj THEN json_extract(body, '$."Meta Data"') END AS meta
  FROM p
), v AS (
  SELECT *, CASE WHEN NOT is_obj THEN 'bad_json'
                 WHEN series IS NULL OR json_type(series) <> 'OBJECT' THEN 'missing_series'
                 WHEN meta IS NULL OR json_type(meta) <> 'OBJECT' THEN 'missing_meta'
                 ELSE 'ok' END AS status
  FROM m
), ok AS (
  SELECT *, json_extract_string(meta, '$."2. Symbol"') AS meta_symbol,
            json_extract_string(meta, '$."6. Time Zone"') AS meta_time_zone,
            json_exists(meta, '$."2. Symbol"') AND json_exists(meta, '$."6. Time Zone"') AS meta_complete,
            json_keys(series) AS bar_times
  FROM v WHERE status = 'ok'
), e0 AS (
  SELECT request_symbol, month, fetched_at, bar_interval, body, series, meta_symbol, meta_time_zone, meta_complete,
         unnest(bar_times) AS bar_time
  FROM ok
), e AS (
  SELECT *, json_extract(series, '$."' || bar_time || '"') AS entry FROM e0
), entries AS (
  SELECT *, coalesce(json_type(entry) = 'OBJECT', false) AS is_object,
         coalesce(json_type(entry) = 'OBJECT' AND json_exists(entry, '$."1. open"') AND json_exists(entry, '$."2. high"') AND json_exists(entry, '$."3. low"') AND json_exists(entry, '$."4. close"') AND json_exists(entry, '$."5. volume"'), false)
           AND meta_complete AS kept
  FROM e
), records AS (
  SELECT request_symbol, month, fetched_at, body, md5(meta_symbol || '_' || bar_time) AS id, bar_time AS "timestamp",
         json_extract_string(entry, '$."1. open"') AS "open",
         json_extract_string(entry, '$."2. high"') AS "high",
         json_extract_string(entry, '$."3. low"') AS "low",
         json_extract_string(entry, '$."4. close"') AS "close",
         json_extract_string(entry, '$."5. volume"') AS "volume",
         meta_symbol AS symbol, meta_time_zone AS time_zone
  FROM entries WHERE kept
)
SELECT request_symbol, month, fetched_at, bar_time, is_object, meta_symbol, meta_time_zone FROM entries
