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
), pbars0 AS (
  SELECT upper(symbol) AS symbol, id, CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts, time_zone,
         CASE WHEN "open" IS NULL OR "open" = '' THEN 0.0 WHEN regexp_full_match(regexp_replace("open", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace("open", '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace("open", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "open",
         CASE WHEN "high" IS NULL OR "high" = '' THEN 0.0 WHEN regexp_full_match(regexp_replace("high", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace("high", '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace("high", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "high",
         CASE WHEN "low" IS NULL OR "low" = '' THEN 0.0 WHEN regexp_full_match(regexp_replace("low", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace("low", '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace("low", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "low",
         CASE WHEN "close" IS NULL OR "close" = '' THEN 0.0 WHEN regexp_full_match(regexp_replace("close", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace("close", '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace("close", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "close",
         CASE WHEN "volume" IS NULL OR "volume" = '' THEN 0.0 WHEN regexp_full_match(regexp_replace("volume", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace("volume", '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace("volume", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "volume", fetched_at, body
  FROM records
), pbars AS (
  SELECT symbol, id, w.ts AS ts, w.time_zone AS time_zone, w."open" AS "open", w.high AS high, w.low AS low,
         w."close" AS "close", w.volume AS volume, strftime(w.ts, '%Y-%m') AS month
  FROM (
    SELECT symbol, id, arg_max(struct_pack(ts, time_zone, "open", high, low, "close", volume), (fetched_at, body)) AS w
    FROM pbars0
    WHERE ts IS NOT NULL AND "open" IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND "close" IS NOT NULL
      AND volume IS NOT NULL AND symbol IN (SELECT upper(symbol) FROM watchlist WHERE symbol IS NOT NULL)
    GROUP BY symbol, id)
)
SELECT * FROM pbars
