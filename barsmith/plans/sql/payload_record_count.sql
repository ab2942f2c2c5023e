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
)
SELECT request_symbol, month, fetched_at, bar_interval, CAST(len(bar_times) AS BIGINT) AS records FROM ok
