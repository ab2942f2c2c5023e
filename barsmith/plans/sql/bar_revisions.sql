WITH raw AS (
  SELECT topic, "partition", "offset", "timestamp" AS msg_time, "key", value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS v
  FROM bar_messages
), obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false) AS is_json FROM raw
), decoded AS (
  SELECT *, CASE WHEN is_json THEN json_extract_string(v, '$."id"') END AS "id",
         CASE WHEN is_json THEN json_extract_string(v, '$."timestamp"') END AS "timestamp",
         CASE WHEN is_json THEN json_extract_string(v, '$."open"') END AS "open",
         CASE WHEN is_json THEN json_extract_string(v, '$."high"') END AS "high",
         CASE WHEN is_json THEN json_extract_string(v, '$."low"') END AS "low",
         CASE WHEN is_json THEN json_extract_string(v, '$."close"') END AS "close",
         CASE WHEN is_json THEN json_extract_string(v, '$."volume"') END AS "volume",
         CASE WHEN is_json THEN json_extract_string(v, '$."symbol"') END AS "symbol",
         CASE WHEN is_json THEN json_extract_string(v, '$."time_zone"') END AS "time_zone"
  FROM obj
), coerced AS (
  SELECT topic, "partition", "offset", msg_time, v, is_json, id, "timestamp", symbol, time_zone,
         CASE WHEN "open" IS NULL OR "open" = '' THEN 0.0 WHEN regexp_full_match(regexp_replace("open", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace("open", '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace("open", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "open",
         CASE WHEN "high" IS NULL OR "high" = '' THEN 0.0 WHEN regexp_full_match(regexp_replace("high", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace("high", '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace("high", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "high",
         CASE WHEN "low" IS NULL OR "low" = '' THEN 0.0 WHEN regexp_full_match(regexp_replace("low", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace("low", '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace("low", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "low",
         CASE WHEN "close" IS NULL OR "close" = '' THEN 0.0 WHEN regexp_full_match(regexp_replace("close", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace("close", '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace("close", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "close",
         CASE WHEN "volume" IS NULL OR "volume" = '' THEN 0.0 WHEN regexp_full_match(regexp_replace("volume", '^\s+|\s+$', '', 'g'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(regexp_replace("volume", '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace("volume", '^\s+|\s+$', '', 'g') AS DOUBLE) END AS "volume",
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
  FROM decoded
), classified AS (
  SELECT *,
    CASE WHEN NOT is_json THEN 'bad_json'
         WHEN id IS NULL OR symbol IS NULL THEN 'missing_key'
         WHEN ts IS NULL THEN 'bad_timestamp'
         WHEN "open" IS NULL OR high IS NULL OR low IS NULL OR "close" IS NULL OR volume IS NULL THEN 'bad_number'
         WHEN upper(symbol) NOT IN (SELECT upper(symbol) FROM watchlist WHERE symbol IS NOT NULL) THEN 'unknown_symbol'
    END AS reason
  FROM coerced
  WHERE topic IN (SELECT symbol || '_topic' FROM watchlist WHERE symbol IS NOT NULL)
), acc AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM classified WHERE reason IS NULL
)
SELECT upper(symbol) AS symbol, id, count(*) AS copies,
       count(DISTINCT struct_pack(ts, time_zone, "open", high, low, "close", volume)) AS versions,
       arg_min("close", (msg_time, "partition", "offset")) AS first_close,
       arg_max("close", (msg_time, "partition", "offset")) AS last_close
FROM acc GROUP BY upper(symbol), id
HAVING count(DISTINCT struct_pack(ts, time_zone, "open", high, low, "close", volume)) >= 2
