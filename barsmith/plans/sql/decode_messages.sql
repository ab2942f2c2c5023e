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
)
SELECT topic, "partition", "offset", is_json, "id", "timestamp", "open", "high", "low", "close", "volume", "symbol", "time_zone" FROM decoded
