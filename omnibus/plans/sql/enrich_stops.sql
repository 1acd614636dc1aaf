-- with: stops_dim
-- Stop catalogue for search: GTFS name first; the operator's newest stop-list name and postal address fill gaps.
WITH ls AS (
    SELECT * FROM api_responses
    WHERE resource_kind = 'line_stops' AND http_status = 200 AND json_valid(body)
      AND json_extract_string(body, '$.code') = '00'
), latest AS (
    SELECT * FROM ls QUALIFY row_number() OVER (PARTITION BY resource_key ORDER BY ingested_at DESC, ingest_id DESC) = 1
), d AS (
    SELECT ingested_at, unnest(from_json(json_extract(body, '$.data'), '["json"]')) AS d FROM latest
), s AS (
    SELECT ingested_at, unnest(coalesce(from_json(json_extract(d, '$.stops'), '["json"]'), [])) AS st FROM d
), op AS (
    SELECT ingested_at, json_extract_string(st, '$.name') AS op_name, json_extract_string(st, '$.postalAddress') AS address,
           regexp_replace(coalesce(json_extract_string(st, '$.stop'), ''), '^\s+|\s+$', '', 'g') AS t
    FROM s
), keyed AS (
    SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS INTEGER)
                   WHEN regexp_matches(t, '[0-9]+$') THEN try_cast(regexp_extract(t, '([0-9]+)$', 1) AS INTEGER) END AS sid
    FROM op
), best AS (
    SELECT sid, op_name, address FROM keyed WHERE sid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sid ORDER BY ingested_at DESC, op_name NULLS FIRST, address NULLS FIRST) = 1
)
SELECT d.stop_id, coalesce(d.stop_name, b.op_name) AS stop_name, b.address,
       CASE WHEN d.stop_name IS NOT NULL THEN 'gtfs' WHEN b.op_name IS NOT NULL THEN 'operator' END AS name_source,
       d.stop_lat, d.stop_lon
FROM stops_dim d LEFT JOIN best b ON b.sid = d.stop_id
