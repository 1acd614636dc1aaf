-- v1 stop dimension: integer id (whole integer, else trailing digits), coordinates, 600 m scope, one row per id.
WITH s AS (
    SELECT stop_id AS raw_id,
           regexp_replace(coalesce(stop_id, ''), '^\s+|\s+$', '', 'g') AS sid_txt,
           CASE WHEN regexp_replace(coalesce(stop_name, ''), '^\s+|\s+$', '', 'g') <> '' THEN stop_name END AS name,
           stop_lat AS raw_lat,
           regexp_replace(coalesce(stop_lat, ''), '^\s+|\s+$', '', 'g') AS la,
           regexp_replace(coalesce(stop_lon, ''), '^\s+|\s+$', '', 'g') AS lo
    FROM gtfs_stops
), ids AS (
    SELECT *,
           CASE WHEN regexp_full_match(sid_txt, '[+-]?[0-9]+') THEN try_cast(sid_txt AS INTEGER)
                WHEN regexp_matches(sid_txt, '[0-9]+$') THEN try_cast(regexp_extract(sid_txt, '([0-9]+)$', 1) AS INTEGER)
           END AS sid,
           (la <> '' AND NOT regexp_full_match(la, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
           OR (lo <> '' AND NOT regexp_full_match(lo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS broken
    FROM s
), pts AS (
    SELECT sid, raw_id, name, raw_lat,
           CASE WHEN NOT broken AND regexp_full_match(la, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN la::DOUBLE END AS lat,
           CASE WHEN NOT broken AND regexp_full_match(lo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN lo::DOUBLE END AS lon
    FROM ids WHERE sid IS NOT NULL
), one AS (
    SELECT * FROM pts
    QUALIFY row_number() OVER (PARTITION BY sid ORDER BY raw_id, name NULLS LAST, raw_lat) = 1
)
SELECT sid AS stop_id, name AS stop_name, lat AS stop_lat, lon AS stop_lon, CAST(NULL AS VARCHAR) AS direction_text,
       coalesce(2 * 6371000.0 * asin(sqrt(pow(sin(radians(40.41862 - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(40.41862)) * pow(sin(radians(-3.70107 - lon) / 2), 2))) <= 600, false)
           AS in_scope,
       DATE '2026-03-30' AS catalog_loaded_at
FROM one
