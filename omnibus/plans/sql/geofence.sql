-- Every GTFS stop row with parsed coordinates, haversine distance to the centre and the 600 m scope flag.
WITH raw AS (
    SELECT stop_id,
           regexp_replace(coalesce(stop_lat, ''), '^\s+|\s+$', '', 'g') AS la,
           regexp_replace(coalesce(stop_lon, ''), '^\s+|\s+$', '', 'g') AS lo
    FROM gtfs_stops
), parsed AS (
    SELECT stop_id,
           CASE WHEN regexp_full_match(la, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN la::DOUBLE END AS lat_v,
           CASE WHEN regexp_full_match(lo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN lo::DOUBLE END AS lon_v,
           (la <> '' AND NOT regexp_full_match(la, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)'))
           OR (lo <> '' AND NOT regexp_full_match(lo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')) AS broken
    FROM raw
), pts AS (
    SELECT stop_id, CASE WHEN NOT broken THEN lat_v END AS lat, CASE WHEN NOT broken THEN lon_v END AS lon
    FROM parsed
)
SELECT stop_id, lat, lon,
       2 * 6371000.0 * asin(sqrt(pow(sin(radians(40.41862 - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(40.41862)) * pow(sin(radians(-3.70107 - lon) / 2), 2))) AS distance_m,
       coalesce(2 * 6371000.0 * asin(sqrt(pow(sin(radians(40.41862 - lat) / 2), 2)
           + cos(radians(lat)) * cos(radians(40.41862)) * pow(sin(radians(-3.70107 - lon) / 2), 2))) <= 600, false)
           AS in_scope
FROM pts
