-- Smallest non-blank headsign per line and direction: direction 0 is name_a, 1 is name_b.
WITH t AS (
    SELECT route_id,
           nullif(regexp_replace(coalesce(trip_headsign, ''), '^\s+|\s+$', '', 'g'), '') AS hs,
           try_cast(regexp_replace(direction_id, '^\s+|\s+$', '', 'g') AS INTEGER) AS d
    FROM gtfs_trips
)
SELECT route_id AS line_id,
       min(CASE WHEN d = 0 THEN hs END) AS name_a,
       min(CASE WHEN d = 1 THEN hs END) AS name_b
FROM t
GROUP BY route_id
