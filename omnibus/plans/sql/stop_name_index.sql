-- with: stops_dim
-- Per stripped upper-cased name: the smallest stop id, its coordinates and how many stops share it.
WITH s AS (
    SELECT upper(regexp_replace(stop_name, '^\s+|\s+$', '', 'g')) AS name_key, stop_id, stop_lat, stop_lon
    FROM stops_dim WHERE stop_name IS NOT NULL
), n AS (
    SELECT name_key, CAST(count(DISTINCT stop_id) AS INTEGER) AS n_stops FROM s GROUP BY name_key
)
SELECT s.name_key, s.stop_id, s.stop_lat, s.stop_lon, n.n_stops
FROM s JOIN n USING (name_key)
QUALIFY row_number() OVER (PARTITION BY s.name_key ORDER BY s.stop_id) = 1
