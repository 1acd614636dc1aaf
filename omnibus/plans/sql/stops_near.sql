-- with: stops_dim
-- Brute force over all stop pairs: other stops within 600 m of each request's stop, nearest three.
WITH r AS (
    SELECT request_id, regexp_replace(stop_id, '^\s+|\s+$', '', 'g') AS s FROM rider_requests WHERE stop_id IS NOT NULL
), q AS (
    SELECT r.request_id, d.stop_id, d.stop_lat, d.stop_lon
    FROM r JOIN stops_dim d ON r.s = CAST(d.stop_id AS VARCHAR)
    WHERE d.stop_lat IS NOT NULL AND d.stop_lon IS NOT NULL
), pairs AS (
    SELECT q.request_id, q.stop_id, c.stop_id AS near_stop_id, c.stop_name AS near_stop_name,
           2 * 6371000.0 * asin(sqrt(pow(sin(radians(c.stop_lat - q.stop_lat) / 2), 2)
               + cos(radians(q.stop_lat)) * cos(radians(c.stop_lat)) * pow(sin(radians(c.stop_lon - q.stop_lon) / 2), 2)))
               AS distance_m
    FROM q, stops_dim c
    WHERE c.stop_lat IS NOT NULL AND c.stop_lon IS NOT NULL AND c.stop_id <> q.stop_id
)
SELECT request_id, stop_id, near_stop_id, near_stop_name, distance_m,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY distance_m, near_stop_id) AS INTEGER) AS rank
FROM pairs WHERE distance_m <= 600
QUALIFY rank <= 3
