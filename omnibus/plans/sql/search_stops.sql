-- with: stops_dim
-- Stops whose lower-cased name contains the lower-cased stripped text a rider typed.
WITH r AS (
    SELECT request_id, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS q FROM rider_requests
)
SELECT r.request_id, s.stop_id, s.stop_name, s.stop_lat, s.stop_lon
FROM r JOIN stops_dim s ON s.stop_name IS NOT NULL AND contains(lower(s.stop_name), r.q)
WHERE r.q IS NOT NULL AND r.q <> ''
