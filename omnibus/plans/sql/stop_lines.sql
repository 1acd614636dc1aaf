-- Distinct (stop, line, direction) served in GTFS for known stops, with the terminus flag.
WITH s AS (
    SELECT regexp_replace(coalesce(stop_id, ''), '^\s+|\s+$', '', 'g') AS t FROM gtfs_stops
), known AS (
    SELECT DISTINCT CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS INTEGER)
                         WHEN regexp_matches(t, '[0-9]+$') THEN try_cast(regexp_extract(t, '([0-9]+)$', 1) AS INTEGER)
                    END AS stop_id
    FROM s
), trips AS (
    SELECT DISTINCT trip_id, route_id,
           try_cast(regexp_replace(direction_id, '^\s+|\s+$', '', 'g') AS INTEGER) AS direction_id
    FROM gtfs_trips
), st AS (
    SELECT trip_id, regexp_replace(coalesce(stop_id, ''), '^\s+|\s+$', '', 'g') AS t,
           try_cast(regexp_replace(stop_sequence, '^\s+|\s+$', '', 'g') AS INTEGER) = 1 AS first_stop
    FROM gtfs_stop_times
), served AS (
    SELECT CASE WHEN regexp_full_match(st.t, '[+-]?[0-9]+') THEN try_cast(st.t AS INTEGER)
                WHEN regexp_matches(st.t, '[0-9]+$') THEN try_cast(regexp_extract(st.t, '([0-9]+)$', 1) AS INTEGER)
           END AS stop_id,
           trips.route_id AS line_id, trips.direction_id, st.first_stop
    FROM st JOIN trips USING (trip_id)
    WHERE trips.direction_id IN (0, 1)
)
SELECT s.stop_id, s.line_id,
       coalesce(nullif(regexp_replace(coalesce(r.route_short_name, ''), '^\s+|\s+$', '', 'g'), ''), r.route_id) AS line_label,
       coalesce(bool_or(s.first_stop), false) AS is_terminus,
       s.direction_id,
       DATE '2026-03-30' AS catalog_loaded_at
FROM served s
JOIN gtfs_routes r ON r.route_id = s.line_id
WHERE s.stop_id IN (SELECT stop_id FROM known WHERE stop_id IS NOT NULL)
GROUP BY s.stop_id, s.line_id, r.route_short_name, r.route_id, s.direction_id
