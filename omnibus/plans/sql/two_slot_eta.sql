-- with: silver_arrives_v4
-- The two soonest buses of the last poll per stop, line and direction, with the first bus's destination.
WITH f AS (
    SELECT * FROM silver_arrives_v4 WHERE map_ok AND direction_id IS NOT NULL
), last_poll AS (
    SELECT stop_id, line_id, direction_id, max(datetime_polling) AS lp FROM f GROUP BY stop_id, line_id, direction_id
), buses AS (
    SELECT f.stop_id, f.line_id, f.direction_id, f.eta_seconds, f.bus_id, f.destination,
           row_number() OVER (PARTITION BY f.stop_id, f.line_id, f.direction_id
                              ORDER BY f.eta_seconds NULLS LAST, f.bus_id, f.destination) AS rn,
           count(*) OVER (PARTITION BY f.stop_id, f.line_id, f.direction_id) AS nb
    FROM f JOIN last_poll l ON l.stop_id = f.stop_id AND l.line_id = f.line_id AND l.direction_id = f.direction_id
    WHERE f.datetime_polling = l.lp AND f.bus_id IS NOT NULL
)
SELECT l.stop_id, l.line_id, l.direction_id, l.lp AS last_poll, b1.destination,
       b1.eta_seconds AS eta_seconds_1, b1.bus_id AS bus_id_1, b2.eta_seconds AS eta_seconds_2, b2.bus_id AS bus_id_2,
       CAST(coalesce(b1.nb, 0) AS INTEGER) AS n_buses
FROM last_poll l
LEFT JOIN buses b1 ON b1.stop_id = l.stop_id AND b1.line_id = l.line_id AND b1.direction_id = l.direction_id AND b1.rn = 1
LEFT JOIN buses b2 ON b2.stop_id = l.stop_id AND b2.line_id = l.line_id AND b2.direction_id = l.direction_id AND b2.rn = 2
