-- with: gold_board_v4
-- Minutes for both buses (floored, and rounded half up), arriving now, and one status with alerts first.
SELECT stop_id, line_id, direction_id,
       CAST(floor(eta_seconds_1 / 60) AS INTEGER) AS minutes_floor_1,
       CAST(floor((eta_seconds_1 * 2 + 60) / 120) AS INTEGER) AS minutes_round_1,
       CAST(floor(eta_seconds_2 / 60) AS INTEGER) AS minutes_floor_2,
       CAST(floor((eta_seconds_2 * 2 + 60) / 120) AS INTEGER) AS minutes_round_2,
       coalesce(eta_seconds_1 < 30, false) AS arriving_now,
       CASE WHEN alert_active THEN 'alert' WHEN is_stale THEN 'stale' WHEN origin_stop_notice THEN 'origin'
            WHEN eta_seconds_1 IS NULL THEN 'no_bus' ELSE 'upcoming' END AS status
FROM gold_board_v4
