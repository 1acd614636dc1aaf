-- with: arrival_observations, latest_polls
-- Soonest bus per stop and line within exactly the stop's latest poll (ETA, NULL last, then bus id).
SELECT o.stop_id, o.line_id, o.bus_id, o.eta_seconds, o.destination, o.datetime_polling AS poll_time
FROM arrival_observations o
JOIN latest_polls l ON o.stop_id = l.request_stop_id AND o.datetime_polling = l.poll_time
QUALIFY row_number() OVER (PARTITION BY o.stop_id, o.line_id ORDER BY o.eta_seconds NULLS LAST, o.bus_id) = 1
