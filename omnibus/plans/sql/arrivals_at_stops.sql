-- with: transform_v1
-- Every board line of the stop each rider request names by number.
SELECT r.request_id, b.stop_id, b.line_id, b.line_label, b.destination, b.eta_seconds, b.has_upcoming_bus,
       b.origin_stop_notice, b.is_stale
FROM rider_requests r
JOIN transform_v1 b ON regexp_replace(r.stop_id, '^\s+|\s+$', '', 'g') = CAST(b.stop_id AS VARCHAR)
