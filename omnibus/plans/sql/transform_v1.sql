-- with: arrival_observations, latest_polls, stop_lines, line_headsigns
-- v1 board at 2026-03-30 00:00 UTC, stale after 180 s: every catalogue line of every polled stop.
WITH per_line AS (
    SELECT stop_id, line_id, bool_or(is_terminus) AS terminus_any FROM stop_lines GROUP BY stop_id, line_id
), labels AS (
    SELECT route_id AS line_id,
           coalesce(nullif(regexp_replace(coalesce(route_short_name, ''), '^\s+|\s+$', '', 'g'), ''), route_id) AS line_label
    FROM gtfs_routes
), best AS (
    SELECT o.stop_id, o.line_id, o.eta_seconds, o.destination
    FROM arrival_observations o
    JOIN latest_polls l ON o.stop_id = l.request_stop_id AND o.datetime_polling = l.poll_time
    QUALIFY row_number() OVER (PARTITION BY o.stop_id, o.line_id ORDER BY o.eta_seconds NULLS LAST, o.bus_id) = 1
)
SELECT p.stop_id, p.line_id, lab.line_label,
       coalesce(b.destination, h.name_a, h.name_b, '') AS destination,
       b.eta_seconds,
       b.eta_seconds IS NOT NULL AS has_upcoming_bus,
       p.terminus_any AND b.eta_seconds IS NULL AS origin_stop_notice,
       epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00') - epoch_us(l.poll_time) > 180 * 1000000 AS is_stale,
       l.poll_time AS updated_at
FROM per_line p
JOIN latest_polls l ON l.request_stop_id = p.stop_id
LEFT JOIN labels lab ON lab.line_id = p.line_id
LEFT JOIN line_headsigns h ON h.line_id = p.line_id
LEFT JOIN best b ON b.stop_id = p.stop_id AND b.line_id = p.line_id
