-- with: stops_dim, stop_lines, line_headsigns
-- v1 line dimension: label, headsign names, in scope when serving an in-scope stop.
WITH scoped AS (
    SELECT DISTINCT sl.line_id FROM stop_lines sl JOIN stops_dim s ON s.stop_id = sl.stop_id WHERE s.in_scope
)
SELECT r.route_id AS line_id,
       coalesce(nullif(regexp_replace(coalesce(r.route_short_name, ''), '^\s+|\s+$', '', 'g'), ''), r.route_id) AS line_label,
       h.name_a, h.name_b, scoped.line_id IS NOT NULL AS in_scope, DATE '2026-03-30' AS catalog_loaded_at
FROM gtfs_routes r
LEFT JOIN line_headsigns h ON h.line_id = r.route_id
LEFT JOIN scoped ON scoped.line_id = r.route_id
