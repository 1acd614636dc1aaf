-- with: stops_dim, stop_lines, lines_dim
-- Stop-line rows of the daily load with the stop's and the line's scope flags.
SELECT sl.stop_id, sl.line_id, sl.line_label, sl.is_terminus, sl.direction_id, sl.catalog_loaded_at,
       coalesce(s.in_scope, false) AS in_scope_stop, coalesce(l.in_scope, false) AS in_scope_line
FROM stop_lines sl
LEFT JOIN stops_dim s ON s.stop_id = sl.stop_id
LEFT JOIN lines_dim l ON l.line_id = sl.line_id
