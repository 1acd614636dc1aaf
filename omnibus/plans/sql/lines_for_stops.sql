-- with: stops_dim, stop_lines
-- Distinct line labels serving the requested stop, sorted as text.
WITH r AS (
    SELECT request_id, regexp_replace(stop_id, '^\s+|\s+$', '', 'g') AS s FROM rider_requests WHERE stop_id IS NOT NULL
), sets AS (
    SELECT stop_id, list_sort(list_distinct(list(line_label))) AS line_labels FROM stop_lines GROUP BY stop_id
)
SELECT r.request_id, d.stop_id, coalesce(sets.line_labels, []) AS line_labels,
       CAST(len(coalesce(sets.line_labels, [])) AS INTEGER) AS n_lines
FROM r JOIN stops_dim d ON r.s = CAST(d.stop_id AS VARCHAR)
LEFT JOIN sets ON sets.stop_id = d.stop_id
