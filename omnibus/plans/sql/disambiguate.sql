-- with: search_stops, stop_lines
-- Per place-name request: no_match, ask_place (candidates serve different line sets), ask_direction, or resolved.
WITH r AS (
    SELECT request_id, lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS l, direction_id
    FROM rider_requests
    WHERE name IS NOT NULL AND regexp_replace(name, '^\s+|\s+$', '', 'g') <> ''
), sets AS (
    SELECT stop_id, list_sort(list_distinct(list(line_label))) AS labels FROM stop_lines GROUP BY stop_id
), c AS (
    SELECT s.request_id, s.stop_id, coalesce(sets.labels, []) AS labels
    FROM search_stops s LEFT JOIN sets ON sets.stop_id = s.stop_id
), per AS (
    SELECT request_id, count(DISTINCT stop_id) AS n_candidates, count(DISTINCT labels) AS n_line_sets, min(stop_id) AS chosen
    FROM c GROUP BY request_id
), both_ways AS (
    SELECT r.request_id
    FROM r JOIN per p ON p.request_id = r.request_id
    JOIN stop_lines sl ON sl.stop_id = p.chosen AND (r.l = lower(sl.line_label) OR r.l = lower(sl.line_id))
    GROUP BY r.request_id HAVING count(DISTINCT sl.direction_id) >= 2
), o AS (
    SELECT r.request_id, coalesce(p.n_candidates, 0) AS n_candidates, coalesce(p.n_line_sets, 0) AS n_line_sets, p.chosen,
           CASE WHEN coalesce(p.n_candidates, 0) = 0 THEN 'no_match'
                WHEN p.n_line_sets >= 2 THEN 'ask_place'
                WHEN r.l IS NOT NULL AND r.direction_id IS NULL AND b.request_id IS NOT NULL THEN 'ask_direction'
                ELSE 'resolved' END AS outcome
    FROM r LEFT JOIN per p ON p.request_id = r.request_id LEFT JOIN both_ways b ON b.request_id = r.request_id
)
SELECT request_id, CAST(n_candidates AS INTEGER) AS n_candidates, CAST(n_line_sets AS INTEGER) AS n_line_sets,
       CASE WHEN outcome IN ('resolved', 'ask_direction') THEN chosen END AS stop_id, outcome
FROM o
