-- with: gold_board_v4
-- Per request naming a line (label first, else id): the line's alert flag and texts.
WITH lines AS (
    SELECT DISTINCT ON (line_id) line_id, line_label, alert_active, alert_header, alert_cause, alert_effect FROM gold_board_v4
), r AS (
    SELECT request_id, lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS q FROM rider_requests WHERE line IS NOT NULL
), by_label AS (
    SELECT r.request_id, l.* FROM r JOIN lines l ON r.q = lower(l.line_label)
), by_id AS (
    SELECT r.request_id, l.* FROM r JOIN lines l ON r.q = lower(l.line_id)
    WHERE r.request_id NOT IN (SELECT request_id FROM by_label)
)
SELECT request_id, line_id, alert_active, alert_header, alert_cause, alert_effect FROM by_label
UNION ALL
SELECT request_id, line_id, alert_active, alert_header, alert_cause, alert_effect FROM by_id
