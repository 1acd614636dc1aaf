-- with: disambiguate, transform_v1, stop_lines
-- 'When does line X reach place Y': disambiguate the place, then answer as for a stop number at the chosen stop.
WITH req AS (
    SELECT request_id, lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS q
    FROM rider_requests WHERE name IS NOT NULL AND line IS NOT NULL AND stop_id IS NULL
), ch AS (
    SELECT d.request_id, d.stop_id AS chosen, d.outcome AS dout, r.q FROM disambiguate d JOIN req r ON r.request_id = d.request_id
), hits AS (
    SELECT c.request_id, CASE WHEN c.q = lower(b.line_label) THEN 0 ELSE 1 END AS pri,
           b.line_id, b.eta_seconds, b.destination
    FROM ch c JOIN transform_v1 b ON b.stop_id = c.chosen AND (c.q = lower(b.line_label) OR c.q = lower(b.line_id))
    WHERE c.dout IN ('resolved', 'ask_direction')
), best AS (
    SELECT * FROM hits
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pri, eta_seconds NULLS LAST, line_id) = 1
), served AS (
    SELECT DISTINCT c.request_id
    FROM ch c JOIN stop_lines sl ON sl.stop_id = c.chosen AND (c.q = lower(sl.line_label) OR c.q = lower(sl.line_id))
)
SELECT c.request_id, c.chosen AS stop_id, b.line_id, b.eta_seconds, b.destination,
       CASE WHEN c.dout NOT IN ('resolved', 'ask_direction') THEN c.dout
            WHEN b.request_id IS NOT NULL AND b.eta_seconds IS NOT NULL THEN 'upcoming'
            WHEN b.request_id IS NOT NULL THEN 'no_bus'
            WHEN s.request_id IS NOT NULL THEN 'no_data'
            ELSE 'not_served' END AS outcome
FROM ch c LEFT JOIN best b ON b.request_id = c.request_id LEFT JOIN served s ON s.request_id = c.request_id
