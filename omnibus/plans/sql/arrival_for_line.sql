-- with: transform_v1, stop_lines
-- 'How long until line X at stop Y' per request: label match first, then id; outcome upcoming, no_bus, no_data or not_served.
WITH r AS (
    SELECT request_id, regexp_replace(stop_id, '^\s+|\s+$', '', 'g') AS s,
           lower(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS q
    FROM rider_requests WHERE stop_id IS NOT NULL AND line IS NOT NULL
), hits AS (
    SELECT r.request_id, CASE WHEN r.q = lower(b.line_label) THEN 0 ELSE 1 END AS pri,
           b.line_id, b.line_label, b.eta_seconds, b.destination, b.is_stale
    FROM r JOIN transform_v1 b
      ON r.s = CAST(b.stop_id AS VARCHAR) AND (r.q = lower(b.line_label) OR r.q = lower(b.line_id))
), best AS (
    SELECT * FROM hits
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pri, eta_seconds NULLS LAST, line_id) = 1
), served AS (
    SELECT DISTINCT r.request_id
    FROM r JOIN stop_lines sl
      ON r.s = CAST(sl.stop_id AS VARCHAR) AND (r.q = lower(sl.line_label) OR r.q = lower(sl.line_id))
)
SELECT r.request_id,
       CASE WHEN regexp_full_match(r.s, '[+-]?[0-9]+') THEN try_cast(r.s AS INTEGER) END AS stop_id,
       b.line_id, b.line_label, b.eta_seconds, b.destination, b.is_stale,
       CASE WHEN b.request_id IS NOT NULL AND b.eta_seconds IS NOT NULL THEN 'upcoming'
            WHEN b.request_id IS NOT NULL THEN 'no_bus'
            WHEN sv.request_id IS NOT NULL THEN 'no_data'
            ELSE 'not_served' END AS outcome
FROM r LEFT JOIN best b ON b.request_id = r.request_id LEFT JOIN served sv ON sv.request_id = r.request_id
