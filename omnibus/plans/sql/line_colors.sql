-- with: ingest_arrivals, lines_dim
-- Colour per label from the payloads' line lists (newest first, ties to the smallest), grey when never seen.
WITH p AS (
    SELECT ingested_at, payload_json FROM ingest_arrivals WHERE api_code = '00'
), d AS (
    SELECT ingested_at, unnest(coalesce(from_json(json_extract(payload_json, '$.data'), '["json"]'), [])) AS d FROM p
), s AS (
    SELECT ingested_at, unnest(coalesce(from_json(json_extract(d, '$.StopInfo'), '["json"]'), [])) AS s FROM d
), l AS (
    SELECT ingested_at, unnest(coalesce(from_json(json_extract(s, '$.lines'), '["json"]'), [])) AS l FROM s
), obs AS (
    SELECT ingested_at, regexp_replace(json_extract_string(l, '$.label'), '^\s+|\s+$', '', 'g') AS label,
           upper(regexp_replace(json_extract_string(l, '$.color'), '^\s+|\s+$', '', 'g')) AS c
    FROM l
), coloured AS (
    SELECT ingested_at, label, CASE WHEN starts_with(c, '#') THEN c ELSE '#' || c END AS color FROM obs WHERE c <> ''
), best AS (
    SELECT label, color FROM coloured
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY ingested_at DESC, color) = 1
)
SELECT ld.line_label, coalesce(b.color, '#808080') AS color, b.color IS NOT NULL AS observed
FROM (SELECT DISTINCT line_label FROM lines_dim) ld LEFT JOIN best b ON b.label = ld.line_label
