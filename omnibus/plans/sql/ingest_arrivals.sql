-- v1 bronze: every arrival call that did not fail (non-200, or JSON whose code is not '00').
WITH r AS (
    SELECT DISTINCT ON (ingest_id) * FROM api_responses WHERE resource_kind = 'arrives'
), c AS (
    SELECT *, json_valid(body) AS valid,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.code') END AS code,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.description') END AS description,
           regexp_replace(resource_key, '^\s+|\s+$', '', 'g') AS k
    FROM r
)
SELECT ingest_id, ingested_at, 'arrives' AS endpoint,
       CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN try_cast(k AS INTEGER)
            WHEN regexp_matches(k, '[0-9]+$') THEN try_cast(regexp_extract(k, '([0-9]+)$', 1) AS INTEGER) END
           AS request_stop_id,
       resource_key AS request_key, code AS api_code, description AS api_description, body AS payload_json
FROM c
WHERE http_status = 200 AND NOT (valid AND code IS DISTINCT FROM '00')
