-- Every distinct response as v4 bronze with its payload hash.
SELECT DISTINCT ON (ingest_id)
       ingest_id, ingested_at, source_system, resource_kind, resource_key, http_status,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.code') END AS api_code,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$.description') END AS api_description,
       body AS payload,
       sha256(body) AS content_sha256,
       'Europe/Madrid' AS timezone_note
FROM api_responses
