-- Newest successful poll per requested stop (ties: smallest payload hash, then ingest id);
-- poll time from the envelope, else the ingest time cut to seconds.
WITH r AS (
    SELECT DISTINCT ON (ingest_id) * FROM api_responses WHERE resource_kind = 'arrives'
), ok AS (
    SELECT *, regexp_replace(resource_key, '^\s+|\s+$', '', 'g') AS k
    FROM r
    WHERE http_status = 200 AND json_valid(body) AND json_extract_string(body, '$.code') = '00'
), keyed AS (
    SELECT *, CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN try_cast(k AS INTEGER)
                   WHEN regexp_matches(k, '[0-9]+$') THEN try_cast(regexp_extract(k, '([0-9]+)$', 1) AS INTEGER)
              END AS request_stop_id
    FROM ok
), best AS (
    SELECT * FROM keyed WHERE request_stop_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_stop_id ORDER BY ingested_at DESC, sha256(body), ingest_id) = 1
), t AS (
    SELECT *, regexp_replace(coalesce(json_extract_string(body, '$.datetime'), ''), '^\s+|\s+$', '', 'g') AS dt FROM best
)
SELECT request_stop_id, ingest_id, ingested_at,
       coalesce(
           CASE WHEN NOT regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                    THEN NULL
                WHEN dt LIKE '%Z' THEN timezone('UTC', try_strptime(substr(dt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
                WHEN regexp_matches(dt, '[+-][0-9]{2}:[0-9]{2}$')
                    THEN try_strptime(substr(dt, 1, 19) || right(dt, 6), '%Y-%m-%dT%H:%M:%S%z')
                ELSE timezone('Europe/Madrid', try_strptime(substr(dt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
           END,
           date_trunc('second', ingested_at)) AS poll_time
FROM t
