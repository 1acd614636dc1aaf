-- with: ingest_arrivals
-- Successful polls: envelope time in UTC cut to seconds, arrival and line counts.
WITH p AS (
    SELECT *, regexp_replace(coalesce(json_extract_string(payload_json, '$.datetime'), ''), '^\s+|\s+$', '', 'g') AS dt,
           coalesce(from_json(json_extract(payload_json, '$.data'), '["json"]'), []) AS data
    FROM ingest_arrivals WHERE api_code = '00'
)
SELECT ingest_id, request_key, request_stop_id, ingested_at, api_code,
       json_extract_string(payload_json, '$.datetime') AS raw_datetime,
       CASE WHEN NOT regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                THEN NULL
            WHEN dt LIKE '%Z' THEN timezone('UTC', try_strptime(substr(dt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
            WHEN regexp_matches(dt, '[+-][0-9]{2}:[0-9]{2}$')
                THEN try_strptime(substr(dt, 1, 19) || right(dt, 6), '%Y-%m-%dT%H:%M:%S%z')
            ELSE timezone('Europe/Madrid', try_strptime(substr(dt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
       END AS poll_time,
       CAST(coalesce(list_sum(list_transform(data, lambda d:
           coalesce(len(from_json(json_extract(d, '$.Arrive'), '["json"]')), 0))), 0) AS INTEGER) AS n_arrivals,
       CAST(coalesce(list_sum(list_transform(data, lambda d: coalesce(list_sum(list_transform(
           coalesce(from_json(json_extract(d, '$.StopInfo'), '["json"]'), []),
           lambda s: coalesce(len(from_json(json_extract(s, '$.lines'), '["json"]')), 0))), 0))), 0) AS INTEGER) AS n_lines
FROM p
