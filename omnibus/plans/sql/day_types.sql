-- with: ingest_arrivals
-- Day type per poll with a valid time by its Madrid date: operator calendar first, weekday rule second.
WITH p AS (
    SELECT ingest_id,
           regexp_replace(coalesce(json_extract_string(payload_json, '$.datetime'), ''), '^\s+|\s+$', '', 'g') AS dt
    FROM ingest_arrivals WHERE api_code = '00'
), polls AS (
    SELECT ingest_id,
           CASE WHEN NOT regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                    THEN NULL
                WHEN dt LIKE '%Z' THEN timezone('UTC', try_strptime(substr(dt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
                WHEN regexp_matches(dt, '[+-][0-9]{2}:[0-9]{2}$')
                    THEN try_strptime(substr(dt, 1, 19) || right(dt, 6), '%Y-%m-%dT%H:%M:%S%z')
                ELSE timezone('Europe/Madrid', try_strptime(substr(dt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
           END AS poll_time
    FROM p
), c AS (
    SELECT ingested_at, ingest_id, unnest(from_json(json_extract(body, '$.data'), '["json"]')) AS d
    FROM api_responses
    WHERE resource_kind = 'calendar' AND http_status = 200 AND json_valid(body)
      AND json_extract_string(body, '$.code') = '00'
), cal AS (
    SELECT CAST(try_strptime(regexp_replace(json_extract_string(d, '$.date'), '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE)
               AS cal_date,
           regexp_replace(json_extract_string(d, '$.dayType'), '^\s+|\s+$', '', 'g') AS day_type, ingested_at, ingest_id
    FROM c
), latest AS (
    SELECT cal_date, day_type FROM cal WHERE cal_date IS NOT NULL AND day_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cal_date ORDER BY ingested_at DESC, ingest_id DESC, day_type DESC) = 1
), dated AS (
    SELECT ingest_id, poll_time, CAST(timezone('Europe/Madrid', poll_time) AS DATE) AS madrid_date
    FROM polls WHERE poll_time IS NOT NULL
)
SELECT d.ingest_id, d.poll_time, d.madrid_date,
       coalesce(l.day_type, CASE dayofweek(d.madrid_date) WHEN 6 THEN 'SA' WHEN 0 THEN 'FE' ELSE 'LA' END) AS day_type,
       CASE WHEN l.day_type IS NOT NULL THEN 'calendar' ELSE 'fallback' END AS day_source
FROM dated d LEFT JOIN latest l ON l.cal_date = d.madrid_date
