-- Daily polling report over distinct arrival responses.
WITH r AS (
    SELECT DISTINCT ON (ingest_id) * FROM api_responses WHERE resource_kind = 'arrives'
), c AS (
    SELECT *, json_valid(body) AS ok_json,
           CASE WHEN json_valid(body) THEN json_extract_string(body, '$.code') END AS code
    FROM r
), f AS (
    SELECT *, (http_status <> 200 OR (ok_json AND code IS DISTINCT FROM '00')) AS failed,
           (NOT (http_status <> 200 OR (ok_json AND code IS DISTINCT FROM '00')) AND code = '00') AS good
    FROM c
), g AS (
    SELECT *, CASE WHEN good THEN body END AS good_body FROM f
), a AS (
    SELECT *, CASE WHEN good THEN coalesce((
        SELECT sum(coalesce(json_array_length(json_extract(d, '$.Arrive')), 0))
        FROM (SELECT unnest(from_json(json_extract(good_body, '$.data'), '["json"]')) AS d)), 0) END AS n_arr
    FROM g
)
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS poll_date,
       count(*) AS n_calls,
       count(*) FILTER (WHERE NOT failed) AS n_success,
       count(*) FILTER (WHERE failed) AS n_failed,
       count(*) FILTER (WHERE http_status <> 200) AS n_http_errors,
       CAST(coalesce(sum(n_arr), 0) AS BIGINT) AS n_arrivals,
       CASE WHEN count(*) FILTER (WHERE good) > 0
            THEN coalesce(sum(n_arr), 0)::DOUBLE / count(*) FILTER (WHERE good) END AS arrivals_per_poll,
       count(DISTINCT resource_key) AS n_stops,
       count(DISTINCT resource_key) * 1440 AS projected_daily_calls,
       count(DISTINCT resource_key) * 1440 > 200000 AS quota_warning
FROM a
GROUP BY 1
