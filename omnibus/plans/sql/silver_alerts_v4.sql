-- with: flatten_alerts
-- Only the newest feed snapshot counts; alerts missing from it are gone.
WITH newest AS (
    SELECT max(to_timestamp(CAST(json_extract_string(body, '$.header.timestamp') AS BIGINT))) AS t
    FROM api_responses WHERE resource_kind = 'servicealerts' AND http_status = 200 AND json_valid(body)
)
SELECT * FROM flatten_alerts WHERE snapshot_at = (SELECT t FROM newest)
