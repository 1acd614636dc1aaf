-- Alert history: one row per alert, informed line and snapshot, from the earliest ingest.
WITH f AS (
    SELECT ingest_id, ingested_at, body FROM api_responses
    WHERE resource_kind = 'servicealerts' AND http_status = 200 AND json_valid(body)
), s AS (
    SELECT ingest_id, ingested_at,
           to_timestamp(CAST(json_extract_string(body, '$.header.timestamp') AS BIGINT)) AS snapshot_at,
           unnest(coalesce(from_json(json_extract(body, '$.entity'), '["json"]'), [])) AS e
    FROM f
), a AS (
    SELECT ingest_id, ingested_at, snapshot_at, json_extract_string(e, '$.id') AS alert_id,
           json_extract_string(e, '$.alert.cause') AS alert_cause, json_extract_string(e, '$.alert.effect') AS alert_effect,
           coalesce(from_json(json_extract(e, '$.alert.header_text.translation'), '["json"]'), []) AS ht,
           coalesce(from_json(json_extract(e, '$.alert.url.translation'), '["json"]'), []) AS ut,
           coalesce(from_json(json_extract(e, '$.alert.active_period'), '["json"]'), []) AS periods,
           list_distinct(list_filter(list_transform(
               coalesce(from_json(json_extract(e, '$.alert.informed_entity'), '["json"]'), []),
               lambda x: regexp_replace(json_extract_string(x, '$.route_id'), '^\s+|\s+$', '', 'g')),
               lambda r: r IS NOT NULL AND r <> '')) AS routes
    FROM s
), p AS (
    SELECT *,
           coalesce(json_extract_string(list_filter(ht, lambda x: json_extract_string(x, '$.language') = 'es')[1], '$.text'),
                    json_extract_string(ht[1], '$.text')) AS alert_header,
           coalesce(json_extract_string(list_filter(ut, lambda x: json_extract_string(x, '$.language') = 'es')[1], '$.text'),
                    json_extract_string(ut[1], '$.text')) AS alert_url,
           list_sort(list_transform(list_filter(periods, lambda q: json_extract_string(q, '$.end') IS NULL
                                                OR CAST(json_extract_string(q, '$.end') AS BIGINT) > epoch(snapshot_at)),
                                    lambda q: {'has': json_extract_string(q, '$.start') IS NOT NULL,
                                               's': CAST(json_extract_string(q, '$.start') AS BIGINT),
                                               'e': CAST(json_extract_string(q, '$.end') AS BIGINT)}))[1] AS open_p,
           periods[-1] AS last_p
    FROM a
), x AS (
    SELECT ingest_id, ingested_at, snapshot_at, alert_id, alert_header, alert_cause, alert_effect, alert_url,
           CASE WHEN open_p IS NOT NULL THEN open_p.s ELSE CAST(json_extract_string(last_p, '$.start') AS BIGINT) END AS ps,
           CASE WHEN open_p IS NOT NULL THEN open_p.e ELSE CAST(json_extract_string(last_p, '$.end') AS BIGINT) END AS pe,
           unnest(CASE WHEN len(routes) = 0 THEN [NULL] ELSE routes END) AS route_id
    FROM p
), rows AS (
    SELECT x.*, r.route_id AS line_id, r.route_id IS NOT NULL AS map_ok
    FROM x LEFT JOIN (SELECT DISTINCT route_id FROM gtfs_routes) r ON r.route_id = x.route_id
)
SELECT sha256(coalesce(alert_id, '') || '|' || coalesce(line_id, '') || '|' ||
              coalesce(strftime(snapshot_at, '%Y-%m-%dT%H:%M:%S'), '')) AS _rk,
       alert_id, line_id, alert_header, alert_cause, alert_effect, alert_url,
       to_timestamp(ps) AS active_period_start, to_timestamp(pe) AS active_period_end, snapshot_at, ingested_at, map_ok
FROM rows
QUALIFY row_number() OVER (PARTITION BY _rk ORDER BY ingested_at, ingest_id) = 1
