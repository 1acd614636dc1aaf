-- Observations of polls landed from 2026-03-27 whose key the observations of earlier polls lack.
WITH target AS (
    WITH r AS (
        SELECT DISTINCT ON (ingest_id) * FROM api_responses WHERE resource_kind = 'arrives'
    ), ok AS (
        SELECT ingest_id, ingested_at, resource_key AS request_key, body, sha256(body) AS sha,
               regexp_replace(coalesce(json_extract_string(body, '$.datetime'), ''), '^\s+|\s+$', '', 'g') AS dt
        FROM r
        WHERE http_status = 200 AND json_valid(body) AND json_extract_string(body, '$.code') = '00'
          AND ingested_at < TIMESTAMPTZ '2026-03-27 00:00:00+00'
    ), polls AS (
        SELECT *,
               CASE WHEN NOT regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                        THEN NULL
                    WHEN dt LIKE '%Z' THEN timezone('UTC', try_strptime(substr(dt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
                    WHEN regexp_matches(dt, '[+-][0-9]{2}:[0-9]{2}$')
                        THEN try_strptime(substr(dt, 1, 19) || right(dt, 6), '%Y-%m-%dT%H:%M:%S%z')
                    ELSE timezone('Europe/Madrid', try_strptime(substr(dt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
               END AS poll_time,
               coalesce(from_json(json_extract(body, '$.data'), '["json"]'), []) AS data
        FROM ok
    ), lists AS (
        SELECT ingest_id, ingested_at, request_key, sha, poll_time,
               flatten(list_transform(data, lambda d: coalesce(from_json(json_extract(d, '$.Arrive'), '["json"]'), [])))
                   AS items,
               flatten(list_transform(data, lambda d: flatten(list_transform(
                   coalesce(from_json(json_extract(d, '$.StopInfo'), '["json"]'), []),
                   lambda s: coalesce(from_json(json_extract(s, '$.lines'), '["json"]'), []))))) AS lines
        FROM polls WHERE poll_time IS NOT NULL
    ), items AS (
        SELECT ingest_id, ingested_at, request_key, sha, poll_time, lines,
               unnest(items) AS it, unnest(range(len(items))) AS item_pos
        FROM lists
    ), fields AS (
        SELECT *,
               regexp_replace(coalesce(json_extract_string(it, '$.line'), ''), '^\s+|\s+$', '', 'g') AS line_label,
               regexp_replace(coalesce(json_extract_string(it, '$.bus'), ''), '^\s+|\s+$', '', 'g') AS bus_raw,
               regexp_replace(coalesce(json_extract_string(it, '$.stop'), ''), '^\s+|\s+$', '', 'g') AS stop_raw,
               regexp_replace(coalesce(json_extract_string(it, '$.estimateArrive'), ''), '^\s+|\s+$', '', 'g') AS eta_raw,
               coalesce(json_extract_string(it, '$.destination'), '') AS destination
        FROM items
    ), clean AS (
        SELECT ingest_id, item_pos, ingested_at, sha, poll_time, line_label, destination,
               CASE WHEN regexp_full_match(bus_raw, '-?[0-9]+\.0*') THEN regexp_extract(bus_raw, '^(-?[0-9]+)', 1)
                    ELSE bus_raw END AS bus_id,
               CASE WHEN regexp_full_match(eta_raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                    THEN try_cast(trunc(eta_raw::DOUBLE) AS INTEGER) END AS eta_seconds,
               coalesce(nullif(CASE WHEN regexp_full_match(stop_raw, '-?[0-9]+\.0*') THEN regexp_extract(stop_raw, '^(-?[0-9]+)', 1)
                                    ELSE stop_raw END, ''), request_key) AS stop_txt,
               regexp_replace(coalesce(json_extract_string(list_filter(lines, lambda l:
                   regexp_replace(coalesce(json_extract_string(l, '$.label'), ''), '^\s+|\s+$', '', 'g') = line_label
                   AND regexp_replace(coalesce(json_extract_string(l, '$.line'), ''), '^\s+|\s+$', '', 'g') <> ''
                   AND json_extract_string(l, '$.label') IS NOT NULL)[-1], '$.line'), ''), '^\s+|\s+$', '', 'g') AS l1_raw
        FROM fields
    ), keyed AS (
        SELECT *, nullif(l1_raw, '') AS l1,
               CASE WHEN regexp_full_match(regexp_replace(stop_txt, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                        THEN try_cast(regexp_replace(stop_txt, '^\s+|\s+$', '', 'g') AS INTEGER)
                    WHEN regexp_matches(regexp_replace(stop_txt, '^\s+|\s+$', '', 'g'), '[0-9]+$')
                        THEN try_cast(regexp_extract(regexp_replace(stop_txt, '^\s+|\s+$', '', 'g'), '([0-9]+)$', 1) AS INTEGER)
               END AS stop_int
        FROM clean
    ), gstops AS (
        SELECT DISTINCT CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS INTEGER)
                             WHEN regexp_matches(t, '[0-9]+$') THEN try_cast(regexp_extract(t, '([0-9]+)$', 1) AS INTEGER)
                        END AS stop_id
        FROM (SELECT regexp_replace(coalesce(stop_id, ''), '^\s+|\s+$', '', 'g') AS t FROM gtfs_stops)
    ), labels AS (
        SELECT route_id AS line_id,
               coalesce(nullif(regexp_replace(coalesce(route_short_name, ''), '^\s+|\s+$', '', 'g'), ''), route_id) AS line_label
        FROM gtfs_routes
    ), served AS (
        SELECT DISTINCT
               CASE WHEN regexp_full_match(st.t, '[+-]?[0-9]+') THEN try_cast(st.t AS INTEGER)
                    WHEN regexp_matches(st.t, '[0-9]+$') THEN try_cast(regexp_extract(st.t, '([0-9]+)$', 1) AS INTEGER)
               END AS stop_id, tr.route_id AS line_id
        FROM (SELECT trip_id, regexp_replace(coalesce(stop_id, ''), '^\s+|\s+$', '', 'g') AS t FROM gtfs_stop_times) st
        JOIN gtfs_trips tr USING (trip_id)
        WHERE try_cast(regexp_replace(tr.direction_id, '^\s+|\s+$', '', 'g') AS INTEGER) IN (0, 1)
    ), level2 AS (
        SELECT s.stop_id, l.line_label, min(s.line_id) AS l2
        FROM served s JOIN labels l USING (line_id)
        WHERE s.stop_id IN (SELECT stop_id FROM gstops WHERE stop_id IS NOT NULL)
        GROUP BY s.stop_id, l.line_label
    ), level3 AS (
        SELECT line_label, min(line_id) AS l3 FROM labels GROUP BY line_label
    ), resolved AS (
        SELECT k.*, coalesce(k.l1, level2.l2, level3.l3) AS line_id
        FROM keyed k
        LEFT JOIN level2 ON level2.stop_id = k.stop_int AND level2.line_label = k.line_label
        LEFT JOIN level3 ON level3.line_label = k.line_label
    ), cand AS (
        SELECT sha256(CAST(stop_int AS VARCHAR) || line_id || bus_id || strftime(poll_time, '%Y-%m-%dT%H:%M:%S')) AS _rk,
               stop_int AS stop_id, line_id, line_label, bus_id, destination, eta_seconds,
               poll_time AS datetime_polling, ingested_at, sha, ingest_id, item_pos
        FROM resolved
        WHERE line_label <> '' AND bus_id <> '' AND stop_int IS NOT NULL AND line_id IS NOT NULL
    )
    SELECT _rk, stop_id, line_id, line_label, bus_id, destination, eta_seconds, datetime_polling, ingested_at
    FROM cand
    QUALIFY row_number() OVER (PARTITION BY _rk ORDER BY ingested_at, sha, ingest_id, item_pos) = 1
), batch AS (
    WITH r AS (
        SELECT DISTINCT ON (ingest_id) * FROM api_responses WHERE resource_kind = 'arrives'
    ), ok AS (
        SELECT ingest_id, ingested_at, resource_key AS request_key, body, sha256(body) AS sha,
               regexp_replace(coalesce(json_extract_string(body, '$.datetime'), ''), '^\s+|\s+$', '', 'g') AS dt
        FROM r
        WHERE http_status = 200 AND json_valid(body) AND json_extract_string(body, '$.code') = '00'
          AND ingested_at >= TIMESTAMPTZ '2026-03-27 00:00:00+00'
    ), polls AS (
        SELECT *,
               CASE WHEN NOT regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
                        THEN NULL
                    WHEN dt LIKE '%Z' THEN timezone('UTC', try_strptime(substr(dt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
                    WHEN regexp_matches(dt, '[+-][0-9]{2}:[0-9]{2}$')
                        THEN try_strptime(substr(dt, 1, 19) || right(dt, 6), '%Y-%m-%dT%H:%M:%S%z')
                    ELSE timezone('Europe/Madrid', try_strptime(substr(dt, 1, 19), '%Y-%m-%dT%H:%M:%S'))
               END AS poll_time,
               coalesce(from_json(json_extract(body, '$.data'), '["json"]'), []) AS data
        FROM ok
    ), lists AS (
        SELECT ingest_id, ingested_at, request_key, sha, poll_time,
               flatten(list_transform(data, lambda d: coalesce(from_json(json_extract(d, '$.Arrive'), '["json"]'), [])))
                   AS items,
               flatten(list_transform(data, lambda d: flatten(list_transform(
                   coalesce(from_json(json_extract(d, '$.StopInfo'), '["json"]'), []),
                   lambda s: coalesce(from_json(json_extract(s, '$.lines'), '["json"]'), []))))) AS lines
        FROM polls WHERE poll_time IS NOT NULL
    ), items AS (
        SELECT ingest_id, ingested_at, request_key, sha, poll_time, lines,
               unnest(items) AS it, unnest(range(len(items))) AS item_pos
        FROM lists
    ), fields AS (
        SELECT *,
               regexp_replace(coalesce(json_extract_string(it, '$.line'), ''), '^\s+|\s+$', '', 'g') AS line_label,
               regexp_replace(coalesce(json_extract_string(it, '$.bus'), ''), '^\s+|\s+$', '', 'g') AS bus_raw,
               regexp_replace(coalesce(json_extract_string(it, '$.stop'), ''), '^\s+|\s+$', '', 'g') AS stop_raw,
               regexp_replace(coalesce(json_extract_string(it, '$.estimateArrive'), ''), '^\s+|\s+$', '', 'g') AS eta_raw,
               coalesce(json_extract_string(it, '$.destination'), '') AS destination
        FROM items
    ), clean AS (
        SELECT ingest_id, item_pos, ingested_at, sha, poll_time, line_label, destination,
               CASE WHEN regexp_full_match(bus_raw, '-?[0-9]+\.0*') THEN regexp_extract(bus_raw, '^(-?[0-9]+)', 1)
                    ELSE bus_raw END AS bus_id,
               CASE WHEN regexp_full_match(eta_raw, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                    THEN try_cast(trunc(eta_raw::DOUBLE) AS INTEGER) END AS eta_seconds,
               coalesce(nullif(CASE WHEN regexp_full_match(stop_raw, '-?[0-9]+\.0*') THEN regexp_extract(stop_raw, '^(-?[0-9]+)', 1)
                                    ELSE stop_raw END, ''), request_key) AS stop_txt,
               regexp_replace(coalesce(json_extract_string(list_filter(lines, lambda l:
                   regexp_replace(coalesce(json_extract_string(l, '$.label'), ''), '^\s+|\s+$', '', 'g') = line_label
                   AND regexp_replace(coalesce(json_extract_string(l, '$.line'), ''), '^\s+|\s+$', '', 'g') <> ''
                   AND json_extract_string(l, '$.label') IS NOT NULL)[-1], '$.line'), ''), '^\s+|\s+$', '', 'g') AS l1_raw
        FROM fields
    ), keyed AS (
        SELECT *, nullif(l1_raw, '') AS l1,
               CASE WHEN regexp_full_match(regexp_replace(stop_txt, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
                        THEN try_cast(regexp_replace(stop_txt, '^\s+|\s+$', '', 'g') AS INTEGER)
                    WHEN regexp_matches(regexp_replace(stop_txt, '^\s+|\s+$', '', 'g'), '[0-9]+$')
                        THEN try_cast(regexp_extract(regexp_replace(stop_txt, '^\s+|\s+$', '', 'g'), '([0-9]+)$', 1) AS INTEGER)
               END AS stop_int
        FROM clean
    ), gstops AS (
        SELECT DISTINCT CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN try_cast(t AS INTEGER)
                             WHEN regexp_matches(t, '[0-9]+$') THEN try_cast(regexp_extract(t, '([0-9]+)$', 1) AS INTEGER)
                        END AS stop_id
        FROM (SELECT regexp_replace(coalesce(stop_id, ''), '^\s+|\s+$', '', 'g') AS t FROM gtfs_stops)
    ), labels AS (
        SELECT route_id AS line_id,
               coalesce(nullif(regexp_replace(coalesce(route_short_name, ''), '^\s+|\s+$', '', 'g'), ''), route_id) AS line_label
        FROM gtfs_routes
    ), served AS (
        SELECT DISTINCT
               CASE WHEN regexp_full_match(st.t, '[+-]?[0-9]+') THEN try_cast(st.t AS INTEGER)
                    WHEN regexp_matches(st.t, '[0-9]+$') THEN try_cast(regexp_extract(st.t, '([0-9]+)$', 1) AS INTEGER)
               END AS stop_id, tr.route_id AS line_id
        FROM (SELECT trip_id, regexp_replace(coalesce(stop_id, ''), '^\s+|\s+$', '', 'g') AS t FROM gtfs_stop_times) st
        JOIN gtfs_trips tr USING (trip_id)
        WHERE try_cast(regexp_replace(tr.direction_id, '^\s+|\s+$', '', 'g') AS INTEGER) IN (0, 1)
    ), level2 AS (
        SELECT s.stop_id, l.line_label, min(s.line_id) AS l2
        FROM served s JOIN labels l USING (line_id)
        WHERE s.stop_id IN (SELECT stop_id FROM gstops WHERE stop_id IS NOT NULL)
        GROUP BY s.stop_id, l.line_label
    ), level3 AS (
        SELECT line_label, min(line_id) AS l3 FROM labels GROUP BY line_label
    ), resolved AS (
        SELECT k.*, coalesce(k.l1, level2.l2, level3.l3) AS line_id
        FROM keyed k
        LEFT JOIN level2 ON level2.stop_id = k.stop_int AND level2.line_label = k.line_label
        LEFT JOIN level3 ON level3.line_label = k.line_label
    ), cand AS (
        SELECT sha256(CAST(stop_int AS VARCHAR) || line_id || bus_id || strftime(poll_time, '%Y-%m-%dT%H:%M:%S')) AS _rk,
               stop_int AS stop_id, line_id, line_label, bus_id, destination, eta_seconds,
               poll_time AS datetime_polling, ingested_at, sha, ingest_id, item_pos
        FROM resolved
        WHERE line_label <> '' AND bus_id <> '' AND stop_int IS NOT NULL AND line_id IS NOT NULL
    )
    SELECT _rk, stop_id, line_id, line_label, bus_id, destination, eta_seconds, datetime_polling, ingested_at
    FROM cand
    QUALIFY row_number() OVER (PARTITION BY _rk ORDER BY ingested_at, sha, ingest_id, item_pos) = 1
)
SELECT * FROM batch WHERE _rk NOT IN (SELECT _rk FROM target)
