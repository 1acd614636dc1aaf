-- with: seed_served_stops, stops_dim, day_types, ingest_arrivals
-- v4 poll facts: a row per observed bus of a seeded line or of an unknown label, or one empty row per poll and seeded line and direction
-- without a bus; unresolved labels are kept with map_ok false.
WITH r AS (
    SELECT DISTINCT ON (ingest_id) * FROM api_responses WHERE resource_kind = 'arrives'
), ok AS (
    SELECT ingest_id, ingested_at, resource_key AS request_key, body, sha256(body) AS sha,
           regexp_replace(coalesce(json_extract_string(body, '$.datetime'), ''), '^\s+|\s+$', '', 'g') AS dt
    FROM r
    WHERE http_status = 200 AND json_valid(body) AND json_extract_string(body, '$.code') = '00'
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
           regexp_replace(json_extract_string(it, '$.line'), '^\s+|\s+$', '', 'g') AS label_as_given,
           regexp_replace(coalesce(json_extract_string(it, '$.bus'), ''), '^\s+|\s+$', '', 'g') AS bus_raw,
           regexp_replace(coalesce(json_extract_string(it, '$.stop'), ''), '^\s+|\s+$', '', 'g') AS stop_raw,
           regexp_replace(coalesce(json_extract_string(it, '$.estimateArrive'), ''), '^\s+|\s+$', '', 'g') AS eta_raw,
           coalesce(json_extract_string(it, '$.destination'), '') AS destination
    FROM items
), clean AS (
    SELECT ingest_id, item_pos, ingested_at, request_key, sha, poll_time, line_label, label_as_given, destination,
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
    SELECT k.*, coalesce(k.l1, level2.l2, level3.l3) AS line_id,
           CASE WHEN k.l1 IS NOT NULL THEN 1 WHEN level2.l2 IS NOT NULL THEN 2 WHEN level3.l3 IS NOT NULL THEN 3 END AS level
    FROM keyed k
    LEFT JOIN level2 ON level2.stop_id = k.stop_int AND level2.line_label = k.line_label
    LEFT JOIN level3 ON level3.line_label = k.line_label
), line_stop_rows AS (
    SELECT * FROM api_responses
    WHERE resource_kind = 'line_stops' AND http_status = 200 AND json_valid(body)
      AND json_extract_string(body, '$.code') = '00'
), latest_lists AS (
    SELECT * FROM line_stop_rows QUALIFY row_number() OVER (PARTITION BY resource_key ORDER BY ingested_at DESC, ingest_id DESC) = 1
), stop_lists AS (
    SELECT ingested_at, resource_key, unnest(from_json(json_extract(body, '$.data'), '["json"]')) AS d FROM latest_lists
), names AS (
    SELECT regexp_replace(json_extract_string(d, '$.line'), '^\s+|\s+$', '', 'g') AS line_id,
           json_extract_string(d, '$.nameA') AS name_a, json_extract_string(d, '$.nameB') AS name_b
    FROM stop_lists
    QUALIFY row_number() OVER (PARTITION BY regexp_replace(json_extract_string(d, '$.line'), '^\s+|\s+$', '', 'g')
                               ORDER BY ingested_at DESC, resource_key DESC, json_extract_string(d, '$.nameA') DESC,
                                        json_extract_string(d, '$.nameB') DESC) = 1
), folded AS (
    SELECT r.ingest_id, r.item_pos, r.line_id, r.destination,
           trim(regexp_replace(regexp_replace(strip_accents(upper(r.destination)), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g'))
               AS d,
           trim(regexp_replace(regexp_replace(strip_accents(upper(n.name_a)), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g'))
               AS fa,
           trim(regexp_replace(regexp_replace(strip_accents(upper(n.name_b)), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g'))
               AS fb
    FROM resolved r LEFT JOIN names n ON n.line_id = r.line_id
    WHERE r.line_label <> '' AND r.bus_id <> '' AND r.line_id IS NOT NULL
), m AS (
    SELECT *, d <> '' AND coalesce(d = fa, false) AS is_a, d <> '' AND coalesce(d = fb, false) AS is_b FROM folded
), dir AS (
    SELECT ingest_id, item_pos,
           CASE WHEN is_b AND NOT is_a THEN 0 WHEN is_a AND NOT is_b THEN 1 END AS direction_id
    FROM m
), items_all AS (
    SELECT r.ingest_id, r.item_pos, r.request_key, r.line_label, r.bus_id, r.destination, r.eta_seconds, r.poll_time,
           r.ingested_at, r.line_id, d.direction_id
    FROM resolved r LEFT JOIN dir d ON d.ingest_id = r.ingest_id AND d.item_pos = r.item_pos
    WHERE r.line_label <> '' AND r.bus_id <> ''
), seeded_stops AS (
    SELECT DISTINCT stop_id FROM seed_served_stops
), seed_lines AS (
    SELECT DISTINCT stop_id, line_id FROM seed_served_stops
), bus AS (
    SELECT i.*, sd.stop_id IS NOT NULL AS in_sd, sl.stop_id IS NOT NULL AS in_sl
    FROM items_all i
    LEFT JOIN seed_served_stops sd
      ON sd.stop_id = i.request_key AND sd.line_id = i.line_id AND sd.direction_id = i.direction_id
    LEFT JOIN seed_lines sl ON sl.stop_id = i.request_key AND sl.line_id = i.line_id
), kept AS (
    SELECT ingest_id, item_pos, request_key AS stop_id, line_id, line_label, bus_id, destination, eta_seconds,
           CASE WHEN line_id IS NOT NULL THEN direction_id END AS direction_id, poll_time, ingested_at,
           line_id IS NOT NULL AS map_ok
    FROM bus
    WHERE line_id IS NULL OR (direction_id IS NOT NULL AND in_sd) OR (direction_id IS NULL AND in_sl)
), polls_seeded AS (
    SELECT a.ingest_id, a.request_key AS stop_id, d.poll_time, a.ingested_at
    FROM day_types d JOIN ingest_arrivals a ON a.ingest_id = d.ingest_id
    WHERE a.request_key IN (SELECT stop_id FROM seeded_stops)
), seen AS (
    SELECT DISTINCT ingest_id, line_id, direction_id FROM kept WHERE map_ok AND direction_id IS NOT NULL
), empty_rows AS (
    SELECT p.ingest_id, CAST(NULL AS BIGINT) AS item_pos, p.stop_id, s.line_id, s.line_label,
           CAST(NULL AS VARCHAR) AS bus_id, CAST(NULL AS VARCHAR) AS destination, CAST(NULL AS INTEGER) AS eta_seconds,
           s.direction_id, p.poll_time, p.ingested_at, true AS map_ok
    FROM polls_seeded p JOIN seed_served_stops s ON s.stop_id = p.stop_id
    WHERE NOT EXISTS (SELECT 1 FROM seen
                      WHERE seen.ingest_id = p.ingest_id AND seen.line_id = s.line_id AND seen.direction_id = s.direction_id)
), all_rows AS (
    SELECT * FROM kept UNION ALL SELECT * FROM empty_rows
), by_line AS (
    SELECT stop_id, line_id, min(name_a) AS la, min(name_b) AS lb FROM seed_served_stops GROUP BY stop_id, line_id
), by_stop AS (
    SELECT stop_id, min(stop_name) AS stop_name FROM seed_served_stops GROUP BY stop_id
), described AS (
    SELECT w.*, coalesce(k.name_a, bl.la) AS na, coalesce(k.name_b, bl.lb) AS nb, k.is_terminus, k.line_label AS seed_label,
           bs.stop_name, sd.stop_lat, sd.stop_lon, dt.day_type,
           regexp_replace(w.stop_id, '^\s+|\s+$', '', 'g') AS st
    FROM all_rows w
    LEFT JOIN seed_served_stops k ON k.stop_id = w.stop_id AND k.line_id = w.line_id AND k.direction_id = w.direction_id
    LEFT JOIN by_line bl ON bl.stop_id = w.stop_id AND bl.line_id = w.line_id
    LEFT JOIN by_stop bs ON bs.stop_id = w.stop_id
    LEFT JOIN day_types dt ON dt.ingest_id = w.ingest_id
    LEFT JOIN stops_dim sd ON sd.stop_id = CASE
        WHEN regexp_full_match(regexp_replace(w.stop_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN try_cast(regexp_replace(w.stop_id, '^\s+|\s+$', '', 'g') AS INTEGER)
        WHEN regexp_matches(regexp_replace(w.stop_id, '^\s+|\s+$', '', 'g'), '[0-9]+$')
            THEN try_cast(regexp_extract(regexp_replace(w.stop_id, '^\s+|\s+$', '', 'g'), '([0-9]+)$', 1) AS INTEGER) END
), keyed_rows AS (
    SELECT sha256(coalesce(stop_id, '') || '|' || coalesce(coalesce(line_id, line_label), '') || '|' ||
                  coalesce(CAST(direction_id AS VARCHAR), '') || '|' || coalesce(bus_id, '') || '|' ||
                  strftime(poll_time, '%Y-%m-%dT%H:%M:%S')) AS _rk,
           stop_id, line_id, coalesce(seed_label, line_label) AS line_label, CAST(direction_id AS INTEGER) AS direction_id,
           bus_id, destination, eta_seconds, poll_time AS datetime_polling, ingested_at, stop_name, stop_lat, stop_lon,
           CASE WHEN direction_id = 0 THEN nb WHEN direction_id = 1 THEN na END AS direction_text,
           na AS name_a, nb AS name_b, is_terminus, DATE '2026-03-30' AS catalog_loaded_at, day_type, map_ok,
           ingest_id, coalesce(item_pos, 2147483647) AS pos
    FROM described
)
SELECT _rk, stop_id, line_id, line_label, direction_id, bus_id, destination, eta_seconds, datetime_polling, ingested_at,
       stop_name, stop_lat, stop_lon, direction_text, name_a, name_b, is_terminus, catalog_loaded_at, day_type, map_ok
FROM keyed_rows
QUALIFY row_number() OVER (PARTITION BY _rk ORDER BY ingested_at, pos, ingest_id) = 1
