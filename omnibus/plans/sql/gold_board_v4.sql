-- with: seed_served_stops, two_slot_eta, observed_headway, apply_alerts
-- The 29-column board at 2026-03-30 00:00 UTC (stale after 180 s): seeded keys with two slots, frequency, active alert.
WITH c AS (
    SELECT ingested_at, ingest_id, unnest(from_json(json_extract(body, '$.data'), '["json"]')) AS d
    FROM api_responses
    WHERE resource_kind = 'calendar' AND http_status = 200 AND json_valid(body)
      AND json_extract_string(body, '$.code') = '00'
), cal AS (
    SELECT CAST(try_strptime(regexp_replace(json_extract_string(d, '$.date'), '^\s+|\s+$', '', 'g'), '%d/%m/%Y') AS DATE)
               AS cal_date,
           regexp_replace(json_extract_string(d, '$.dayType'), '^\s+|\s+$', '', 'g') AS day_type, ingested_at, ingest_id
    FROM c
), as_of_day AS (
    SELECT coalesce(
        (SELECT day_type FROM cal
         WHERE cal_date = CAST(timezone('Europe/Madrid', TIMESTAMPTZ '2026-03-30 00:00:00+00') AS DATE) AND day_type IS NOT NULL
         ORDER BY ingested_at DESC, ingest_id DESC, day_type DESC LIMIT 1),
        CASE dayofweek(CAST(timezone('Europe/Madrid', TIMESTAMPTZ '2026-03-30 00:00:00+00') AS DATE))
             WHEN 6 THEN 'SA' WHEN 0 THEN 'FE' ELSE 'LA' END) AS day_type
)
SELECT s.stop_id, s.line_id, s.direction_id, s.line_label, s.stop_name,
       CASE WHEN s.direction_id = 0 THEN s.name_b ELSE s.name_a END AS direction_text, s.name_a, s.name_b,
       t.destination, t.eta_seconds_1, t.bus_id_1, t.eta_seconds_2, t.bus_id_2,
       t.eta_seconds_1 IS NOT NULL AS has_upcoming_bus,
       epoch_us(TIMESTAMPTZ '2026-03-30 00:00:00+00')
           - epoch_us(coalesce(t.last_poll, TIMESTAMPTZ '2026-03-30 00:00:00+00')) > 180 * 1000000 AS is_stale,
       s.is_terminus AND t.eta_seconds_1 IS NULL AS origin_stop_notice, s.is_terminus,
       DATE '2026-03-30' AS catalog_loaded_at, d.day_type,
       coalesce(t.last_poll, TIMESTAMPTZ '2026-03-30 00:00:00+00') AS updated_at,
       h.freq_observed_weekday_min, h.freq_observed_weekend_min,
       coalesce(h.freq_sample_size_weekday, 0) AS freq_sample_size_weekday,
       coalesce(h.freq_sample_size_weekend, 0) AS freq_sample_size_weekend,
       a.alert_id IS NOT NULL AS alert_active, a.alert_header, a.alert_cause, a.alert_effect, a.alert_url
FROM seed_served_stops s
LEFT JOIN two_slot_eta t ON t.stop_id = s.stop_id AND t.line_id = s.line_id AND t.direction_id = s.direction_id
LEFT JOIN observed_headway h ON h.line_id = s.line_id
LEFT JOIN apply_alerts a ON a.line_id = s.line_id
CROSS JOIN as_of_day d
