-- with: silver_alerts_v4
-- Per line, the alert active at 2026-03-30 00:00 UTC: latest start (NULL earliest), then smallest alert id.
SELECT line_id, alert_id, alert_header, alert_cause, alert_effect, alert_url, active_period_start, active_period_end
FROM silver_alerts_v4
WHERE map_ok
  AND (active_period_start IS NULL OR active_period_start <= TIMESTAMPTZ '2026-03-30 00:00:00+00')
  AND (active_period_end IS NULL OR TIMESTAMPTZ '2026-03-30 00:00:00+00' < active_period_end)
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY active_period_start DESC NULLS LAST, alert_id) = 1
