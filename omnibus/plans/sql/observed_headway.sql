-- with: silver_arrives_v4, seed_served_stops
-- Exact median minutes between successive bus observations per line and day window; NULL under 20 observations.
WITH f AS (
    SELECT line_id, bus_id, CAST(epoch(datetime_polling) AS BIGINT) AS t,
           CASE WHEN day_type = 'LA' THEN 'weekday' WHEN day_type IN ('SA', 'FE') THEN 'weekend' END AS win
    FROM silver_arrives_v4 WHERE map_ok AND bus_id IS NOT NULL AND line_id IS NOT NULL
), obs AS (
    SELECT line_id, win, bus_id, floor(t / 60) AS bucket, min(t) AS t FROM f WHERE win IS NOT NULL
    GROUP BY line_id, win, bus_id, floor(t / 60)
), g AS (
    SELECT line_id, win, t - lag(t) OVER (PARTITION BY line_id, win ORDER BY t) AS gap FROM obs
), med AS (
    SELECT line_id, win, quantile_cont(gap, 0.5) AS m FROM g GROUP BY line_id, win
), sizes AS (
    SELECT line_id, win, count(*) AS n FROM obs GROUP BY line_id, win
), per AS (
    SELECT s.line_id, s.win, s.n, CASE WHEN s.n >= 20 THEN m.m / 60.0 END AS freq
    FROM sizes s LEFT JOIN med m ON m.line_id = s.line_id AND m.win = s.win
)
SELECT l.line_id,
       max(CASE WHEN per.win = 'weekday' THEN per.freq END) AS freq_observed_weekday_min,
       max(CASE WHEN per.win = 'weekend' THEN per.freq END) AS freq_observed_weekend_min,
       CAST(coalesce(max(CASE WHEN per.win = 'weekday' THEN per.n END), 0) AS INTEGER) AS freq_sample_size_weekday,
       CAST(coalesce(max(CASE WHEN per.win = 'weekend' THEN per.n END), 0) AS INTEGER) AS freq_sample_size_weekend
FROM (SELECT DISTINCT line_id FROM seed_served_stops) l LEFT JOIN per ON per.line_id = l.line_id
GROUP BY l.line_id
