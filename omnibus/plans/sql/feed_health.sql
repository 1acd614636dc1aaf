-- with: ingest_arrivals, transform_v1
-- Per polled stop: good polls, exact median seconds between them, share of the week's minute buckets with a good poll,
-- and share of its board rows that are fresh.
WITH good AS (
    SELECT DISTINCT request_stop_id, ingested_at FROM ingest_arrivals WHERE api_code = '00' AND request_stop_id IS NOT NULL
), g AS (
    SELECT *, epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER (PARTITION BY request_stop_id ORDER BY ingested_at)
           AS gap FROM good
), med AS (
    SELECT request_stop_id, count(*) AS n_good_polls, quantile_cont(gap, 0.5) / 1e6 AS median_interval_s FROM g GROUP BY 1
), up AS (
    SELECT request_stop_id,
           count(DISTINCT floor((epoch_us(ingested_at) - epoch_us(TIMESTAMPTZ '2026-03-23 00:00:00+00')) / 60000000)) / 10080.0
               AS uptime
    FROM good
    WHERE ingested_at >= TIMESTAMPTZ '2026-03-23 00:00:00+00' AND ingested_at < TIMESTAMPTZ '2026-03-30 00:00:00+00'
    GROUP BY 1
), fr AS (
    SELECT stop_id, avg(CASE WHEN is_stale THEN 0.0 ELSE 1.0 END) AS fresh_share FROM transform_v1 GROUP BY 1
)
SELECT m.request_stop_id, m.n_good_polls, m.median_interval_s, coalesce(u.uptime, 0.0) AS uptime, f.fresh_share
FROM med m LEFT JOIN up u ON u.request_stop_id = m.request_stop_id LEFT JOIN fr f ON f.stop_id = m.request_stop_id
