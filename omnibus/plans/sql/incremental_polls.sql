-- with: ingest_arrivals
-- Landed polls strictly newer than the high-water mark 2026-03-29 00:00 UTC (no look-back).
SELECT * FROM ingest_arrivals WHERE ingested_at > TIMESTAMPTZ '2026-03-29 00:00:00+00'
