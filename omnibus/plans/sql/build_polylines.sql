-- One polyline per shape: readable points ordered by integer sequence, then lon, then lat.
WITH raw AS (
    SELECT nullif(regexp_replace(coalesce(shape_id, ''), '^\s+|\s+$', '', 'g'), '') AS shape_id,
           regexp_replace(coalesce(shape_pt_sequence, ''), '^\s+|\s+$', '', 'g') AS sq,
           regexp_replace(coalesce(shape_pt_lat, ''), '^\s+|\s+$', '', 'g') AS la,
           regexp_replace(coalesce(shape_pt_lon, ''), '^\s+|\s+$', '', 'g') AS lo
    FROM gtfs_shapes
), pts AS (
    SELECT shape_id,
           CASE WHEN regexp_full_match(sq, '[+-]?[0-9]+') THEN try_cast(sq AS BIGINT) END AS seq,
           CASE WHEN regexp_full_match(la, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN la::DOUBLE END AS lat,
           CASE WHEN regexp_full_match(lo, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN lo::DOUBLE END AS lon
    FROM raw
)
SELECT shape_id, CAST(count(*) AS INTEGER) AS n_points,
       list({'lon': lon, 'lat': lat} ORDER BY seq, lon, lat) AS points
FROM pts
WHERE shape_id IS NOT NULL AND seq IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
GROUP BY shape_id
