-- with: build_polylines
-- First run of points within 1.2 km of the centre plus the first point after it; the whole line when under two points.
WITH d AS (
    SELECT shape_id, points,
           list_transform(points, lambda p: 2 * 6371.0 * asin(sqrt(pow(sin(radians(40.41862 - p.lat) / 2), 2)
               + cos(radians(p.lat)) * cos(radians(40.41862)) * pow(sin(radians(-3.70107 - p.lon) / 2), 2))) <= 1.2)
               AS inside
    FROM build_polylines
), s AS (
    SELECT *, list_position(inside, true) AS start FROM d
), e AS (
    SELECT *, coalesce(list_min(list_filter(range(1, len(points) + 1), lambda i: i > start AND NOT inside[i])),
                       len(points)) AS stop
    FROM s
), c AS (
    SELECT shape_id, points,
           CASE WHEN start IS NOT NULL AND start > 0 AND stop - start + 1 >= 2 THEN points[start:stop] ELSE points END AS clipped_points
    FROM e
)
SELECT shape_id, CAST(len(clipped_points) AS INTEGER) AS n_points, clipped_points AS points,
       len(clipped_points) <> len(points) AS clipped
FROM c
