"""Clipping against a plain-Python walk over random polylines, and thinning by its rule."""

import math
import random
import time

from pyspark.sql import functions as F

from omnibus.operators import geometry as geo

CENTRE = (40.41862, -3.70107)


def dist_km(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(a))


def clip_walk(points, r=1.2):
    inside = [dist_km(lat, lon, *CENTRE) <= r for lon, lat in points]
    if True not in inside:
        return points
    s = inside.index(True)
    out = []
    for i in range(s, len(points)):
        out.append(points[i])
        if not inside[i]:
            break
    return out if len(out) >= 2 else points


def random_lines(seed=3, n=60):
    rnd = random.Random(seed)
    lines = []
    for i in range(n):
        k = rnd.choice([1, 2, 3, 5, 20, 60])
        lat, lon = CENTRE[0] + rnd.uniform(-0.03, 0.03), CENTRE[1] + rnd.uniform(-0.03, 0.03)
        pts = []
        for _ in range(k):
            step = rnd.choice([0.00001, 0.00004, 0.0003, 0.004])
            lat += rnd.uniform(-step, step)
            lon += rnd.uniform(-step, step)
            pts.append((round(lon, 6), round(lat, 6)))
        lines.append((f"s{i}", pts))
    return lines


def frame(spark, lines):
    return spark.createDataFrame([(s, len(p), [{"lon": a, "lat": b} for a, b in p]) for s, p in lines],
                                 "shape_id string, n_points int, points array<struct<lon:double,lat:double>>")


def pairs(row):
    return [(p.lon, p.lat) for p in row.points]


def test_clip_matches_walk(spark):
    lines = random_lines()
    got = {r.shape_id: r for r in geo.clip_polylines(frame(spark, lines)).collect()}
    for s, pts in lines:
        want = clip_walk(pts)
        assert pairs(got[s]) == want, s
        assert got[s].clipped == (want != pts)


def test_thinned_lines_keep_what_moved(spark, tol=0.00005):
    """Both ends stay, every other kept point lies apart from the one kept before it, and no dropped point does."""
    lines = [(s, list(dict.fromkeys(pts))) for s, pts in random_lines(seed=11)]         # no point twice, so places are clear
    got = {r.shape_id: pairs(r) for r in geo.thin_polylines(frame(spark, lines)).collect()}
    dropped = 0
    for s, pts in lines:
        places = [pts.index(p) for p in got[s]]
        assert places == sorted(set(places)) and places[0] == 0 and places[-1] == len(pts) - 1
        if len(pts) <= 2:
            assert got[s] == pts
            continue
        for i, j in zip(places, places[1:]):
            far = [k for k in range(i + 1, j + 1) if max(abs(pts[k][0] - pts[i][0]), abs(pts[k][1] - pts[i][1])) > tol]
            assert far == [j] or (not far and j == len(pts) - 1), s
            dropped += j - i - 1
    assert dropped


def test_a_long_line_is_thinned_quickly(spark):
    points = "transform(sequence(1, 100000), i -> named_struct('lon', i * 0.0001D, 'lat', 40D))"
    long = spark.range(1).selectExpr("'long' as shape_id", "100000 as n_points", f"{points} as points")
    began = time.time()
    assert geo.thin_polylines(long).first().n_points == 100_000
    assert time.time() - began < 60             # about two seconds; minutes with one growing array


def test_build_orders_numerically_and_drops_bad_points(spark):
    rows = [("sh ", "40.1", "-3.1", "10"), ("sh", "40.2", "-3.2", "9"), ("sh", "NaN", "-3.3", "1"),
            ("sh", "", "-3.3", "2"), ("sh", "40.3", "-3.3", "x"), ("", "40.0", "-3.0", "1")]
    df = spark.createDataFrame(rows, "shape_id string, shape_pt_lat string, shape_pt_lon string, shape_pt_sequence string")
    out = geo.build_polylines(df).collect()
    assert len(out) == 1 and out[0].shape_id == "sh"
    assert pairs(out[0]) == [(-3.2, 40.2), (-3.1, 40.1)]


def test_geojson_shape(spark):
    df = frame(spark, [("a", [(-3.7, 40.4), (-3.71, 40.41)])])
    text = df.select(geo.geojson(F.col("points")).alias("g")).first().g
    import json
    assert json.loads(text) == {"type": "Feature", "properties": {},
                                "geometry": {"type": "LineString", "coordinates": [[-3.7, 40.4], [-3.71, 40.41]]}}
