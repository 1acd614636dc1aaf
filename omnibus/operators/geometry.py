"""Route geometry: ordered polylines from GTFS shapes, clipped near the centre, thinned,
the longest per line and direction, and GeoJSON for riders.

Points of one shape are gathered into one array (a shape is bounded by its drawing,
not by traffic) and the per-shape walks run as JVM higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.functions.geo import CENTRE_LAT, CENTRE_LON, haversine_m
from omnibus.functions.ids import blank_to_null, decimal_text, strip
from omnibus.operators.catalogue import line_label

CLIP_RADIUS_KM = 1.2
TOLERANCE_DEG = 0.00005


def build_polylines(shapes: DataFrame) -> DataFrame:
    """One ordered polyline per shape: readable points only, by integer sequence, ties by
    lon then lat."""
    lat, lon = decimal_text(F.col("shape_pt_lat")), decimal_text(F.col("shape_pt_lon"))
    seq = strip(F.col("shape_pt_sequence"))
    pts = (shapes.select(blank_to_null(F.col("shape_id")).alias("shape_id"),
                         F.when(seq.rlike(r"^[+-]?[0-9]+$"), seq.try_cast("long")).alias("seq"),
                         lon.alias("lon"), lat.alias("lat"))
                 .filter(F.col("shape_id").isNotNull() & F.col("seq").isNotNull()
                         & F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    g = pts.groupBy("shape_id").agg(F.array_sort(F.collect_list(F.struct("seq", "lon", "lat"))).alias("s"))
    points = F.transform("s", lambda p: F.named_struct(F.lit("lon"), p["lon"], F.lit("lat"), p["lat"]))
    return g.select("shape_id", F.size("s").cast("int").alias("n_points"), points.alias("points"))


def clip_points(points: Column, centre=(CENTRE_LAT, CENTRE_LON), radius_km: float = CLIP_RADIUS_KM) -> Column:
    """The first run of points within the radius plus the first point after it; the whole
    line when that leaves fewer than two points."""
    inside = F.transform(points, lambda p: haversine_m(p["lat"], p["lon"], F.lit(centre[0]), F.lit(centre[1]),
                                                       6371.0) <= F.lit(radius_km))
    n = F.size(points)
    start = F.array_position(inside, True)
    after = F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                     lambda i: (i > start) & ~F.element_at(inside, i.cast("int")))
    stop = F.coalesce(F.array_min(after), n)
    piece = F.when(start > 0, F.slice(points, F.greatest(start, F.lit(1)).cast("int"),
                                      (stop - start + 1).cast("int")))
    return F.when(F.coalesce(F.size(piece), F.lit(0)) >= 2, piece).otherwise(points)


def clip_polylines(polylines: DataFrame, centre=(CENTRE_LAT, CENTRE_LON),
                   radius_km: float = CLIP_RADIUS_KM) -> DataFrame:
    clipped = polylines.withColumn("_c", clip_points(F.col("points"), centre, radius_km))
    return clipped.select("shape_id", F.size("_c").cast("int").alias("n_points"), F.col("_c").alias("points"),
                          (F.size("_c") != F.size("points")).alias("clipped"))


def thin_points(points: Column, tolerance: float = TOLERANCE_DEG) -> Column:
    """Keep a point when lon or lat moves more than ``tolerance`` from the last kept point;
    both ends always kept; two points or fewer unchanged.

    The line is walked in blocks of about the root of its length.  Adding to an array copies it, so one
    array for the whole line would take time with the square of its length.
    """
    none, width = F.slice(points, 1, 0), F.ceil(F.sqrt(F.size(points))).cast("int")

    def walk(state: Column, p: Column) -> Column:
        moved = (F.abs(p["lon"] - state["last"]["lon"]) > tolerance) | (F.abs(p["lat"] - state["last"]["lat"]) > tolerance)
        return F.when(moved, F.struct(p.alias("last"), F.concat(state["kept"], F.array(p)).alias("kept"))).otherwise(state)

    def walk_block(done: Column, start: Column) -> Column:
        begin = F.struct(F.element_at(done, -1)["last"].alias("last"), none.alias("kept"))
        return F.concat(done, F.array(F.aggregate(F.slice(points, start, width), begin, walk)))

    first = F.element_at(points, 1)
    blocks = F.aggregate(F.sequence(F.lit(2), F.size(points), width), F.array(F.struct(first.alias("last"), F.array(first).alias("kept"))), walk_block)
    end = F.element_at(points, -1)
    ended = F.transform(F.array(F.flatten(F.transform(blocks, lambda b: b["kept"]))),
                        lambda kept: F.when(F.element_at(kept, -1) == end, kept).otherwise(F.concat(kept, F.array(end))))[0]
    return F.when(F.size(points) <= 2, points).otherwise(ended)


def thin_polylines(polylines: DataFrame, tolerance: float = TOLERANCE_DEG) -> DataFrame:
    t = polylines.withColumn("_t", thin_points(F.col("points"), tolerance))
    return t.select("shape_id", F.size("_t").cast("int").alias("n_points"), F.col("_t").alias("points"))


def select_shapes(trips: DataFrame, routes: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """(line label, direction, line id, shape) for trips of routes in scope; ``labels``
    (one column ``line_label``) limits the scope by label or route id.  Blank shape ids
    are skipped; a blank direction means 0."""
    r = routes.select("route_id", line_label(F.col("route_short_name"), F.col("route_id")).alias("line_label"))
    if labels is not None:
        scope = labels.select(F.col("line_label").alias("_l")).distinct()
        r = (r.join(scope, F.col("line_label") == F.col("_l"), "left_semi")
              .unionByName(r.join(scope, F.col("route_id") == F.col("_l"), "left_semi")).distinct())
    d = strip(F.col("direction_id"))
    t = trips.select("route_id", blank_to_null(F.col("shape_id")).alias("shape_id"),
                     F.when(F.coalesce(d, F.lit("")) == "", F.lit(0)).otherwise(d.try_cast("int")).alias("direction_id")) \
             .filter(F.col("shape_id").isNotNull() & F.col("direction_id").isNotNull())
    return (t.join(r, "route_id").select("line_label", "direction_id", F.col("route_id").alias("line_id"), "shape_id")
             .distinct())


def longest_shapes(selected: DataFrame, thinned: DataFrame) -> DataFrame:
    """Per (label, direction), the thinned shape with most points, ties to the lowest id."""
    j = selected.join(thinned, "shape_id")
    best = F.min(F.struct((-F.col("n_points")).alias("k"), "shape_id", "line_id", "n_points", "points"))
    g = j.groupBy("line_label", "direction_id").agg(best.alias("b"))
    return g.select("line_label", F.col("direction_id").cast("int").alias("direction_id"), "b.line_id", "b.shape_id",
                    "b.n_points", "b.points")


def geojson(points: Column) -> Column:
    """GeoJSON Feature with a LineString of ``[lon, lat]`` pairs."""
    coords = F.transform(points, lambda p: F.array(p["lon"], p["lat"]))
    feature = F.named_struct(
        F.lit("type"), F.lit("Feature"),
        F.lit("geometry"), F.named_struct(F.lit("type"), F.lit("LineString"), F.lit("coordinates"), coords),
        F.lit("properties"), F.create_map().cast("map<string,string>"))
    return F.to_json(feature)


def route_geojson(requests: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per request naming a line: the asked direction's route (0 when not given) as
    GeoJSON when it has two or more points, else the opposite direction's, else NULL."""
    r = requests.filter(F.col("line").isNotNull()).select(
        "request_id", F.lower(strip(F.col("line"))).alias("_q"),
        F.coalesce(F.col("direction_id"), F.lit(0)).alias("_d"))
    s = shapes.select(F.lower("line_label").alias("_q"), "line_label", "direction_id", "n_points", "points")
    j = r.join(s, "_q", "left")
    usable = F.col("n_points") >= 2
    pref = F.when(usable & (F.col("direction_id") == F.col("_d")), 0) \
            .when(usable & (F.col("direction_id") == 1 - F.col("_d")), 1)
    j = j.withColumn("_pref", pref)
    g = j.groupBy("request_id").agg(
        F.min(F.when(F.col("_pref").isNotNull(),
                     F.struct("_pref", "line_label", "direction_id", "n_points", "points"))).alias("b"),
        F.min("line_label").alias("_any_label"))
    return g.select("request_id", F.coalesce("b.line_label", "_any_label").alias("line_label"),
                    F.col("b.direction_id").cast("int").alias("used_direction"), F.col("b.n_points").alias("n_points"),
                    F.when(F.col("b").isNotNull(), geojson(F.col("b.points"))).alias("geojson"))
