"""Where buses drove: each bus's positions in time and how far they are from the line's route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from omnibus.functions.geo import haversine_m
from omnibus.functions.ids import blank_to_null

CELL_DEG = 0.003           # side of the squares in which positions share the route's nearest pieces
CELL_REACH_M = 520.0       # over a square's diagonal: a piece nearest to some point in it is no farther off than this from the best


def bus_positions(items: DataFrame, places: DataFrame) -> DataFrame:
    """One position per line, bus and poll second; of several, that of the first response captured.

    ``items`` have a resolved line; ``places`` hold each item's ``bus_lat`` and ``bus_lon``.
    """
    order = F.struct("ingested_at", "payload_sha", "ingest_id", "item_pos")
    found = items.join(places.filter("bus_lat is not null"), ["ingest_id", "item_pos"])
    return (found.groupBy("line_id", "bus_id", F.col("poll_time").alias("seen_at"))
                 .agg(F.min_by(F.struct(F.col("bus_lon").alias("lon"), F.col("bus_lat").alias("lat")), order).alias("p"))
                 .select("line_id", "bus_id", "seen_at", "p.lon", "p.lat"))


def route_pieces(polylines: DataFrame, trips: DataFrame) -> DataFrame:
    """The straight pieces of every polyline that a line's trips follow: start (``x, y``) and extent (``dx, dy``) in degrees."""
    named = trips.select(F.col("route_id").alias("line_id"), blank_to_null(F.col("shape_id")).alias("shape_id")).distinct()
    ahead = F.slice("points", 2, F.greatest(F.size("points"), F.lit(1)))
    piece = F.zip_with("points", ahead, lambda p, q: F.struct(
        p["lon"].alias("x"), p["lat"].alias("y"), F.coalesce(q["lon"] - p["lon"], F.lit(0.0)).alias("dx"),
        F.coalesce(q["lat"] - p["lat"], F.lit(0.0)).alias("dy")))
    return polylines.join(named, "shape_id").select("line_id", F.explode(piece).alias("piece")).distinct()


def piece_distance_m(piece: Column, lon: Column, lat: Column) -> Column:
    """Metres from a position to the nearest point of a straight piece, found on the plane that touches the position."""
    east = F.pow(F.cos(F.radians(lat)), 2)                   # a degree east against one north, squared
    along = (lon - piece["x"]) * piece["dx"] * east + (lat - piece["y"]) * piece["dy"]
    share = F.try_divide(along, piece["dx"] * piece["dx"] * east + piece["dy"] * piece["dy"])
    share = F.least(F.greatest(F.coalesce(share, F.lit(0.0)), F.lit(0.0)), F.lit(1.0))
    return haversine_m(lat, lon, piece["y"] + share * piece["dy"], piece["x"] + share * piece["dx"])


def near_pieces(cells: DataFrame, pieces: DataFrame) -> DataFrame:
    """For each line and square (``cx, cy``), the pieces of the route that can be nearest to a point in it.

    By the triangle inequality, a piece much farther from the middle than the best one is nearest nowhere in the square.
    """
    middle = [(F.col(c) + 0.5) * CELL_DEG for c in ("cx", "cy")]
    far = cells.join(pieces, "line_id").select("line_id", "cx", "cy", F.struct(
        piece_distance_m(F.col("piece"), *middle).alias("d"), "piece").alias("p"))
    found = far.groupBy("line_id", "cx", "cy").agg(F.min("p.d").alias("_least"), F.collect_list("p").alias("_all"))
    near = F.filter("_all", lambda p: p["d"] <= F.col("_least") * 1.02 + CELL_REACH_M)
    return found.select("line_id", "cx", "cy", F.transform(near, lambda p: p["piece"]).alias("near"))


def bus_tracks(positions: DataFrame, pieces: DataFrame) -> DataFrame:
    """Each position with the metres since the bus's one before it and those to the line's route.

    Positions are compared within a day of a bus; a day's first one goes back to the last day with any.
    """
    bus, place = ["line_id", "bus_id"], F.struct("seen_at", "lon", "lat")
    rows = positions.withColumn("_day", F.to_date("seen_at"))
    days = rows.groupBy(*bus, "_day").agg(F.max(place).alias("_end"))
    days = days.withColumn("_former", F.lag("_end").over(Window.partitionBy(*bus).orderBy("_day"))).drop("_end")
    rows = rows.withColumn("_prev", F.lag(place).over(Window.partitionBy(*bus, "_day").orderBy("seen_at"))).join(days, [*bus, "_day"])
    prev = F.coalesce("_prev", "_former")
    rows = rows.select(*bus, "seen_at", "lon", "lat", haversine_m(prev["lat"], prev["lon"], F.col("lat"), F.col("lon")).alias("moved_m"),
                       F.floor(F.col("lon") / CELL_DEG).alias("cx"), F.floor(F.col("lat") / CELL_DEG).alias("cy"))
    near = near_pieces(rows.select("line_id", "cx", "cy").distinct(), pieces)
    off = F.array_min(F.transform("near", lambda p: piece_distance_m(p, F.col("lon"), F.col("lat"))))
    return rows.join(near, ["line_id", "cx", "cy"], "left").select(*bus, "seen_at", "lon", "lat", "moved_m", off.alias("off_route_m"))
