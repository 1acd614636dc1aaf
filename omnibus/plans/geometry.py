"""Route geometry jobs: polylines from GTFS shapes and the exported route shapes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.functions.geo import CENTRE_LAT, CENTRE_LON
from omnibus.operators import geometry as geo
from omnibus.plans.catalogue import build_catalogue
from omnibus.session import materialize, new_run_dir
from omnibus.sources.tables import Tables

log = logging.getLogger(__name__)


def build_polylines(spark: SparkSession, folder: str) -> DataFrame:
    return geo.build_polylines(Tables(spark, folder).gtfs_shapes)


def clip_polylines(spark: SparkSession, folder: str, radius_km: float = geo.CLIP_RADIUS_KM) -> DataFrame:
    return geo.clip_polylines(geo.build_polylines(Tables(spark, folder).gtfs_shapes), radius_km=radius_km)


def thin_polylines(spark: SparkSession, folder: str, tolerance: float = geo.TOLERANCE_DEG) -> DataFrame:
    polylines = geo.clip_polylines(geo.build_polylines(Tables(spark, folder).gtfs_shapes))
    return geo.thin_polylines(polylines, tolerance)


def route_shapes(t: Tables, labels: DataFrame | None = None, centre=(CENTRE_LAT, CENTRE_LON),
                 radius_km: float = geo.CLIP_RADIUS_KM, tolerance: float = geo.TOLERANCE_DEG) -> DataFrame:
    if labels is None:
        labels = build_catalogue(t).lines.select("line_label")
    selected = geo.select_shapes(t.gtfs_trips, t.gtfs_routes, labels)
    polylines = geo.build_polylines(t.gtfs_shapes).join(selected.select("shape_id").distinct(), "shape_id", "left_semi")
    thinned = geo.thin_polylines(geo.clip_polylines(polylines, centre, radius_km), tolerance)
    return geo.longest_shapes(selected, thinned)


def route_shapes_export(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Longest clipped and thinned shape per line label and direction, written out; logs
    the number of routes and points."""
    rows = materialize(route_shapes(Tables(spark, folder)), out_path or new_run_dir(spark, "route_shapes"))
    totals = rows.agg(F.count("*").alias("routes"), F.sum("n_points").alias("points")).first()
    log.info("route shapes: %d routes, %s points", totals["routes"], totals["points"])
    return rows


def route_geojson(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return geo.route_geojson(t.rider_requests, route_shapes(t))
