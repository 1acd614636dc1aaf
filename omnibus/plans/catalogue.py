"""Daily catalogue load and the catalogue jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.functions.geo import CENTRE_LAT, CENTRE_LON, SCOPE_RADIUS_M
from omnibus.operators import catalogue as cat
from omnibus.operators.arrivals import parsed_polls, poll_times
from omnibus.sources.landing import arrival_polls
from omnibus.sources.gtfs import read_gtfs
from omnibus.sources.sinks import overwrite_snapshot, write_text_lines
from omnibus.sources.tables import Tables
from omnibus.session import new_run_dir, stage

log = logging.getLogger(__name__)

GTFS_TABLES = ("gtfs_stops", "gtfs_routes", "gtfs_trips", "gtfs_stop_times")


@dataclass
class Catalogue:
    stops: DataFrame
    headsigns: DataFrame
    stop_lines: DataFrame
    lines: DataFrame


def catalogue_of(gtfs_stops: DataFrame, gtfs_routes: DataFrame, gtfs_trips: DataFrame, gtfs_stop_times: DataFrame,
                 load_date=cat.LOAD_DATE, centre=(CENTRE_LAT, CENTRE_LON), radius_m: float = SCOPE_RADIUS_M,
                 stored: bool = False) -> Catalogue:
    """Stops, headsigns, stop-lines and lines from GTFS text tables.

    The dimensions are small (bounded by the network, not by traffic), so by default a
    job recomputes them where it joins them.  With ``stored`` each is written once to the
    run's work folder, for long-lived consumers such as streams.
    """
    keep = stage if stored else (lambda df, name: df)
    stops = keep(cat.stops_dim(gtfs_stops, load_date, centre, radius_m), "stops_dim")
    heads = keep(cat.line_headsigns(gtfs_trips), "line_headsigns")
    sl = keep(cat.stop_lines(gtfs_stop_times, gtfs_trips, gtfs_routes, stops, load_date), "stop_lines")
    lines = keep(cat.lines_dim(gtfs_routes, heads, sl, stops, load_date), "lines_dim")
    return Catalogue(stops, heads, sl, lines)


def build_catalogue(t: Tables, load_date=cat.LOAD_DATE, centre=(CENTRE_LAT, CENTRE_LON),
                    radius_m: float = SCOPE_RADIUS_M, stored: bool = False) -> Catalogue:
    """The catalogue of a folder's GTFS tables (see :func:`catalogue_of`)."""
    return catalogue_of(t.gtfs_stops, t.gtfs_routes, t.gtfs_trips, t.gtfs_stop_times, load_date, centre, radius_m,
                        stored)


def catalogue_from_feed(spark: SparkSession, feed_path: str, load_date=cat.LOAD_DATE,
                        centre=(CENTRE_LAT, CENTRE_LON), radius_m: float = SCOPE_RADIUS_M) -> Catalogue:
    """The catalogue of a published GTFS feed (a folder of ``.txt`` files or a zip)."""
    g = read_gtfs(spark, feed_path, ("stops", "routes", "trips", "stop_times"))
    return catalogue_of(g["stops"], g["routes"], g["trips"], g["stop_times"], load_date, centre, radius_m)


def stops_dim(spark: SparkSession, folder: str, load_date=cat.LOAD_DATE) -> DataFrame:
    """v1 stop dimension; logs how many GTFS rows had no usable id."""
    t = Tables(spark, folder)
    log.info("stops_dim: %d rows skipped without an integer id", cat.skipped_stop_rows(t.gtfs_stops).count())
    return cat.stops_dim(t.gtfs_stops, load_date)


def geofence(spark: SparkSession, folder: str, radius_m: float = SCOPE_RADIUS_M) -> DataFrame:
    t = Tables(spark, folder)
    return cat.geofence(cat.gtfs_points(t.gtfs_stops), radius_m=radius_m).select(
        "stop_id", "lat", "lon", "distance_m", "in_scope")


def line_headsigns(spark: SparkSession, folder: str) -> DataFrame:
    return cat.line_headsigns(Tables(spark, folder).gtfs_trips)


def stop_lines(spark: SparkSession, folder: str) -> DataFrame:
    return build_catalogue(Tables(spark, folder)).stop_lines


def lines_dim(spark: SparkSession, folder: str) -> DataFrame:
    return build_catalogue(Tables(spark, folder)).lines


def poll_targets(spark: SparkSession, folder: str, override: list | None = None,
                 out_path: str | None = None) -> DataFrame:
    """Ordered stops to poll; fails when empty and writes the ids as a text file."""
    targets = cat.poll_targets(spark, cat.stops_dim(Tables(spark, folder).gtfs_stops), override)
    if targets.isEmpty():
        raise ValueError("no stops to poll: the target list is empty")
    write_text_lines(targets.orderBy("position").select(F.col("stop_id").cast("string")),
                     out_path or new_run_dir(spark, "poll_targets"))
    return targets


def seed_served_stops(spark: SparkSession, folder: str, all_stops: bool = False) -> DataFrame:
    """Served (stop, line, direction) from the operator's stop lists; fails when a line
    has only one of its two paths."""
    t = Tables(spark, folder)
    missing = cat.lines_missing_a_path(t.api_responses).limit(5).collect()
    if missing:
        raise ValueError(f"lines with only one path: {[r.line_id for r in missing]}")
    return cat.seed_served_stops(t.api_responses, t.gtfs_stops, all_stops)


def enrich_stops(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.enrich_stops(cat.stops_dim(t.gtfs_stops), t.api_responses)


def day_types(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cat.day_types(poll_times(arrival_polls(t.api_responses)).dropDuplicates(["ingest_id"]), t.api_responses)


def line_colors(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    c = build_catalogue(t)
    return cat.line_colors(parsed_polls(arrival_polls(t.api_responses)), c.lines)


def catalogue_load(spark: SparkSession, folder: str, load_date=cat.LOAD_DATE, centre=(CENTRE_LAT, CENTRE_LON),
                   radius_m: float = SCOPE_RADIUS_M, out_root: str | None = None) -> DataFrame:
    """Daily GTFS load: writes the stops, lines and stop-lines snapshots and the poll
    target list, and returns the stop-line rows with both scope flags."""
    present = {n for n in GTFS_TABLES if _exists(spark, folder, n)}
    if present != set(GTFS_TABLES):
        raise FileNotFoundError(f"GTFS tables missing: {sorted(set(GTFS_TABLES) - present)}")
    t = Tables(spark, folder)
    c = build_catalogue(t, load_date, centre, radius_m)
    root = out_root or new_run_dir(spark, "catalogue")
    stops = overwrite_snapshot(c.stops, f"{root}/silver_stops_dim")
    lines = overwrite_snapshot(c.lines, f"{root}/silver_lines_dim")
    sl = overwrite_snapshot(c.stop_lines, f"{root}/silver_stop_lines")
    targets = cat.poll_targets(spark, stops)
    write_text_lines(targets.orderBy("position").select(F.col("stop_id").cast("string")), f"{root}/poll_targets")
    scope = stops.select("stop_id", F.col("in_scope").alias("in_scope_stop"))
    lscope = lines.select("line_id", F.col("in_scope").alias("in_scope_line"))
    return (sl.join(scope, "stop_id", "left").join(lscope, "line_id", "left")
              .select("stop_id", "line_id", "line_label", "is_terminus", "direction_id", "catalog_loaded_at",
                      F.coalesce("in_scope_stop", F.lit(False)).alias("in_scope_stop"),
                      F.coalesce("in_scope_line", F.lit(False)).alias("in_scope_line")))


def reconcile_served_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Where the timetable and the operator's stop lists disagree on which line serves which stop."""
    t = Tables(spark, folder)
    c = build_catalogue(t)
    return cat.reconcile_served_stops(c.stop_lines, cat.line_stop_lists(t.api_responses), t.gtfs_routes, c.stops)


def calendar_load(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Daily calendar load: stores the day types and planned trips whole, replacing the calendar before."""
    t = Tables(spark, folder)
    days = cat.calendar_load(t.gtfs_calendar, t.gtfs_calendar_dates, t.gtfs_trips, cat.calendar_days(t.api_responses))
    return overwrite_snapshot(days, out_path or new_run_dir(spark, "calendar"), allow_empty=True)


def _exists(spark: SparkSession, folder: str, name: str) -> bool:
    try:
        spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").schema
        return True
    except Exception:
        return False
