"""Jobs on the service that riders got: busy hours, estimates, waits, rides, bus tracks, alerts and newest polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.operators import alerts as alr
from omnibus.operators import arrivals as arr
from omnibus.operators import board as brd
from omnibus.operators import catalogue as cat
from omnibus.operators import geometry as geo
from omnibus.operators import rides
from omnibus.operators import service as svc
from omnibus.operators import tracks
from omnibus.plans.arrivals import landed_bronze, observations_of
from omnibus.plans.catalogue import build_catalogue
from omnibus.session import stage
from omnibus.sources import landing
from omnibus.sources.tables import Tables


def alert_history(spark: SparkSession, folder: str, as_of=brd.AS_OF) -> DataFrame:
    """Minutes under an active service alert per line and day."""
    t = Tables(spark, folder)
    return alr.alert_history(t.api_responses, t.gtfs_routes, as_of)


def stop_departures_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Busy and quiet hours of each line at each stop."""
    t = Tables(spark, folder)
    observed = stage(svc.observed_hours(observations_of(t, build_catalogue(t))), "observed_hours")
    polls = stage(arr.poll_times(landing.arrival_polls(t.api_responses)), "poll_times")
    return svc.stop_departures_by_hour(observed, polls)


def eta_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How far the operator's estimates were off, by how early they were given."""
    t = Tables(spark, folder)
    return svc.eta_reliability(observations_of(t, build_catalogue(t)))


def recent_polls(spark: SparkSession, folder: str, n_polls: int = 10) -> DataFrame:
    """The newest polls of the stops riders ask about, with every bus they reported."""
    t = Tables(spark, folder)
    newest = stage(svc.newest_polls(landing.arrival_polls(t.api_responses), t.rider_requests, n_polls), "newest_polls")
    wanted = t.api_responses.join(newest.select("ingest_id"), "ingest_id", "left_semi")
    return svc.recent_polls(landing.arrival_polls(wanted), newest)


def _arrivals(t: Tables) -> DataFrame:
    return stage(svc.bus_arrivals(observations_of(t, build_catalogue(t))), "bus_arrivals")


def rider_waits(spark: SparkSession, folder: str, fresh_s: int = 180) -> DataFrame:
    """How long riders wait at each stop for each line, from the times buses came."""
    t = Tables(spark, folder)
    polls = arr.poll_times(landing.arrival_polls(t.api_responses))
    return rides.rider_waits(_arrivals(t), polls, cat.calendar_days(t.api_responses), fresh_s)


def ride_times(spark: SparkSession, folder: str, longest_s: int = 7200) -> DataFrame:
    """How long the ride from one stop to another takes on each line."""
    t = Tables(spark, folder)
    return rides.ride_times(_arrivals(t), cat.line_stop_lists(t.api_responses), longest_s)


def bus_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Every bus's positions, how far it moved and how far it was from the line's route."""
    t = Tables(spark, folder)
    polls, c = landed_bronze(t), build_catalogue(t)
    items = arr.resolve_items(arr.poll_items(polls), c.stop_lines, c.lines).filter(arr.has_keys() & F.col("line_id").isNotNull())
    positions = stage(tracks.bus_positions(items, arr.bus_places(polls)), "bus_positions")
    return tracks.bus_tracks(positions, tracks.route_pieces(geo.build_polylines(t.gtfs_shapes), t.gtfs_trips))
