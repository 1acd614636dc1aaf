"""Alert feeds as a stream: each micro-batch replaces the stored alert snapshot when it
holds a newer feed, then sets the board's alert columns.  Older feeds change nothing,
so replays and restarts give the same result."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.operators import alerts as alr
from omnibus.schemas import SILVER_ALERTS
from omnibus.session import materialize, new_run_dir
from omnibus.sources import sinks
from omnibus.sources.tables import Tables
from omnibus.streaming.arrivals import response_stream

TRIGGER_S = 300
AS_OF = _dt.datetime(2026, 3, 30, tzinfo=_dt.timezone.utc)


SNAPSHOT = "snapshot_at timestamp, ingested_at timestamp, ingest_id string"


class AlertStore:
    def __init__(self, root: str):
        self.alerts = f"{root}/silver_alerts"
        self.snapshot = f"{root}/snapshot_time"
        self.board = f"{root}/gold_emt_stop_line"


def keep_newest_feed(batch: DataFrame, routes: DataFrame, store: AlertStore, use=None) -> None:
    """Store the alerts of the batch's newest feed, unless a newer feed is held, and pass them to ``use``."""
    spark = batch.sparkSession
    newest = alr.newest_feed_of(batch)
    if newest.snapshot_at is None:
        return
    held = sinks.read_snapshot(spark, store.snapshot, SNAPSHOT).agg(alr.newest_feed().alias("f")).select("f.*").first()
    if held.snapshot_at is not None and tuple(newest) < tuple(held):
        return
    # The snapshot's time is committed last: a batch that fails before that comes again in full.
    current = sinks.overwrite_snapshot(alr.current_alerts(batch, routes, newest), store.alerts, allow_empty=True)
    if use:
        use(current)
    sinks.overwrite_snapshot(spark.createDataFrame([tuple(newest)], SNAPSHOT), store.snapshot)


def alerts_batch(routes: DataFrame, store: AlertStore, as_of):
    def run(batch: DataFrame, epoch_id: int) -> None:
        def show(current: DataFrame) -> None:
            board = sinks.read_snapshot(batch.sparkSession, store.board)
            if board is not None:
                sinks.overwrite_snapshot(alr.alert_columns(board, alr.apply_alerts(current, as_of)), store.board)
        keep_newest_feed(batch, routes, store, show)
    return run


def stream_alerts(spark: SparkSession, folder: str, as_of=AS_OF, root: str | None = None,
                  board: DataFrame | None = None, available_now: bool = True) -> DataFrame:
    """Run the alert stream and return, per line with an active alert at ``as_of``, the
    chosen alert.  ``board``, when given, is stored and its alert columns kept current."""
    root = root or new_run_dir(spark, "stream_alerts")
    store = AlertStore(root)
    if board is not None:
        sinks.overwrite_snapshot(board, store.board)
    routes = materialize(Tables(spark, folder).gtfs_routes.select("route_id"), f"{root}/routes")
    stream = response_stream(spark, folder).filter(F.col("resource_kind") == "servicealerts")
    writer = (stream.writeStream.foreachBatch(alerts_batch(routes, store, as_of))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{TRIGGER_S} seconds")
    query = writer.start()
    if not available_now:
        return query
    query.awaitTermination()
    alerts = sinks.read_snapshot(spark, store.alerts, SILVER_ALERTS)
    return alr.apply_alerts(alerts, as_of).select("line_id", "alert_id", "alert_header", "alert_cause",
                                                  "alert_effect", "alert_url")
