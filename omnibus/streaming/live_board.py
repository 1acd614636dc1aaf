"""The v4 board and the live map's positions, kept current by one stream of polls and alert feeds.

Between batches only small rows are kept, never responses: the poll facts (silver), the buses of each
key's newest poll, the observations that headways are measured on, each hour's gaps between them, and
the alerts of the newest feed.  Each is
merged by a rule that gives the same state for any split of the log and for a replayed batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from omnibus.functions.ids import stop_int
from omnibus.operators import alerts as alr
from omnibus.operators import arrivals as arr
from omnibus.operators import board as brd
from omnibus.operators.catalogue import LOAD_DATE
from omnibus.operators.gaps import chunk_gaps
from omnibus.plans.v4 import board_rows, facts_of_polls, merge_arrivals, seed_of
from omnibus.schemas import GOLD_V4_KEY, LIVE_BOARD, MAP_COLUMNS, SILVER_ALERTS, SILVER_ARRIVES
from omnibus.session import Workspace, materialize, new_run_dir
from omnibus.sources import sinks
from omnibus.sources.tables import Tables
from omnibus.streaming.alerts import AlertStore, keep_newest_feed
from omnibus.streaming.arrivals import TRIGGER_S, catalogue_at, response_stream

BUSES = ("_rk string, stop_id string, line_id string, direction_id int, bus_id string, destination string, eta_seconds int, "
         "datetime_polling timestamp, map_ok boolean, ingested_at timestamp, ingest_id string, item_pos int, bus_lat double, bus_lon double")
OBSERVATION = ["line_id", "window", "bucket", "bus_id"]
OBSERVATIONS = "line_id string, window string, bucket bigint, bus_id string, t bigint, day date"
HOURS = "line_id string, window string, chunk bigint, first bigint, last bigint, n bigint, gaps array<struct<gap: bigint, n: bigint>>"
FACTS = StructType([*SILVER_ARRIVES.fields]).add("ingest_id", "string").add("item_order", "integer").add("poll_date", "date")
FACT_ORDER = ["ingested_at", "item_order", "ingest_id"]


class BoardStore(AlertStore):
    def __init__(self, root: str):
        super().__init__(root)
        self.buses = f"{root}/newest_buses"
        self.observations = f"{root}/headway_observations"
        self.hours = f"{root}/headway_hours"
        self.facts = f"{root}/silver_arrives"


def _item_order() -> Column:
    """Rows without a bus come after all of the poll's buses."""
    return F.coalesce("item_pos", F.lit(2**31 - 1)).cast("int")


def stored_facts(spark: SparkSession, path: str) -> DataFrame:
    """The poll facts kept by the stream, one row per key, with the columns of the batch job.

    A fact that landed late may come before a stored one of its key; both are in the files then.
    """
    rows = sinks.read_or_empty(spark, path, FACTS)
    first = F.min_by(F.struct(*SILVER_ARRIVES.fieldNames()), F.struct(*FACT_ORDER))
    return rows.groupBy("_rk").agg(first.alias("r")).select("r.*")


def _keep_facts(spark: SparkSession, facts: DataFrame, store: BoardStore) -> None:
    """Append each poll fact once; only the days of the batch are compared."""
    found = facts.select(*SILVER_ARRIVES.fieldNames(), "ingest_id", _item_order().alias("item_order"), F.to_date("datetime_polling").alias("poll_date"))
    held = sinks.within(sinks.read_or_empty(spark, store.facts, FACTS), "poll_date", found)
    sinks.append_rows(sinks.append_first(found, held, "_rk", FACT_ORDER), store.facts, partition_by=["poll_date"])


def newest_buses(facts: DataFrame) -> DataFrame:
    """The facts of each key's newest poll; of facts with one row key, the first captured."""
    newest = facts.groupBy(*GOLD_V4_KEY).agg(F.max("datetime_polling").alias("datetime_polling"))
    rows = facts.join(newest, [*GOLD_V4_KEY, "datetime_polling"], "left_semi")
    order = F.struct("ingested_at", _item_order(), "ingest_id")
    return rows.groupBy("_rk").agg(F.min_by(F.struct(*rows.columns), order).alias("r")).select("r.*")


def _keep_buses(spark: SparkSession, batch: DataFrame, facts: DataFrame, store: BoardStore, work: Workspace) -> DataFrame:
    found = work.stage(newest_buses(facts.filter(F.col("map_ok") & F.col("direction_id").isNotNull())), "batch_buses")
    polls = batch.filter(F.col("resource_kind") == "arrives").select("ingest_id", F.col("body").alias("payload_json"))
    shown = polls.join(found.filter("bus_id is not null").select("ingest_id").distinct(), "ingest_id", "left_semi")
    placed = found.join(arr.bus_places(shown), ["ingest_id", "item_pos"], "left")
    held = sinks.read_snapshot(spark, store.buses, BUSES)
    return sinks.overwrite_snapshot(newest_buses(held.unionByName(placed.select(*held.columns))), store.buses, allow_empty=True)


def _keep_observations(spark: SparkSession, facts: DataFrame, store: BoardStore, work: Workspace) -> DataFrame:
    """Append observations that are new, or earlier than the one held for their minute and bus, and return
    the gaps of every hour.  Only the days of the batch are read, and only their hours made anew."""
    found = work.stage(brd.headway_observations(facts).withColumn("day", F.to_date(F.timestamp_seconds(F.col("bucket") * brd.BUCKET_S))), "observations")
    held = sinks.within(sinks.read_or_empty(spark, store.observations, OBSERVATIONS), "day", found)
    known = held.select(*OBSERVATION, F.col("t").alias("_t"))
    same = [found[c] == known[c] for c in OBSERVATION]
    sinks.append_rows(found.join(known, [*same, known["_t"] <= found["t"]], "left_anti"), store.observations, partition_by=["day"])
    stored = sinks.within(sinks.read_or_empty(spark, store.observations, OBSERVATIONS), "day", found)
    hours = chunk_gaps(stored.groupBy(*OBSERVATION).agg(F.min("t").alias("t")), brd.HEADWAY_KEY, "t")
    state = sinks.read_snapshot(spark, store.hours, HOURS)
    return sinks.overwrite_snapshot(sinks.replace_by_key(state, hours, [*brd.HEADWAY_KEY, "chunk"]), store.hours, allow_empty=True)


def with_places(board: DataFrame, buses: DataFrame, stops: DataFrame) -> DataFrame:
    """Add the position of each row's stop and of the bus in either slot."""
    at = stops.select(F.col("stop_id").alias("_stop"), "stop_lat", "stop_lon")
    out = board.join(at, stop_int(F.col("stop_id")) == F.col("_stop"), "left").drop("_stop")
    for slot in ("1", "2"):
        bus = buses.select(*GOLD_V4_KEY, F.col("bus_id").alias(f"bus_id_{slot}"), F.col("bus_lat").alias(f"bus_lat_{slot}"),
                           F.col("bus_lon").alias(f"bus_lon_{slot}"))
        out = out.join(bus, [*GOLD_V4_KEY, f"bus_id_{slot}"], "left")
    return out


def board_batch(t: Tables, store: BoardStore, stops: DataFrame, routes: DataFrame, as_of, stale_s: int):
    def run(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        keep_newest_feed(batch, routes, store)
        with Workspace(spark, f"board-{epoch_id}") as work:
            polls = work.stage(arr.read_polls(batch), "polls")
            facts = work.stage(facts_of_polls(t, polls, LOAD_DATE, "ingest_id", "item_pos"), "facts")
            _keep_facts(spark, facts, store)
            buses = _keep_buses(spark, batch, facts, store, work)
            freq = brd.headway_of_chunks(_keep_observations(spark, facts, store, work), seed_of(t))
            arrivals = with_places(board_rows(spark, t, brd.two_slot_eta(buses), freq, as_of, stale_s), buses, stops)
            board = merge_arrivals(sinks.read_snapshot(spark, store.board, LIVE_BOARD), arrivals, *MAP_COLUMNS)
            active = alr.apply_alerts(sinks.read_snapshot(spark, store.alerts, SILVER_ALERTS), as_of)
            sinks.overwrite_snapshot(alr.alert_columns(board, active), store.board)
    return run


def stream_board(spark: SparkSession, folder: str, as_of=brd.AS_OF, stale_s: int = brd.STALE_S, root: str | None = None,
                 available_now: bool = True, source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the production cycle (to the end of the log with ``available_now``, else every 60 s)
    and return the board it keeps.  Rerunning with the same ``root`` resumes where it stopped.

    Stop lists, the operator's calendar and the timetable are read whole from ``folder`` at the start.
    """
    root = root or new_run_dir(spark, "live_board")
    t, store = Tables(spark, folder), BoardStore(f"{root}/tables")
    c = t.memo("catalogue", lambda: catalogue_at(spark, t, f"{root}/catalogue"))
    routes = materialize(t.gtfs_routes.select("route_id"), new_run_dir(spark, "routes"))
    stream = response_stream(spark, folder, source, max_files_per_trigger).filter(F.col("resource_kind").isin("arrives", "servicealerts"))
    writer = (stream.writeStream.foreachBatch(board_batch(t, store, c.stops, routes, as_of, stale_s))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{TRIGGER_S} seconds")
    query = writer.start()
    if not available_now:
        return query
    query.awaitTermination()
    return sinks.read_snapshot(spark, store.board, LIVE_BOARD)
