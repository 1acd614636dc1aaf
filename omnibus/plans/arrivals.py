"""v1 arrival jobs: landing, parsing, observations, quarantine, board and the scheduled
transform from bronze to gold."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnibus.operators import arrivals as arr
from omnibus.operators import board as brd
from omnibus.plans.catalogue import Catalogue, build_catalogue
from omnibus.schemas import BRONZE_V1, GOLD_V1, QUARANTINE, SILVER_OBSERVATIONS
from omnibus.session import Workspace, materialize, new_run_dir, stage
from omnibus.sources import landing, sinks
from omnibus.sources.tables import Tables

log = logging.getLogger(__name__)

CUT = _dt.datetime(2026, 3, 27, tzinfo=_dt.timezone.utc)
WATERMARK = _dt.datetime(2026, 3, 29, tzinfo=_dt.timezone.utc)
ITEM_KEY = ["ingest_id", "item_pos"]
FEWEST_PER_FILE = 5_000


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    return landing.arrival_polls(Tables(spark, folder).api_responses)


def rows_per_file(t: Tables) -> int:
    """Rows per file that cut a copy of the response log into about four files per core."""
    share = t.api_responses.count() // (4 * t.spark.sparkContext.defaultParallelism)     # counted from file footers
    return max(FEWEST_PER_FILE, share)


def landed_bronze(t: Tables) -> DataFrame:
    """The folder's landed polls, repeats included, written once to the run's work folder for
    jobs that read them more than once (in production this is the stored bronze table).

    A log that came as one row group has to be read by a single task; its copy is cut into
    several files, so all later parsing runs in parallel without shuffling a response.
    """
    return t.memo("bronze", lambda: stage(landing.arrival_polls(t.api_responses), "bronze_emt_raw", rows_per_file(t)))


def _resolved(bronze: DataFrame, c: Catalogue) -> DataFrame:
    return arr.resolve_items(arr.poll_items(bronze), c.stop_lines, c.lines)


def ingest_arrivals(spark: SparkSession, folder: str, bronze_path: str | None = None) -> DataFrame:
    """Land arrival responses as v1 bronze: logs failed calls by status and code, fails when
    no call succeeded, appends the landed rows and returns them."""
    t = Tables(spark, folder)
    failed = landing.failed_arrival_calls(t.api_responses)
    for r in failed.groupBy("http_status", "api_code").count().orderBy("http_status", "api_code").collect():
        log.warning("failed arrival calls: status=%s code=%s n=%d", r.http_status, r.api_code, r["count"])
    landed = landing.land_arrivals(t.api_responses)
    path = bronze_path or new_run_dir(spark, "bronze_emt_raw")
    if sinks.append_rows(landed, path) == 0:
        raise RuntimeError("no arrival call in the batch succeeded")
    return landed if bronze_path else spark.read.parquet(path)


def incremental_polls(spark: SparkSession, folder: str, watermark=WATERMARK, lookback_s: int = 0) -> DataFrame:
    new = arr.incremental_polls(Tables(spark, folder).api_responses, watermark, lookback_s)
    return landing.land_arrivals(new)


def parse_polls(spark: SparkSession, folder: str) -> DataFrame:
    return arr.parse_polls(_polls(spark, folder)).dropDuplicates(["ingest_id"])


def flatten_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return arr.flatten_arrivals(arr.poll_items(_polls(spark, folder))).dropDuplicates(ITEM_KEY)


def resolve_line_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return arr.resolve_line_ids(_resolved(landing.arrival_polls(t.api_responses), build_catalogue(t))) \
              .dropDuplicates(ITEM_KEY)


def arrival_observations(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return observations_of(t, build_catalogue(t))


def observations_of(t: Tables, c: Catalogue) -> DataFrame:
    """v1 silver observations of the folder's responses; repeats fall together by row key."""
    resolved = _resolved(landing.arrival_polls(t.api_responses), c)
    return arr.dedupe_observations(arr.observation_candidates(resolved))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    bronze = landed_bronze(t)
    return arr.quarantine_rejects(bronze, _resolved(bronze, build_catalogue(t))).dropDuplicates(ITEM_KEY)


def latest_polls(spark: SparkSession, folder: str) -> DataFrame:
    return brd.latest_polls(_polls(spark, folder)).drop("payload_sha")


def best_arrival(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return _latest_and_best(t, build_catalogue(t))[1]


def _latest_and_best(t: Tables, c: Catalogue) -> tuple[DataFrame, DataFrame]:
    """Latest poll per stop and its soonest buses.  Only polls made at the second of some
    stop's latest poll can hold such a bus, so no other response is parsed into buses."""
    latest = stage(brd.latest_polls(landing.arrival_polls(t.api_responses)), "latest_polls")
    polls = landing.arrival_polls(arr.polls_at(t.api_responses, latest))
    return latest, brd.best_arrival(arr.dedupe_observations(arr.observation_candidates(_resolved(polls, c))), latest)


def append_new(spark: SparkSession, folder: str, cut=CUT, target_path: str | None = None) -> DataFrame:
    """Idempotent append: observations of polls before ``cut`` form the target; those of
    later polls are inserted when their key is new.  Returns the inserted rows."""
    t = Tables(spark, folder)
    bronze = landed_bronze(t)
    c = build_catalogue(t)
    cut_col = brd.ts_lit(cut)
    path = target_path or new_run_dir(spark, "silver_arrival_observations")
    target_rows = arr.dedupe_observations(arr.observation_candidates(
        _resolved(bronze.filter(F.col("ingested_at") < cut_col), c)))
    target_rows.write.mode("errorifexists").parquet(path)
    batch = arr.dedupe_observations(arr.observation_candidates(
        _resolved(bronze.filter(F.col("ingested_at") >= cut_col), c)))
    inserted = materialize(sinks.append_new(batch, spark.read.parquet(path), "_rk"),
                           new_run_dir(spark, "inserted"))
    n = sinks.append_rows(inserted, path)
    log.info("append_new: %d rows inserted", n)
    return inserted


def replace_by_key(spark: SparkSession, folder: str, cut=CUT) -> DataFrame:
    """Latest poll per stop carried forward: the batch after ``cut`` replaces the stops it holds."""
    bronze = landed_bronze(Tables(spark, folder))
    cut_col = brd.ts_lit(cut)
    state = brd.latest_polls(bronze.filter(F.col("ingested_at") < cut_col)).drop("payload_sha")
    batch = brd.latest_polls(bronze.filter(F.col("ingested_at") >= cut_col)).drop("payload_sha")
    return sinks.replace_by_key(state, batch, "request_stop_id")


class V1Store:
    """Paths of the v1 tables under one root."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.bronze = f"{self.root}/bronze_emt_raw"
        self.silver = f"{self.root}/silver_arrival_observations"
        self.quarantine = f"{self.root}/silver_quarantine"
        self.latest = f"{self.root}/latest_polls"
        self.gold = f"{self.root}/gold_stop_line_eta_latest"

    def _read(self, spark: SparkSession, path: str, schema: T.StructType, day: str) -> DataFrame:
        df = sinks.read_or_empty(spark, path, T.StructType(schema.fields + [T.StructField(day, T.DateType())]))
        return df.select(*schema.fieldNames(), day)

    def read_bronze(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.bronze, BRONZE_V1, "landing_date")

    def read_silver(self, spark: SparkSession) -> DataFrame:
        """All stored observations.  A row that landed late may come before one of the same key in
        :data:`arr.ORDER`; both are stored then, and :func:`arr.first_observations` tells which counts."""
        return self._read(spark, self.silver, SILVER_OBSERVATIONS, "poll_date")

    def land(self, landed: DataFrame, responses: DataFrame) -> int:
        """Append landed polls (one row per response) that bronze lacks.  Copies of a response have one landing time, so only the
        dates of the batch are compared; they are read from ``responses``, without looking at a body."""
        day = F.to_date("ingested_at").alias("landing_date")
        held = sinks.within(self.read_bronze(landed.sparkSession), "landing_date", responses.select(day))
        new = landed.select("*", day).join(held.select("ingest_id"), "ingest_id", "left_anti")
        return sinks.append_rows(new, self.bronze, partition_by=["landing_date"])


LATEST_SCHEMA = "request_stop_id int, ingest_id string, ingested_at timestamp, poll_time timestamp, payload_sha string"


def process_bronze_batch(spark: SparkSession, new_bronze: DataFrame, c: Catalogue, store: V1Store,
                         as_of=brd.AS_OF, stale_s: int = brd.STALE_S, keep_board_if_empty: bool = False) -> dict:
    """One scheduled step on a batch of new bronze rows: silver append (new keys only),
    quarantine append, latest-poll state update and a fresh gold snapshot.

    Replaying a batch adds nothing: keys already stored are skipped everywhere.  Of silver, only the
    dates that the batch or a stop's latest poll touches are read.
    """
    with Workspace(spark, "arrivals") as work:
        resolved = work.stage(_resolved(new_bronze, c), "resolved_items")
        q_old = sinks.read_or_empty(spark, store.quarantine, QUARANTINE)
        rejects = arr.quarantine_rejects(new_bronze, resolved)
        n_rej = sinks.append_rows(_anti_quarantine(rejects, q_old), store.quarantine)

        state = sinks.read_snapshot(spark, store.latest, LATEST_SCHEMA)
        latest = sinks.overwrite_snapshot(brd.merge_latest(state, brd.latest_polls(new_bronze)), store.latest, allow_empty=True)

        # Silver comes last: its newest poll is where the next run goes on, so a run that fails
        # before this line is repeated in full.
        found = arr.first_observations(arr.observation_candidates(resolved)).withColumn("poll_date", F.to_date("datetime_polling"))
        batch = work.stage(found, "observations")
        held = sinks.within(store.read_silver(spark), "poll_date", batch)
        n_ins = sinks.append_rows(sinks.append_first(batch, held, "_rk", arr.ORDER), store.silver, partition_by=["poll_date"])

        shown = sinks.within(store.read_silver(spark), "poll_date", latest.select(F.to_date("poll_time").alias("poll_date")))
        best = brd.best_arrival(arr.first_observations(brd.at_latest_poll(shown, latest)), latest)
        board = brd.eta_board(c.stop_lines, c.lines, latest, best, as_of, stale_s)
        if keep_board_if_empty:
            board = work.stage(board, "board")
            if board.isEmpty():
                return {"inserted": n_ins, "rejects": n_rej, "gold": None}
        gold = sinks.overwrite_snapshot(board, store.gold)
    return {"inserted": n_ins, "rejects": n_rej, "gold": gold}


def _anti_quarantine(rejects: DataFrame, stored: DataFrame) -> DataFrame:
    keyed = stored.select("ingest_id", F.coalesce("item_pos", F.lit(-1)).alias("_p"))
    return (rejects.withColumn("_p", F.coalesce("item_pos", F.lit(-1)))
                   .dropDuplicates(["ingest_id", "_p"])
                   .join(keyed, ["ingest_id", "_p"], "left_anti").drop("_p"))


def run_transform(spark: SparkSession, folder: str, store: V1Store, c: Catalogue, as_of=brd.AS_OF,
                  stale_s: int = brd.STALE_S, lookback_s: int = 0) -> dict:
    """The scheduled transform: land, read polls newer than silver's high-water mark,
    process them, and audit the layers."""
    # What landed before bronze's newest response is there already; ties are settled by id.
    responses, newest = Tables(spark, folder).api_responses, arr.high_water_mark(store.read_bronze(spark))
    if newest is not None:
        responses = responses.filter(F.col("ingested_at") >= F.lit(newest) - F.make_interval(secs=F.lit(lookback_s)))
    store.land(landing.land_arrivals(responses), responses)
    bronze = store.read_bronze(spark)
    wm = arr.high_water_mark(store.read_silver(spark))
    new = arr.incremental_polls(bronze, wm, lookback_s)
    out = process_bronze_batch(spark, new, c, store, as_of, stale_s)
    out["audit"] = layer_counts(spark, store)
    return out


def layer_counts(spark: SparkSession, store: V1Store) -> dict:
    silver = store.read_silver(spark)
    q = sinks.read_or_empty(spark, store.quarantine, QUARANTINE)
    counts = {
        ("bronze", "rows"): store.read_bronze(spark).count(),
        ("silver", "rows"): silver.select("_rk").distinct().count(),
        ("silver", "duplicate_rk_groups"): silver.groupBy("_rk", *arr.ORDER).count().filter("count > 1").count(),
        ("gold", "rows"): sinks.read_snapshot(spark, store.gold, GOLD_V1).count(),
    }
    for r in q.groupBy("reason").count().collect():
        counts[("quarantine", r.reason)] = r["count"]
    for k, v in counts.items():
        log.info("audit %s/%s = %d", k[0], k[1], v)
    return counts


def transform_v1(spark: SparkSession, folder: str, as_of=brd.AS_OF, stale_s: int = brd.STALE_S,
                 root: str | None = None) -> DataFrame:
    """Scheduled v1 transform over the folder's responses; returns the gold board."""
    store = V1Store(root or new_run_dir(spark, "v1"))
    c = build_catalogue(Tables(spark, folder))
    out = run_transform(spark, folder, store, c, as_of, stale_s)
    if out["audit"][("silver", "duplicate_rk_groups")]:
        raise RuntimeError("duplicate row keys in silver")
    return out["gold"]


def layer_audit(spark: SparkSession, folder: str, as_of=brd.AS_OF, stale_s: int = brd.STALE_S) -> DataFrame:
    """Run the v1 transform twice from an empty silver and report per-layer counts."""
    store = V1Store(new_run_dir(spark, "audit"))
    c = build_catalogue(Tables(spark, folder))
    first = run_transform(spark, folder, store, c, as_of, stale_s)
    second = run_transform(spark, folder, store, c, as_of, stale_s)
    a = second["audit"]
    rows = [("bronze", "rows", a[("bronze", "rows")]),
            ("silver", "rows", a[("silver", "rows")]),
            ("silver", "inserted_first_run", first["inserted"]),
            ("silver", "inserted_second_run", second["inserted"]),
            ("silver", "duplicate_rk_groups", a[("silver", "duplicate_rk_groups")]),
            ("gold", "rows", a[("gold", "rows")])]
    for reason in ("bad_json", "bad_datetime", "missing_keys", "unresolved_line"):
        rows.append(("quarantine", reason, a.get(("quarantine", reason), 0)))
    return spark.createDataFrame(rows, "layer string, metric string, value bigint")


def v1_board(t: Tables, c: Catalogue | None = None, as_of=brd.AS_OF, stale_s: int = brd.STALE_S) -> DataFrame:
    """The v1 board computed from the folder's responses without writing tables."""
    c = c or build_catalogue(t)
    latest, best = _latest_and_best(t, c)
    return brd.eta_board(c.stop_lines, c.lines, latest, best, as_of, stale_s)
