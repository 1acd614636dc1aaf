"""v4 jobs: raw landing of every response kind, poll facts with directions and day
types, the alert snapshot, and the 29-column board merged by key."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.operators import alerts as alr
from omnibus.operators import arrivals as arr
from omnibus.operators import board as brd
from omnibus.operators import catalogue as cat
from omnibus.operators import facts as fct
from omnibus.plans.arrivals import ITEM_KEY, rows_per_file
from omnibus.plans.catalogue import build_catalogue
from omnibus.schemas import ALERT_COLUMNS, GOLD_V4, GOLD_V4_KEY
from omnibus.session import new_run_dir, stage
from omnibus.sources import landing, sinks
from omnibus.sources.tables import Tables

ALERTS_AS_OF = _dt.datetime(2026, 3, 30, tzinfo=_dt.timezone.utc)
MERGE_TARGET_AS_OF = _dt.datetime(2026, 3, 29, tzinfo=_dt.timezone.utc)


def land_raw_v4(spark: SparkSession, folder: str, bronze_path: str | None = None) -> DataFrame:
    """Land every distinct response as v4 bronze; a rerun adds no existing ``ingest_id``."""
    t = Tables(spark, folder)
    path = bronze_path or new_run_dir(spark, "bronze_v4")
    rows = landing.land_raw(t.api_responses)
    stored = sinks.read_or_empty(spark, path, rows.schema)
    sinks.append_rows(sinks.append_new(rows, stored, "ingest_id"), path)
    return spark.read.parquet(path)


def _lists(t: Tables) -> DataFrame:
    """The operator's newest stop lists, written once per job (seed and names read them)."""
    return t.memo("line_stop_lists", lambda: stage(cat.line_stop_lists(t.api_responses), "line_stop_lists"))


def _calendar(t: Tables) -> DataFrame:
    return t.memo("calendar", lambda: stage(cat.calendar_days(t.api_responses), "calendar_days"))


def polls_read(t: Tables) -> DataFrame:
    """The folder's arrival responses, read once and written without their bodies; all steps of a job share them."""
    return t.memo("polls_read", lambda: stage(arr.read_polls(t.api_responses), "polls_read", rows_per_file(t)))


def _items_with_direction(t: Tables, read: DataFrame):
    c = t.memo("catalogue", lambda: build_catalogue(t))
    resolved = arr.resolve_items(arr.items_of(read), c.stop_lines, c.lines)
    items = resolved.filter(arr.has_keys())
    return c, fct.resolve_direction(items, fct.line_names(t.api_responses, _lists(t)))


def resolve_direction(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    _, items = _items_with_direction(t, arr.read_polls(t.api_responses))
    return items.filter(F.col("line_id").isNotNull()).select(
        "ingest_id", "item_pos", "line_id", "destination", "direction_id", "match").dropDuplicates(ITEM_KEY)


def seed_of(t: Tables, all_stops: bool = False) -> DataFrame:
    return t.memo(f"seed-{all_stops}", lambda: stage(
        cat.seed_served_stops(t.api_responses, t.gtfs_stops, all_stops, lists=_lists(t)), "seed_served_stops"))


def poll_facts_of(t: Tables, load_date=cat.LOAD_DATE) -> DataFrame:
    """v4 facts of the folder's responses, written once to the run's work folder (they
    are the silver table every board column is computed from)."""
    return t.memo(f"facts-{load_date}", lambda: stage(facts_of_polls(t, polls_read(t), load_date), "poll_facts"))


def facts_of_polls(t: Tables, read: DataFrame, load_date=cat.LOAD_DATE, *more: str, all_stops: bool = False) -> DataFrame:
    """v4 facts of some polls (rows of :func:`arr.read_polls`), by the folder's catalogue, stop lists and calendar."""
    c, items = _items_with_direction(t, read)
    polls = arr.times_of(read).filter(F.col("poll_time").isNotNull())
    return fct.poll_facts(polls, items, seed_of(t, all_stops), c.stops, _calendar(t), load_date, *more)


def silver_arrives_v4(spark: SparkSession, folder: str, silver_path: str | None = None) -> DataFrame:
    """v4 poll facts appended by key (only new ``_rk`` values are stored); fails when a
    seeded line lacks one of its directions."""
    t = Tables(spark, folder)
    missing = cat.lines_missing_a_path(t.api_responses, _lists(t)).limit(5).collect()
    if missing:
        raise ValueError(f"lines with only one direction: {[r.line_id for r in missing]}")
    facts = poll_facts_of(t)
    path = silver_path or new_run_dir(spark, "silver_arrives")
    stored = sinks.read_or_empty(spark, path, facts.schema)
    sinks.append_rows(sinks.append_new(facts, stored, "_rk"), path)
    return spark.read.parquet(path)


def two_slot_eta(spark: SparkSession, folder: str) -> DataFrame:
    return bus_slots_of(Tables(spark, folder))


def polls_made_at(t: Tables, times: DataFrame, stop: str) -> DataFrame:
    """The polls of some stops (column ``stop``) at some seconds (column ``poll_time``)."""
    wanted = times.filter("poll_time is not null").select(F.col(stop).alias("request_key"), "poll_time").distinct()
    return polls_read(t).join(wanted, ["request_key", "poll_time"], "left_semi")


def bus_slots_of(t: Tables) -> DataFrame:
    """The soonest buses of every board row.  A row shows its stop's last poll, so only polls
    made at the second of their stop's last poll become facts."""
    def build():
        last = stage(polls_read(t).groupBy("request_key").agg(F.max("poll_time").alias("poll_time")), "last_polls")
        return stage(brd.two_slot_eta(facts_of_polls(t, polls_made_at(t, last, "request_key"))), "bus_slots")
    return t.memo("bus_slots", build)


def sightings_of(t: Tables) -> DataFrame:
    """The buses seen in the folder's responses, with no more columns than headways need."""
    _, items = _items_with_direction(t, polls_read(t))
    return fct.bus_sightings(items, seed_of(t), _calendar(t))


def headways_of(t: Tables) -> DataFrame:
    """Observed frequency of every seeded line, measured once per job."""
    return t.memo("headways", lambda: stage(brd.observed_headway(sightings_of(t), seed_of(t)), "headways"))


def observed_headway(spark: SparkSession, folder: str, min_samples: int = brd.MIN_SAMPLES) -> DataFrame:
    t = Tables(spark, folder)
    return brd.observed_headway(sightings_of(t), seed_of(t), min_samples)


def approx_observed_headway(spark: SparkSession, folder: str, min_samples: int = brd.MIN_SAMPLES) -> DataFrame:
    t = Tables(spark, folder)
    return brd.approx_observed_headway(sightings_of(t), seed_of(t), min_samples)


def flatten_alerts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return alr.flatten_alerts(t.api_responses, t.gtfs_routes)


def silver_alerts_v4(spark: SparkSession, folder: str, alerts_path: str | None = None) -> DataFrame:
    """Replace the stored alert table with the newest snapshot, even when it is empty."""
    t = Tables(spark, folder)
    current = alr.current_alerts(t.api_responses, t.gtfs_routes)
    return sinks.overwrite_snapshot(current, alerts_path or new_run_dir(spark, "silver_alerts"), allow_empty=True)


def alerts_of(t: Tables) -> DataFrame:
    """The alerts of the folder's newest feed, written once per job."""
    return t.memo("alerts", lambda: stage(alr.current_alerts(t.api_responses, t.gtfs_routes), "current_alerts"))


def apply_alerts(spark: SparkSession, folder: str, as_of=ALERTS_AS_OF) -> DataFrame:
    return alr.apply_alerts(alerts_of(Tables(spark, folder)), as_of)


def as_of_day_type(spark: SparkSession, calendar: DataFrame, as_of) -> DataFrame:
    """One-row frame with the Madrid day type of ``as_of``."""
    one = spark.range(1).select(brd.ts_lit(as_of).alias("as_of"))
    return cat.with_day_type(one, "as_of", calendar).select("day_type")


def arrival_board(spark: SparkSession, t: Tables, as_of=brd.AS_OF, stale_s: int = brd.STALE_S,
                  load_date=cat.LOAD_DATE) -> DataFrame:
    """The board's arrival columns per seeded key; alert columns are left inactive."""
    return board_rows(spark, t, bus_slots_of(t), headways_of(t), as_of, stale_s, load_date)


def board_rows(spark: SparkSession, t: Tables, slots: DataFrame, freq: DataFrame, as_of=brd.AS_OF,
               stale_s: int = brd.STALE_S, load_date=cat.LOAD_DATE) -> DataFrame:
    """The rows of :func:`arrival_board` from each key's bus slots and each line's observed frequency."""
    seed = seed_of(t)
    dt = as_of_day_type(spark, _calendar(t), as_of)
    loaded = F.to_timestamp(F.lit(str(load_date)))
    j = (seed.join(slots, GOLD_V4_KEY, "left").join(freq, "line_id", "left").crossJoin(F.broadcast(dt)))
    updated = F.coalesce(F.col("last_poll"), loaded)
    eta1 = F.col("eta_seconds_1")
    direction_text = F.when(F.col("direction_id") == 0, F.col("name_b")).otherwise(F.col("name_a"))
    board = j.select(
        "stop_id", "line_id", "direction_id", "line_label", "stop_name", direction_text.alias("direction_text"),
        "name_a", "name_b", "destination", "eta_seconds_1", "bus_id_1", "eta_seconds_2", "bus_id_2",
        eta1.isNotNull().alias("has_upcoming_bus"), brd.stale(updated, as_of, stale_s).alias("is_stale"),
        (F.col("is_terminus") & eta1.isNull()).alias("origin_stop_notice"), "is_terminus",
        F.lit(load_date).cast("date").alias("catalog_loaded_at"), "day_type", updated.alias("updated_at"),
        "freq_observed_weekday_min", "freq_observed_weekend_min",
        F.coalesce("freq_sample_size_weekday", F.lit(0)).alias("freq_sample_size_weekday"),
        F.coalesce("freq_sample_size_weekend", F.lit(0)).alias("freq_sample_size_weekend"),
        F.lit(False).alias("alert_active"), *[F.lit(None).cast("string").alias(c) for c in ALERT_COLUMNS[1:]])
    return board


def v4_board(spark: SparkSession, t: Tables, as_of=brd.AS_OF, stale_s: int = brd.STALE_S) -> DataFrame:
    """The v4 board computed from the folder's tables without the stored-table merge: the
    arrival columns with the alert columns of the lines set at ``as_of``."""
    active = alr.apply_alerts(alerts_of(t), as_of)
    return alr.alert_columns(arrival_board(spark, t, as_of, stale_s), active)


def seeded_line_alerts(t: Tables, as_of=brd.AS_OF) -> DataFrame:
    """The alert columns of every seeded line at ``as_of``, without reading any poll."""
    lines = seed_of(t).select("line_id", "line_label", F.lit(False).alias("alert_active"),
                            *[F.lit(None).cast("string").alias(c) for c in ALERT_COLUMNS[1:]])
    return alr.alert_columns(lines, alr.apply_alerts(alerts_of(t), as_of))


def seeded_line_frequency(spark: SparkSession, t: Tables, as_of=brd.AS_OF) -> DataFrame:
    """Observed frequency of every seeded line and the day type of ``as_of``."""
    seed = seed_of(t)
    freq = brd.observed_headway(sightings_of(t), seed)
    return (seed.select("line_id", "line_label").join(freq, "line_id", "left")
                .crossJoin(F.broadcast(as_of_day_type(spark, _calendar(t), as_of))))


ARRIVAL_COLUMNS = [c for c in GOLD_V4.fieldNames() if c not in GOLD_V4_KEY and c not in ALERT_COLUMNS]


def merge_arrivals(gold: DataFrame, arrivals: DataFrame, *more: str) -> DataFrame:
    """Arrival merge: matched keys take every arrival column; new keys are inserted with
    the alert inactive; alert columns are never touched.  ``more`` names further columns of the arrivals."""
    return sinks.merge_columns(gold, arrivals, GOLD_V4_KEY, [*ARRIVAL_COLUMNS, *more], insert=True,
                               defaults={"alert_active": False})


def gold_board_v4(spark: SparkSession, folder: str, as_of=brd.AS_OF, stale_s: int = brd.STALE_S,
                  gold_path: str | None = None) -> DataFrame:
    """The v4 board: arrival columns merged into the stored gold by key, then the alert
    columns of the lines set from the alerts active at ``as_of``."""
    t = Tables(spark, folder)
    path = gold_path or new_run_dir(spark, "gold_v4")
    gold = sinks.read_snapshot(spark, path, GOLD_V4)
    arrivals = arrival_board(spark, t, as_of, stale_s)
    active = alr.apply_alerts(alerts_of(t), as_of)
    return sinks.overwrite_snapshot(alr.alert_columns(merge_arrivals(gold, arrivals), active), path)


def merge_columns(spark: SparkSession, folder: str, target_as_of=MERGE_TARGET_AS_OF, as_of=ALERTS_AS_OF,
                  gold_path: str | None = None) -> DataFrame:
    """Board at ``target_as_of``, then the arrival merge and the alert merge at ``as_of``,
    written in place of the stored board."""
    t = Tables(spark, folder)
    path = gold_path or new_run_dir(spark, "gold_v4_merge")
    target = arrival_board(spark, t, target_as_of)
    active_then = alr.apply_alerts(alerts_of(t), target_as_of)
    stored = sinks.overwrite_snapshot(alr.alert_columns(target, active_then), path)
    after_arrivals = merge_arrivals(stored, arrival_board(spark, t, as_of))
    active = alr.apply_alerts(alerts_of(t), as_of)
    board = sinks.overwrite_snapshot(alr.alert_columns(after_arrivals, active), path)
    return board.select("stop_id", "line_id", "direction_id", "eta_seconds_1", "eta_seconds_2", "updated_at",
                        "alert_active", "alert_header")
