"""Arrival facts: parse landed polls, flatten bus items, resolve line ids, key and dedupe.

Everything a poll needs is computed inside its row (the line lookup of the same payload
included) before exploding, so the only joins are with small catalogue lookups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.functions.ids import integer_text, stop_int, strip, truncated_int
from omnibus.functions.time import envelope_time, key_time
from omnibus.schemas import ARRIVAL_ENVELOPE
from omnibus.functions.json import good_envelopes, parse_json_struct

OBSERVATION_COLUMNS = ["_rk", "stop_id", "line_id", "line_label", "bus_id", "destination", "eta_seconds",
                       "datetime_polling", "ingested_at"]
PLACES = "data array<struct<Arrive: array<struct<geometry: struct<coordinates: array<double>>>>>>"


def incremental_polls(bronze: DataFrame, watermark=None, lookback_s: int = 0) -> DataFrame:
    """Landed polls newer than silver's high-water mark ``watermark`` (all when it is None).

    Strictly greater than ``watermark - lookback_s``; the filter reaches the Parquet scan.
    """
    if watermark is None:
        return bronze
    bound = F.lit(watermark).cast("timestamp") - F.make_interval(secs=F.lit(lookback_s))
    return bronze.filter(F.col("ingested_at") > bound)


def high_water_mark(silver: DataFrame):
    """Greatest ``ingested_at`` stored in silver, None when silver is empty."""
    return silver.agg(F.max("ingested_at")).first()[0]


def _size0(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def all_items(env: Column) -> Column:
    """Every ``Arrive`` item of an envelope, over all data entries, in payload order."""
    return F.flatten(F.transform(F.coalesce(env["data"], F.array()),
                                 lambda d: F.coalesce(d["Arrive"], F.array())))


def all_lines(env: Column) -> Column:
    """Every ``StopInfo.lines`` entry of an envelope, in payload order."""
    return F.flatten(F.transform(
        F.coalesce(env["data"], F.array()),
        lambda d: F.flatten(F.transform(F.coalesce(d["StopInfo"], F.array()),
                                        lambda s: F.coalesce(s["lines"], F.array())))))


def parsed_polls(bronze: DataFrame) -> DataFrame:
    """Successful polls (valid JSON, code ``'00'``) with the parsed envelope in ``env``.

    Nothing downstream filters on a column computed from ``env``: a filter would be
    pushed below this projection with the parse copied into its condition.
    """
    ok = bronze.filter(F.col("api_code") == "00")
    env = parse_json_struct(F.col("payload_json"), ARRIVAL_ENVELOPE)
    return (ok.withColumn("env", env)
              .withColumn("raw_datetime", F.col("env.datetime"))
              .withColumn("poll_time", envelope_time(F.col("raw_datetime"))))


def with_poll_time(rows: DataFrame, body: str) -> DataFrame:
    """``rows`` with ``poll_time``, the envelope time in the JSON text ``body``.

    The time is read with a path lookup that builds none of the arrivals.  Exploded, it is read once per row; a
    filter on a plain column would be pushed below the projection with the lookup copied into it.
    """
    time = envelope_time(F.get_json_object(body, "$.datetime"))
    return rows.select("*", F.explode_outer(F.array(time)).alias("poll_time"))


def poll_times(bronze: DataFrame, *more: str) -> DataFrame:
    """Successful polls with their envelope time only (and the columns named in ``more``)."""
    ok = bronze.filter(F.col("api_code") == "00")
    return with_poll_time(ok, "payload_json").select("ingest_id", "request_key", "request_stop_id", "ingested_at", *more, "poll_time")


def polls_at(responses: DataFrame, times: DataFrame, stop: str | None = None) -> DataFrame:
    """Responses whose envelope time is one of ``times`` (column ``poll_time``), of the same stop only when
    ``stop`` names the column of ``times`` that holds the requested stop."""
    wanted = times.filter("poll_time is not null").select(
        "poll_time", *([F.col(stop).alias("resource_key")] if stop else [])).distinct()
    return with_poll_time(responses, "body").join(wanted, wanted.columns, "left_semi").select(responses.columns)


def parse_polls(bronze: DataFrame) -> DataFrame:
    """One row per successful poll: poll time in UTC cut to seconds, arrival and line counts."""
    p = parsed_polls(bronze)
    n_arrivals = F.aggregate(F.coalesce(F.col("env.data"), F.array()), F.lit(0),
                             lambda acc, d: acc + _size0(d["Arrive"]))
    return p.select(
        "ingest_id", "request_key", "request_stop_id", "ingested_at", "api_code", "raw_datetime", "poll_time",
        n_arrivals.alias("n_arrivals"),
        _size0(all_lines(F.col("env"))).alias("n_lines"),
    )


def _exploded(polls: DataFrame, *more: str) -> DataFrame:
    """One row per bus item of each parsed poll, with its cleaned fields, the item's integer stop and the first
    lookup level: the last line entry of the same payload whose label matches.

    A poll without items has one row, with ``item_pos`` NULL; so has one without a valid time.
    Items are cleaned after the explode, where Spark compiles the expressions; inside an array function
    it interprets them, and works out a shared part once per use.  Texts used twice are columns first: Java
    leaves very long methods, such as those with many copies of an expression, uncompiled.
    """
    env = F.col("env")
    lines = F.transform(all_lines(env), lambda l: F.struct(strip(l["label"]).alias("label"), strip(l["line"]).alias("line")))
    # posexplode_outer: for a plain explode Spark infers a non-empty-array filter and pushes it
    # below this projection, copying the parse into it.
    items = F.when(F.col("poll_time").isNotNull(), all_items(env))
    rows = (polls.select("ingest_id", "request_key", "ingested_at", "poll_time", *more, lines.alias("lines"), items.alias("items"))
                 .select("*", F.posexplode_outer("items").alias("item_pos", "it")).drop("items")
                 .select("*", strip(F.col("it.line")).alias("line_label"), integer_text(F.col("it.stop")).alias("_stop"))
                 .withColumn("stop_id", F.coalesce(F.when(F.col("_stop") != "", F.col("_stop")), F.col("request_key"))))
    hit = F.try_element_at(F.filter("lines", lambda l: (l["label"] == F.col("line_label")) & (l["line"] != "")), F.lit(-1))
    return rows.select(
        "ingest_id", F.col("item_pos").cast("int").alias("item_pos"), "request_key",
        "stop_id", "line_label", integer_text(F.col("it.bus")).alias("bus_id"), F.coalesce("it.destination", F.lit("")).alias("destination"),
        truncated_int(F.col("it.estimateArrive")).alias("eta_seconds"), "poll_time", "ingested_at", *more,
        hit["line"].alias("level1_line_id"), stop_int(F.col("stop_id")).alias("stop_int"))


def poll_items(bronze: DataFrame) -> DataFrame:
    """Every bus item of every successful poll with a valid time, before any check, with the poll's payload hash.

    Polls without a valid time explode to no items (they are quarantined whole).
    """
    polls = parsed_polls(bronze).withColumn("payload_sha", F.sha2("payload_json", 256))
    return _exploded(polls, "payload_sha").filter(F.col("item_pos").isNotNull())


def read_polls(responses: DataFrame) -> DataFrame:
    """Captured arrival responses read once: a row per bus item of every successful poll, and one with ``item_pos``
    NULL per poll without items.  Written, it serves all later steps in place of the bodies."""
    answered = responses.filter((F.col("resource_kind") == "arrives") & (F.col("http_status") == 200))
    polls = (answered.select("ingest_id", F.col("resource_key").alias("request_key"), "ingested_at",
                             F.explode_outer(good_envelopes("body", ARRIVAL_ENVELOPE)).alias("env"))
                     .filter(F.col("env").isNotNull()).withColumn("poll_time", envelope_time(F.col("env.datetime"))))
    return _exploded(polls)


def times_of(read: DataFrame) -> DataFrame:
    """The polls of :func:`read_polls`, one row each."""
    return read.filter(F.coalesce("item_pos", F.lit(0)) == 0).select("ingest_id", "request_key", "ingested_at", "poll_time")


def items_of(read: DataFrame) -> DataFrame:
    """The bus items of :func:`read_polls`."""
    return read.filter(F.col("item_pos").isNotNull())


def bus_places(polls: DataFrame) -> DataFrame:
    """Latitude and longitude of every bus item; both NULL unless its geometry holds two numbers."""
    env = parse_json_struct(F.col("payload_json"), PLACES)
    items = polls.select("ingest_id", env.alias("env")).select(
        "ingest_id", F.posexplode_outer(all_items(F.col("env"))).alias("item_pos", "item"))
    lon, lat = (F.get("item.geometry.coordinates", F.lit(i)) for i in (0, 1))
    both = lon.isNotNull() & lat.isNotNull()
    return items.select("ingest_id", "item_pos", F.when(both, lat).alias("bus_lat"), F.when(both, lon).alias("bus_lon")) \
                .dropDuplicates(["ingest_id", "item_pos"])


def flatten_arrivals(items: DataFrame) -> DataFrame:
    """Bus items with a line label and a bus id (the rest are quarantined)."""
    return (items.filter(has_keys())
                 .select("ingest_id", "item_pos", "request_key", "stop_id", "line_label", "bus_id",
                         "destination", "eta_seconds", "poll_time", "ingested_at"))


def has_keys() -> Column:
    """The item has a non-empty line label and bus id."""
    return (F.coalesce(F.col("line_label"), F.lit("")) != "") & (F.coalesce(F.col("bus_id"), F.lit("")) != "")


def line_lookups(stop_lines: DataFrame, lines_dim: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Second and third lookup levels: (stop, label) to the smallest line id, and label alone."""
    by_stop = (stop_lines.groupBy(F.col("stop_id").alias("l2_stop"), F.col("line_label").alias("l2_label"))
                         .agg(F.min("line_id").alias("level2_line_id")))
    by_label = (lines_dim.groupBy(F.col("line_label").alias("l3_label"))
                         .agg(F.min("line_id").alias("level3_line_id")))
    return by_stop, by_label


def resolve_items(items: DataFrame, stop_lines: DataFrame, lines_dim: DataFrame) -> DataFrame:
    """Items with ``line_id`` and ``level``: same payload first, then the catalogue by stop
    and label, then by label alone.  Labels compare exactly after stripping."""
    by_stop, by_label = line_lookups(stop_lines, lines_dim)
    j = (items.join(by_stop,
                    (F.col("stop_int") == F.col("l2_stop")) & (F.col("line_label") == F.col("l2_label")), "left")
              .join(by_label, F.col("line_label") == F.col("l3_label"), "left"))
    level = (F.when(F.col("level1_line_id").isNotNull(), F.lit(1))
              .when(F.col("level2_line_id").isNotNull(), F.lit(2))
              .when(F.col("level3_line_id").isNotNull(), F.lit(3)))
    return (j.withColumn("line_id", F.coalesce("level1_line_id", "level2_line_id", "level3_line_id"))
             .withColumn("level", level)
             .drop("l2_stop", "l2_label", "l3_label", "level2_line_id", "level3_line_id"))


def resolve_line_ids(resolved: DataFrame) -> DataFrame:
    """Resolved items of :func:`flatten_arrivals` with the lookup level used."""
    return (resolved.filter(has_keys() & F.col("line_id").isNotNull())
                    .select("ingest_id", "item_pos", "line_label", "line_id", "level"))


def observation_key(stop: Column, line_id: Column, bus: Column, poll_time: Column) -> Column:
    """v1 row key: SHA-256 of stop, line id, bus and poll time joined without separators."""
    return F.sha2(F.concat(stop.cast("string"), line_id, bus, key_time(poll_time)), 256)


def observation_candidates(resolved: DataFrame) -> DataFrame:
    """Items that become observations: keys present, integer stop, resolved line."""
    return (resolved.filter(has_keys() & F.col("stop_int").isNotNull() & F.col("line_id").isNotNull())
                    .select(observation_key(F.col("stop_int"), F.col("line_id"), F.col("bus_id"),
                                            F.col("poll_time")).alias("_rk"),
                            F.col("stop_int").alias("stop_id"), "line_id", "line_label", "bus_id",
                            "destination", "eta_seconds", F.col("poll_time").alias("datetime_polling"),
                            "ingested_at", "payload_sha", "ingest_id", "item_pos"))


# Of observations with one row key, the first by these columns counts.
ORDER = ["ingested_at", "payload_sha", "ingest_id", "item_pos"]


def first_observations(candidates: DataFrame) -> DataFrame:
    """One row per ``_rk``: earliest ingest, then smallest payload hash, ingest id, position.

    A ``min`` over a struct is a partial aggregate, so a hot key is combined map-side.  The columns
    of the order stay, so that results of several batches can be put together by the same rule.
    """
    rest = [c for c in OBSERVATION_COLUMNS if c not in ("_rk", "ingested_at")]
    best = F.min(F.struct(*ORDER, *rest))
    return candidates.groupBy("_rk").agg(best.alias("b")).select("_rk", "b.*").select(*OBSERVATION_COLUMNS, *ORDER[1:])


def dedupe_observations(candidates: DataFrame) -> DataFrame:
    """The rows of :func:`first_observations` without the columns that only order them."""
    return first_observations(candidates).select(*OBSERVATION_COLUMNS)


def quarantine_rejects(bronze: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every rejected poll or item with one reason.

    Poll level (``item_pos`` NULL): ``bad_json``, or ``bad_datetime`` for a successful poll
    without a valid time.  Item level: ``missing_keys`` (no label, no bus or no integer
    stop), then ``unresolved_line``.
    """
    # Bronze holds only bodies that are not JSON (no code) or successful envelopes (code '00').
    bad_json = (bronze.filter(F.col("api_code").isNull())
                      .select("ingest_id", F.lit(None).cast("int").alias("item_pos"), F.lit("bad_json").alias("reason"),
                              "request_key", "ingested_at", F.lit(None).cast("string").alias("line_label")))
    bad_time = (poll_times(bronze).filter(F.col("poll_time").isNull())
                .select("ingest_id", F.lit(None).cast("int").alias("item_pos"), F.lit("bad_datetime").alias("reason"),
                        "request_key", "ingested_at", F.lit(None).cast("string").alias("line_label")))
    reason = (F.when(~has_keys() | F.col("stop_int").isNull(), F.lit("missing_keys"))
               .when(F.col("line_id").isNull(), F.lit("unresolved_line")))
    items = (resolved.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                     .select("ingest_id", "item_pos", "reason", "request_key", "ingested_at", "line_label"))
    return bad_json.unionByName(bad_time).unionByName(items)
