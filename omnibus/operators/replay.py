"""Rider questions answered by what was known when they were asked."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.functions.ids import stop_int, strip
from omnibus.operators.asof import greatest_before
from omnibus.schemas import GOLD_V4_KEY

HOUR_US = 3_600_000_000


def rows_met(requests: DataFrame, seed: DataFrame) -> DataFrame:
    """The served stops, lines and directions that each request for a line at a stop means: one row
    each, or one with all of them NULL.  A line is known by its label, and by its id only where no label fits."""
    asked = requests.filter("stop_id is not null and line is not null")
    q = asked.select("request_id", "requested_at", strip(F.col("stop_id")).alias("_s"), F.lower(strip(F.col("line"))).alias("_q"),
                     F.col("direction_id").alias("_d"))
    served = seed.select(*GOLD_V4_KEY, stop_int(F.col("stop_id")).cast("string").alias("_s"),
                         F.lower("line_label").alias("_label"), F.lower("line_id").alias("_id"))
    by_label = F.coalesce(F.col("_q") == F.col("_label"), F.lit(False))
    hits = q.join(served, "_s").filter(by_label | (F.col("_q") == F.col("_id"))).withColumn("_by_label", by_label)
    best = F.max("_by_label").over(Window.partitionBy("request_id"))
    hits = hits.withColumn("_best", best).filter("_by_label = _best and (_d is null or _d = direction_id)")
    return asked.select("request_id", "requested_at").join(hits.select("request_id", *GOLD_V4_KEY), "request_id", "left")


def last_polls_known(met: DataFrame, polls: DataFrame) -> DataFrame:
    """``met`` with ``poll_time``: the stop's newest poll among those landed when the question was asked."""
    seen = polls.filter("poll_time is not null").select(
        F.col("request_key").alias("stop_id"), F.unix_micros("ingested_at").alias("_us"), "poll_time")
    return greatest_before(met.withColumn("_us", F.unix_micros("requested_at")), seen, ["stop_id"], "_us", "poll_time", HOUR_US).drop("_us")


def replay_requests(known: DataFrame, facts: DataFrame, alerts: DataFrame, stale_s: int = 180) -> DataFrame:
    """The board rows that answered each question.

    ``known`` comes from :func:`last_polls_known`, ``facts`` are the v4 facts of the polls it names,
    ``alerts`` the alert of each line when it was asked for.
    """
    buses = facts.filter("map_ok and direction_id is not null and bus_id is not null").select(
        *GOLD_V4_KEY, F.col("datetime_polling").alias("poll_time"), F.col("ingested_at").alias("_landed"),
        F.struct(F.col("eta_seconds").isNull().alias("no_eta"), "eta_seconds", "bus_id", "destination").alias("bus"))
    slots = (known.join(buses, [*GOLD_V4_KEY, "poll_time"]).filter("_landed <= requested_at")
                  .groupBy("request_id", *GOLD_V4_KEY).agg(F.array_sort(F.collect_list("bus")).alias("_buses")))
    rows = known.join(slots, ["request_id", *GOLD_V4_KEY], "left").join(
        alerts.select("line_id", "requested_at", F.lit(True).alias("_alert"), "alert_header"), ["line_id", "requested_at"], "left")
    first, second = (F.get("_buses", F.lit(i)) for i in (0, 1))
    served = F.col("stop_id").isNotNull()
    old = F.unix_micros("requested_at") - F.unix_micros("poll_time") > stale_s * 1_000_000
    outcome = (F.when(~served, "not_served").when(F.col("poll_time").isNull(), "no_data")
                .when(first["eta_seconds"].isNotNull(), "upcoming").otherwise("no_bus"))
    return rows.select("request_id", *GOLD_V4_KEY, first["destination"].alias("destination"), first["eta_seconds"].alias("eta_seconds_1"),
                       second["eta_seconds"].alias("eta_seconds_2"), F.when(served, F.coalesce(old, F.lit(True))).alias("is_stale"),
                       F.when(served, F.coalesce("_alert", F.lit(False))).alias("alert_active"), "alert_header", outcome.alias("outcome"))
