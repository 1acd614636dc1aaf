"""What riders went through, learned from the times at which buses came: waits at stops and rides between them.

Arrivals come from :func:`omnibus.operators.service.bus_arrivals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.functions.ids import stop_int
from omnibus.operators.catalogue import with_day_type

HOUR_S = 3600


def watched_spells(polls: DataFrame, fresh_s: int) -> DataFrame:
    """Per stop and clock hour, the spans (``since`` to ``until``) in which the last poll is at most ``fresh_s`` old.

    A poll also counts in the next hour where it reaches it, so hours are judged apart from each other.
    """
    t = polls.filter("poll_time is not null and request_stop_id is not null").select(
        F.col("request_stop_id").alias("stop_id"), F.unix_seconds("poll_time").alias("t")).distinct()
    t = t.withColumn("hour", F.explode(F.sequence(F.floor(F.col("t") / HOUR_S), F.floor((F.col("t") + fresh_s) / HOUR_S))))
    order = Window.partitionBy("stop_id", "hour").orderBy("t")
    late = F.coalesce(F.col("t") - F.lag("t").over(order) > fresh_s, F.lit(True)).cast("int")
    return (t.withColumn("_late", late).withColumn("_spell", F.sum("_late").over(order)).groupBy("stop_id", "hour", "_spell")
             .agg(F.min("t").alias("since"), (F.max("t") + fresh_s).alias("until")).drop("_spell"))


def rider_waits(arrivals: DataFrame, polls: DataFrame, calendar_days: DataFrame, fresh_s: int = 180) -> DataFrame:
    """Per stop, line and day window: gaps between successive buses of a date, and the mean wait of riders
    who come at random moments, over all gaps and over those during which the stop was polled throughout.

    A long gap catches more riders, so the mean wait weighs each gap by its length.
    """
    key = ["stop_id", "line_id", "day_window"]
    days = with_day_type(arrivals.withColumn("_at", F.timestamp_seconds("arrived")), "_at", calendar_days)
    days = days.withColumn("day_window", F.when(F.col("day_type") == "LA", "weekday").otherwise("weekend"))
    before = F.lag("arrived").over(Window.partitionBy("stop_id", "line_id", "madrid_date").orderBy("arrived"))
    gaps = (days.select(*key, before.alias("a"), F.col("arrived").alias("b")).filter("a is not null")
                .groupBy(*key, "a", "b").agg(F.count("*").alias("n")))

    start = F.col("hour") * HOUR_S
    pieces = gaps.withColumn("hour", F.explode(F.sequence(F.floor(F.col("a") / HOUR_S), F.floor(F.col("b") / HOUR_S)))) \
                 .withColumn("_from", F.greatest("a", start)).withColumn("_to", F.least(F.col("b"), start + HOUR_S))
    seen = pieces.join(watched_spells(polls, fresh_s), ["stop_id", "hour"], "left").groupBy(*key, "a", "b", "n").agg(
        F.coalesce(F.count_if((F.col("since") <= F.col("_from")) & (F.col("_to") <= F.col("until"))), F.lit(0)).alias("_seen"))
    length = F.col("b") - F.col("a")
    watched = F.col("_seen") > F.floor(F.col("b") / HOUR_S) - F.floor(F.col("a") / HOUR_S)
    seen = seen.select(*key, "n", length.alias("g"), F.when(watched, F.col("n")).otherwise(0).alias("w"))

    def mean_wait(times: str):
        total = F.sum(F.col(times) * F.col("g"))
        return F.when(total > 0, F.sum(F.col(times) * F.col("g") * F.col("g")) / (2 * total) / 60)

    return seen.groupBy(*key).agg(
        F.sum("n").alias("n_gaps"), F.sum("w").alias("n_watched"), (F.max("g") / 60).alias("longest_gap_min"),
        mean_wait("n").alias("mean_wait_min"), mean_wait("w").alias("watched_wait_min"))


def ride_times(arrivals: DataFrame, lists: DataFrame, longest_s: int = 7200) -> DataFrame:
    """Minutes from one stop to a later one of a line's path, from each bus that was seen at both.

    A ride ends at the bus's first arrival at the second stop, and is left out if the bus was at the first
    one again before.  ``lists`` are the operator's stop lists.  A bus's arrivals meet only those at most ``longest_s`` later.
    """
    bus = ["line_id", "bus_id"]
    at_stop = Window.partitionBy(*bus, "stop_id").orderBy("arrived")
    seen = (arrivals.withColumn("_next", F.min("arrived").over(at_stop.rangeBetween(1, Window.unboundedFollowing)))
                    .withColumn("_last", F.max("arrived").over(at_stop.rangeBetween(Window.unboundedPreceding, -1)))
                    .withColumn("_span", F.floor(F.col("arrived") / longest_s)))
    left = seen.select(*bus, "_span", F.col("stop_id").alias("from_stop_id"), F.col("arrived").alias("a"), "_next")
    came = seen.select(*bus, F.explode(F.array(F.col("_span"), F.col("_span") - 1)).alias("_span"),
                       F.col("stop_id").alias("to_stop_id"), F.col("arrived").alias("b"), "_last").distinct()
    rides = left.join(came, [*bus, "_span"]).filter(
        (F.col("from_stop_id") != F.col("to_stop_id")) & (F.col("b") > F.col("a")) & (F.col("b") - F.col("a") <= longest_s)
        & F.coalesce(F.col("_last") <= F.col("a"), F.lit(True)) & F.coalesce(F.col("b") <= F.col("_next"), F.lit(True)))
    counted = rides.groupBy("line_id", "from_stop_id", "to_stop_id", (F.col("b") - F.col("a")).alias("s")).count()

    places = lists.filter(F.col("path").isin(1, 2)).select(
        "line_id", (F.col("path") - 1).cast("int").alias("direction_id"), stop_int(F.col("stop_id")).alias("_stop"), "list_pos")
    places = places.groupBy("line_id", "direction_id", "_stop").agg(F.min("list_pos").alias("_first"), F.max("list_pos").alias("_final"))
    begin = places.select("line_id", "direction_id", F.col("_stop").alias("from_stop_id"), "_first")
    end = places.select("line_id", "direction_id", F.col("_stop").alias("to_stop_id"), "_final")
    pairs = begin.join(end, ["line_id", "direction_id"]).filter("_first < _final and from_stop_id != to_stop_id")
    share = F.percentile("s", [0.5, 0.9], F.col("count"))
    found = (counted.join(pairs, ["line_id", "from_stop_id", "to_stop_id"])
                    .groupBy("line_id", "direction_id", "from_stop_id", "to_stop_id").agg(F.sum("count").alias("n_rides"), share.alias("_p")))
    return found.select("line_id", "direction_id", "from_stop_id", "to_stop_id", "n_rides",
                        (F.col("_p")[0] / 60).alias("median_min"), (F.col("_p")[1] / 60).alias("p90_min"))
