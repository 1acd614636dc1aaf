"""What the observed buses tell about the service: busy hours, how good the estimates were, and
the newest polls of the stops that riders ask about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.functions.ids import blank_to_null, integer_text, strip, truncated_int
from omnibus.functions.json import parse_json_struct
from omnibus.functions.time import LOCAL_TZ, local_date
from omnibus.operators.arrivals import all_items
from omnibus.schemas import ARRIVAL_ENVELOPE

NO_ESTIMATE = 999_999            # the operator's eta_seconds for a bus without an estimate
NEW_APPROACH_S = 600
ARRIVING_S = 60
AHEAD_STEP_MIN = 5


def _local_hour(ts: str):
    return F.hour(F.from_utc_timestamp(ts, LOCAL_TZ))


def observed_hours(observations: DataFrame) -> DataFrame:
    """Distinct (stop, line, hour of the day, date, bus) of the observations."""
    return observations.select("stop_id", "line_id", _local_hour("datetime_polling").alias("hour_of_day"),
                               local_date(F.col("datetime_polling")).alias("day"), "bus_id").distinct()


def stop_departures_by_hour(observed: DataFrame, polls: DataFrame) -> DataFrame:
    """Per stop, line and hour of the day, the distinct buses observed and how many a day.

    ``observed`` comes from :func:`observed_hours`; ``polls`` are successful polls.  An hour in
    which the stop was polled but the line not seen gives 0; an hour without both gives no row.
    """
    polled = (polls.filter(F.col("poll_time").isNotNull() & F.col("request_stop_id").isNotNull())
                   .groupBy(F.col("request_stop_id").alias("stop_id"), _local_hour("poll_time").alias("hour_of_day"))
                   .agg(F.count_distinct(local_date(F.col("poll_time"))).alias("n_days")))
    key = ["stop_id", "line_id", "hour_of_day"]
    seen = observed.groupBy(*key).agg(F.count_distinct("bus_id").alias("n_buses"), F.count("*").alias("_bus_days"))
    quiet = observed.select("stop_id", "line_id").distinct().join(polled.select("stop_id", "hour_of_day"), "stop_id")
    hours = quiet.select(*key).union(observed.select(*key)).distinct()
    j = hours.join(seen, key, "left").join(polled, ["stop_id", "hour_of_day"], "left").fillna(0, ["n_buses", "_bus_days", "n_days"])
    return j.select(*key, "n_buses", "n_days", F.when(F.col("n_days") > 0, F.col("_bus_days") / F.col("n_days")).alias("buses_per_day"))


def followed_approaches(observations: DataFrame) -> DataFrame:
    """The polls of every bus that was followed to a stop, with ``t``, the time told (``due``) and the last poll.

    One bus at one stop is followed poll by poll, so a window holds one bus's polls, not a
    stop's or a line's.  A leap of the due time by over ten minutes begins another approach; an
    approach that was not followed to its last minute has no known arrival and is left out.
    """
    told = observations.filter(F.col("eta_seconds") != NO_ESTIMATE).select(
        "stop_id", "line_id", "bus_id", "eta_seconds", F.unix_seconds("datetime_polling").alias("t"),
        (F.unix_seconds("datetime_polling") + F.col("eta_seconds")).alias("due"))
    bus = ["stop_id", "line_id", "bus_id"]
    in_time = Window.partitionBy(*bus).orderBy("t")
    leap = F.coalesce(F.col("due") - F.lag("due").over(in_time) > NEW_APPROACH_S, F.lit(True))
    told = told.withColumn("_leap", leap.cast("int")).withColumn("_approach", F.sum("_leap").over(in_time))
    last = F.max(F.struct("t", "eta_seconds", "due")).over(Window.partitionBy(*bus, "_approach"))
    return told.withColumn("_last", last).filter(F.col("_last.eta_seconds") <= ARRIVING_S)


def eta_reliability(observations: DataFrame) -> DataFrame:
    """Per line and minutes ahead, how many seconds the bus came before (negative: after) the
    time told: the number of estimates, their exact median and mean absolute error."""
    told = followed_approaches(observations).filter("t < _last.t")
    ahead = (F.floor(F.col("eta_seconds") / (60 * AHEAD_STEP_MIN)) * AHEAD_STEP_MIN).cast("int")
    errors = told.groupBy("line_id", ahead.alias("minutes_ahead"), (F.col("due") - F.col("_last.due")).alias("e")).count()
    return errors.groupBy("line_id", "minutes_ahead").agg(
        F.sum("count").alias("n_estimates"), F.percentile("e", 0.5, F.col("count")).alias("median_error_s"),
        (F.sum(F.abs("e") * F.col("count")) / F.sum("count")).alias("mean_abs_error_s"))


def bus_arrivals(observations: DataFrame) -> DataFrame:
    """When each bus came: ``stop_id, line_id, bus_id`` and ``arrived`` in epoch seconds, one row per approach."""
    return followed_approaches(observations).filter("t = _last.t").select("stop_id", "line_id", "bus_id", F.col("due").alias("arrived"))


def newest_polls(bronze: DataFrame, requests: DataFrame, n_polls: int = 10) -> DataFrame:
    """Ids and ranks of the ``n_polls`` newest landed polls of each stop that riders asked about."""
    asked = requests.select(strip(F.col("stop_id")).alias("_asked")).distinct()
    polls = (bronze.filter(F.col("request_stop_id").isNotNull())
                   .select("request_stop_id", "ingested_at", F.sha2("payload_json", 256).alias("_sha"), "ingest_id").distinct()
                   .join(asked, F.col("request_stop_id").cast("string") == F.col("_asked"), "left_semi"))
    order = Window.partitionBy("request_stop_id").orderBy(F.desc("ingested_at"), "_sha", "ingest_id")
    return (polls.withColumn("poll_rank", F.row_number().over(order)).filter(F.col("poll_rank") <= n_polls)
                 .select("ingest_id", "poll_rank"))


def recent_polls(bronze: DataFrame, newest: DataFrame) -> DataFrame:
    """Every bus item of the polls ranked by :func:`newest_polls`; one empty row for a poll without any."""
    env = parse_json_struct(F.when(F.col("api_code").isNotNull(), F.col("payload_json")), ARRIVAL_ENVELOPE)
    items = F.transform(all_items(F.col("env")), lambda i: F.struct(
        blank_to_null(integer_text(i["line"])).alias("line"), blank_to_null(integer_text(i["bus"])).alias("bus_id"),
        blank_to_null(integer_text(i["destination"])).alias("destination"),
        F.floor(truncated_int(i["estimateArrive"]) / 60).cast("int").alias("minutes")))
    rows = (bronze.join(newest, "ingest_id").withColumn("env", env)
                  .select(F.col("request_stop_id").alias("stop_id"), "poll_rank", "ingest_id", "ingested_at",
                          F.posexplode_outer(items).alias("item_pos", "i")))
    return rows.select("stop_id", "poll_rank", "ingest_id", "ingested_at", "item_pos", "i.*").dropDuplicates(["ingest_id", "item_pos"])
