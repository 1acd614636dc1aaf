"""Serving boards: latest poll per stop, soonest buses, status flags, observed frequency."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.functions.time import envelope_time
from omnibus.operators.gaps import chunk_gaps, counted_gaps, exact_median, successive_gaps
from omnibus.session import stage

AS_OF = _dt.datetime(2026, 3, 30, 0, 0, 0, tzinfo=_dt.timezone.utc)
STALE_S = 180
MIN_SAMPLES = 20
BUCKET_S = 60
HEADWAY_KEY = ["line_id", "window"]


def ts_lit(value) -> Column:
    """A timestamp literal from a datetime (UTC when naive) or ISO text."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=_dt.timezone.utc)
        return F.lit(value.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    return F.lit(value).cast("timestamp")


def latest_polls(bronze: DataFrame) -> DataFrame:
    """Newest successful poll per requested stop (greatest ingest time, then smallest payload
    hash and ingest id).  Empty polls count, so they clear older arrivals.

    The ranking is a partial aggregate over a small struct that carries the envelope's time
    text.  ``poll_time`` falls back to the ingest time cut to seconds.
    """
    ok = bronze.filter((F.col("api_code") == "00") & F.col("request_stop_id").isNotNull())
    key = F.struct((-F.unix_micros("ingested_at")).alias("k"), F.sha2("payload_json", 256).alias("sha"),
                   F.col("ingest_id").alias("id"), F.col("ingested_at").alias("at"),
                   F.get_json_object("payload_json", "$.datetime").alias("raw"))
    win = ok.groupBy("request_stop_id").agg(F.min(key).alias("b"))
    return win.select("request_stop_id", F.col("b.id").alias("ingest_id"), F.col("b.at").alias("ingested_at"),
                      F.coalesce(envelope_time(F.col("b.raw")), F.date_trunc("second", F.col("b.at"))).alias("poll_time"),
                      F.col("b.sha").alias("payload_sha"))


def merge_latest(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Latest poll per stop over a stored state and a new batch, by the same order as
    :func:`latest_polls`; the result replaces the state.  Both carry ``payload_sha``."""
    both = state.unionByName(batch)
    key = F.struct((-F.unix_micros("ingested_at")).alias("k"), F.col("payload_sha").alias("sha"),
                   F.col("ingest_id").alias("id"), F.col("ingested_at").alias("at"), F.col("poll_time").alias("pt"))
    g = both.groupBy("request_stop_id").agg(F.min(key).alias("b"))
    return g.select("request_stop_id", F.col("b.id").alias("ingest_id"), F.col("b.at").alias("ingested_at"),
                    F.col("b.pt").alias("poll_time"), F.col("b.sha").alias("payload_sha"))


def at_latest_poll(observations: DataFrame, latest: DataFrame) -> DataFrame:
    """The observations made in exactly the latest poll of their stop."""
    lp = latest.select(F.col("request_stop_id").alias("stop_id"), "poll_time")
    return observations.join(lp, (observations["stop_id"] == lp["stop_id"])
                             & (observations["datetime_polling"] == lp["poll_time"]), "left_semi")


def best_arrival(observations: DataFrame, latest: DataFrame) -> DataFrame:
    """Soonest bus per (stop, line) in exactly the stop's latest poll: ETA ascending with
    NULL last, then bus id as text."""
    best = F.min(F.struct(F.col("eta_seconds").isNull().alias("no_eta"), "eta_seconds", "bus_id", "destination",
                          F.col("datetime_polling").alias("poll_time")))
    g = at_latest_poll(observations, latest).groupBy("stop_id", "line_id").agg(best.alias("b"))
    return g.select("stop_id", "line_id", "b.bus_id", "b.eta_seconds", "b.destination", "b.poll_time")


def stale(updated_at: Column, as_of, stale_s: int) -> Column:
    """Age strictly over ``stale_s`` seconds at ``as_of``."""
    return (F.unix_micros(ts_lit(as_of)) - F.unix_micros(updated_at)) > F.lit(stale_s * 1_000_000)


def eta_board(stop_lines: DataFrame, lines: DataFrame, latest: DataFrame, best: DataFrame,
              as_of=AS_OF, stale_s: int = STALE_S) -> DataFrame:
    """v1 board: every catalogue line of every polled stop, directions merged, with the
    best bus of the latest poll and the status flags."""
    per_line = stop_lines.groupBy("stop_id", "line_id").agg(F.bool_or("is_terminus").alias("terminus_any"))
    lp = latest.select(F.col("request_stop_id").alias("stop_id"), F.col("poll_time").alias("updated_at"))
    names = lines.select("line_id", F.col("line_label").alias("dim_label"), "name_a", "name_b")
    b = best.select("stop_id", "line_id", F.col("eta_seconds"), F.col("destination").alias("bus_destination"))
    j = (per_line.join(lp, "stop_id").join(names, "line_id", "left")
                 .join(b, ["stop_id", "line_id"], "left"))
    eta = F.col("eta_seconds")
    return j.select(
        "stop_id", "line_id", F.col("dim_label").alias("line_label"),
        F.coalesce("bus_destination", "name_a", "name_b", F.lit("")).alias("destination"),
        eta, eta.isNotNull().alias("has_upcoming_bus"),
        (F.col("terminus_any") & eta.isNull()).alias("origin_stop_notice"),
        stale(F.col("updated_at"), as_of, stale_s).alias("is_stale"),
        "updated_at")


def two_slot_eta(facts: DataFrame) -> DataFrame:
    """Two soonest buses of the last poll per (stop, line, direction), with slot 1's
    destination.  Input: v4 silver rows with ``map_ok`` and a direction.

    The last poll per key is found first, so buses are gathered for that poll only: a group
    bounded by one poll's buses.
    """
    f = facts.filter(F.col("map_ok") & F.col("direction_id").isNotNull())
    key = ["stop_id", "line_id", "direction_id"]
    bus = F.when(F.col("bus_id").isNotNull(),
                 F.struct(F.col("eta_seconds").isNull().alias("no_eta"), "eta_seconds", "bus_id", "destination"))
    newest = f.groupBy(*key).agg(F.max("datetime_polling").alias("datetime_polling"))
    last = (f.join(newest, [*key, "datetime_polling"]).groupBy(*key)
             .agg(F.max("datetime_polling").alias("t"), F.array_sort(F.collect_list(bus)).alias("buses")))
    s1 = F.try_element_at(F.col("buses"), F.lit(1))
    s2 = F.try_element_at(F.col("buses"), F.lit(2))
    return last.select(*key, F.col("t").alias("last_poll"), s1["destination"].alias("destination"),
                       s1["eta_seconds"].alias("eta_seconds_1"), s1["bus_id"].alias("bus_id_1"),
                       s2["eta_seconds"].alias("eta_seconds_2"), s2["bus_id"].alias("bus_id_2"),
                       F.size("buses").cast("int").alias("n_buses"))


def headway_observations(facts: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """One observation per (line, day window, time bucket, bus), timed at its earliest poll."""
    f = facts.filter(F.col("map_ok") & F.col("bus_id").isNotNull() & F.col("line_id").isNotNull())
    window = F.when(F.col("day_type") == "LA", "weekday").when(F.col("day_type").isin("SA", "FE"), "weekend")
    f = f.select("line_id", window.alias("window"), "bus_id",
                 F.unix_seconds("datetime_polling").alias("t")).filter(F.col("window").isNotNull())
    return (f.groupBy("line_id", "window", F.floor(F.col("t") / bucket_s).alias("bucket"), "bus_id")
             .agg(F.min("t").alias("t")))


def _headway_table(sizes: DataFrame, lines: DataFrame, freq: DataFrame, min_samples: int) -> DataFrame:
    per = sizes.join(freq, ["line_id", "window"], "left")
    per = per.withColumn("freq", F.when(F.col("n_obs") >= min_samples, F.col("freq_s") / 60.0))
    wide = per.groupBy("line_id").agg(
        F.max(F.when(F.col("window") == "weekday", F.col("freq"))).alias("freq_observed_weekday_min"),
        F.max(F.when(F.col("window") == "weekend", F.col("freq"))).alias("freq_observed_weekend_min"),
        F.max(F.when(F.col("window") == "weekday", F.col("n_obs"))).alias("wd_n"),
        F.max(F.when(F.col("window") == "weekend", F.col("n_obs"))).alias("we_n"))
    return (lines.select("line_id").distinct().join(wide, "line_id", "left")
                 .select("line_id", "freq_observed_weekday_min", "freq_observed_weekend_min",
                         F.coalesce("wd_n", F.lit(0)).cast("int").alias("freq_sample_size_weekday"),
                         F.coalesce("we_n", F.lit(0)).cast("int").alias("freq_sample_size_weekend")))


def observed_headway(facts: DataFrame, lines: DataFrame, min_samples: int = MIN_SAMPLES,
                     bucket_s: int = BUCKET_S, chunk_s: int = 3600) -> DataFrame:
    """Exact median minutes between successive observations per line and day window, with
    the number of observations; NULL under ``min_samples``.  All stops of a line pool.

    ``lines`` lists the lines to report (one row each; sizes are 0 without observations).
    """
    return measured_headway(headway_observations(facts, bucket_s), lines, min_samples, chunk_s)


def measured_headway(obs: DataFrame, lines: DataFrame, min_samples: int = MIN_SAMPLES, chunk_s: int = 3600) -> DataFrame:
    """The result of :func:`observed_headway` from the rows of :func:`headway_observations`.

    The gaps of each hour are written once, as sizes, gaps and those between hours are all taken from them."""
    return headway_of_chunks(stage(chunk_gaps(obs, HEADWAY_KEY, "t", chunk_s), "headway_hours"), lines, min_samples)


def headway_of_chunks(chunks: DataFrame, lines: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """The same from the observations' :func:`chunk_gaps`: a few rows per line and hour instead of one per bus."""
    med = exact_median(counted_gaps(chunks, HEADWAY_KEY), HEADWAY_KEY, times="n").select(*HEADWAY_KEY, F.col("median").alias("freq_s"))
    return _headway_table(chunks.groupBy(*HEADWAY_KEY).agg(F.sum("n").alias("n_obs")), lines, med, min_samples)


def approx_observed_headway(facts: DataFrame, lines: DataFrame, min_samples: int = MIN_SAMPLES,
                            bucket_s: int = BUCKET_S, chunk_s: int = 3600, accuracy: int = 10_000) -> DataFrame:
    """As :func:`observed_headway` with ``percentile_approx`` for the median: a bounded
    sketch per group, for histories too long for exact medians.  Sizes stay exact."""
    obs = headway_observations(facts, bucket_s)
    gaps = successive_gaps(obs, ["line_id", "window"], "t", chunk_s)
    med = (gaps.groupBy("line_id", "window")
               .agg(F.percentile_approx(F.col("gap").cast("double"), 0.5, accuracy).alias("freq_s")))
    return _headway_table(obs.groupBy("line_id", "window").agg(F.count("*").alias("n_obs")), lines, med, min_samples)
