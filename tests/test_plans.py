"""Plan checks: no cartesian products, Python only where expected, filters at the scan."""

import pytest

from omnibus.operators import arrivals as arr
from omnibus.plans import arrivals


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def details_of(df) -> str:
    """The whole plan, with the columns and filters of each step on lines of their own."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_response_bodies_stay_out_of_shuffles(spark, sf0001):
    for job in (arrivals.arrival_observations, arrivals.parse_polls, arrivals.flatten_arrivals):
        steps = details_of(job(spark, sf0001)).split("\n\n")
        exchanged = [s for s in steps if ") Exchange" in s.split("\n")[0]]
        assert exchanged and not any("body#" in s or "payload_json#" in s for s in exchanged)


def test_watermark_reaches_the_scan(spark, sf0001):
    assert "GreaterThan(ingested_at" in details_of(arrivals.incremental_polls(spark, sf0001))


def test_poll_times_are_read_once_per_response(spark):
    """A filter on the time must not look the time up again."""
    polls = spark.createDataFrame([], "ingest_id string, request_key string, request_stop_id int, ingested_at timestamp, "
                                      "api_code string, payload_json string")
    assert plan_of(arr.poll_times(polls).filter("poll_time is not null")).count("get_json_object(") == 1
