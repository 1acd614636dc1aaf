"""Rider lookups and message rules on small made-up tables."""

import datetime as dt
import math
import random

from omnibus.operators import catalogue as cat

REQ = "request_id bigint, stop_id string, line string, name string, direction_id int, day_window string"
STOPS = "stop_id int, stop_name string, stop_lat double, stop_lon double"
SL = "stop_id int, line_id string, line_label string, is_terminus boolean, direction_id int"


def test_day_types_across_the_clock_change(spark):
    polls = spark.createDataFrame([("a", dt.datetime(2026, 3, 28, 22, 59, 59)), ("b", dt.datetime(2026, 3, 28, 23, 0, 0)),
                                   ("c", dt.datetime(2026, 3, 29, 22, 0, 0)), ("d", dt.datetime(2026, 3, 27, 12, 0))],
                                  "ingest_id string, poll_time timestamp")
    calendar = spark.createDataFrame([(dt.date(2026, 3, 27), "FE")], "cal_date date, cal_day_type string")
    got = {r.ingest_id: (r.madrid_date, r.day_type, r.day_source)
           for r in cat.with_day_type(polls, "poll_time", calendar).collect()}
    assert got["a"] == (dt.date(2026, 3, 28), "SA", "fallback")
    assert got["b"] == (dt.date(2026, 3, 29), "FE", "fallback")
    assert got["c"] == (dt.date(2026, 3, 30), "LA", "fallback")
    assert got["d"] == (dt.date(2026, 3, 27), "FE", "calendar")
