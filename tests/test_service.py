"""Service reports on small made-up rows, with expected values worked out by hand."""

import datetime as dt
import json

import pytest

from omnibus.operators import catalogue, service
from omnibus.session import use_utc
from omnibus.sources.landing import arrival_polls

NOON = dt.datetime(2026, 3, 24, 11, 0, tzinfo=dt.timezone.utc)         # 12:00 in Madrid


def at(minutes: float) -> dt.datetime:
    return NOON + dt.timedelta(minutes=minutes)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


@pytest.fixture(autouse=True)
def _utc(spark):
    use_utc(spark)


def _feed(ident, when, *entities):
    body = {"header": {"timestamp": int(when.timestamp())}, "entity": [
        {"id": i, "alert": {"active_period": [{"start": int(a.timestamp()), "end": int(b.timestamp())}],
                            "informed_entity": [{"route_id": "001"}]}} for i, a, b in entities]}
    return ident, when, "servicealerts", "feed", 200, json.dumps(body)


RESPONSES = "ingest_id string, ingested_at timestamp, resource_kind string, resource_key string, http_status int, body string"


OBSERVED = "stop_id int, line_id string, bus_id string, eta_seconds int, datetime_polling timestamp"


def test_busy_hours(spark):
    seen = spark.createDataFrame([(1, "L", "b1", 60, at(0)), (1, "L", "b1", 30, at(1)), (1, "L", "b2", 60, at(1440)),
                                  (1, "L", "b1", 60, at(1441)), (1, "L", "b1", 60, at(120))], OBSERVED)
    polls = spark.createDataFrame([(1, at(0)), (1, at(1440)), (1, at(60)), (2, at(0)), (1, None)], "request_stop_id int, poll_time timestamp")
    got = service.stop_departures_by_hour(service.observed_hours(seen), polls)
    assert rows(got, "hour_of_day") == [(1, "L", 12, 2, 2, 1.5), (1, "L", 13, 0, 1, 0.0), (1, "L", 14, 1, 0, None)]


def test_estimates_against_arrivals(spark):
    told = [(0, 600), (5, 360), (10, 30),            # arrives at 10:30 after noon; errors -30 s and +30 s
            (30, 600), (31, 999_999),                # another approach, not followed to the end
            (60, None)]
    df = spark.createDataFrame([(1, "L", "b", e, at(m)) for m, e in told], OBSERVED)
    got = rows(service.eta_reliability(df), "minutes_ahead")
    assert got == [("L", 5, 1, 30.0, 30.0), ("L", 10, 1, -30.0, 30.0)]


def test_newest_polls(spark):
    def poll(n, *items, body=None):
        data = {"code": "00", "datetime": "2026-03-24T12:00:00", "data": [{"Arrive": list(items)}]}
        return f"p{n}", at(n), "arrives", "73", 200, body or json.dumps(data)

    bus = {"line": " 27 ", "bus": 3017.0, "destination": "", "estimateArrive": 119}
    log = spark.createDataFrame([poll(0, bus), poll(1, bus, {}), poll(1, bus, {}), poll(2), poll(3, body="no JSON")], RESPONSES)
    polls = arrival_polls(log)
    newest = service.newest_polls(polls, spark.createDataFrame([(" 73 ",), ("73",), (None,), ("9",)], "stop_id string"), 3)
    got = service.recent_polls(polls, newest).drop("ingested_at")
    assert rows(got, "poll_rank", "item_pos") == [
        (73, 1, "p3", None, None, None, None, None), (73, 2, "p2", None, None, None, None, None),
        (73, 3, "p1", 0, "27", "3017", None, 1), (73, 3, "p1", 1, None, None, None, None)]


def test_served_stops_reconciled(spark):
    served = spark.createDataFrame([(1, "001", 0), (2, "001", 0)], "stop_id int, line_id string, direction_id int")
    lists = spark.createDataFrame([("1", "001", 1), ("1", "001", 1), ("par_3", "9", 2), ("x", "001", 1)], "stop_id string, line_id string, path int")
    got = catalogue.reconcile_served_stops(served, lists, spark.createDataFrame([("001",)], "route_id string"),
                                           spark.createDataFrame([(1,), (2,)], "stop_id int"))
    assert rows(got, "stop_id") == [(1, "001", 0, "both", True, True), (2, "001", 0, "gtfs", True, True), (3, "9", 1, "operator", False, False)]


def test_calendar_load(spark):
    days = ", ".join(f"{d} string" for d in catalogue.WEEKDAYS)
    weeks = spark.createDataFrame([("w", *"1111100", "20260325", "20260327"), ("s", *"0000010", "20260328", "20260328"),
                                   ("none", *"1111111", "2026", "20260328")], f"service_id string, {days}, start_date string, end_date string")
    changes = spark.createDataFrame([("w", "20260326", "2"), ("s", "20260326", "1"), ("extra", "20260329", "1"), ("w", "bad", "1")],
                                    "service_id string, date string, exception_type string")
    trips = spark.createDataFrame([("w", "t1"), ("w", "t2"), ("w", "t2"), ("s", "t3")], "service_id string, trip_id string")
    own = spark.createDataFrame([(dt.date(2026, 3, 27), "FE"), (dt.date(2026, 4, 1), "LA")], "cal_date date, cal_day_type string")
    got = rows(catalogue.calendar_load(weeks, changes, trips, own), "service_date")
    assert [(r[0].day, *r[1:]) for r in got] == [
        (25, "LA", "gtfs", 1, 2), (26, "SA", "gtfs", 1, 1), (27, "FE", "calendar", 1, 2), (28, "SA", "gtfs", 1, 1),
        (29, "FE", "fallback", 1, 0), (1, "LA", "calendar", 0, 0)]


def _ms(minutes):
    return int(at(minutes).timestamp() * 1000)
