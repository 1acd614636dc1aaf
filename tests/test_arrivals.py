"""Arrival facts on a handful of made-up responses, including broken ones."""

import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from omnibus.operators import arrivals as arr
from omnibus.operators import board as brd
from omnibus.sources import landing

UTC = dt.timezone.utc


def envelope(when, arrive, lines, code="00"):
    return json.dumps({"code": code, "description": "ok", "datetime": when,
                       "data": [{"Arrive": arrive, "StopInfo": [{"lines": lines}]}]})


# Made-up captured responses: one good poll, its re-fetch, broken bodies and failed calls.
GOOD = envelope("2026-07-13T12:19:32.250000",
                [{"stop": "86", "line": "27", "bus": 501, "destination": "NORTE", "estimateArrive": 184},
                 {"stop": "86", "line": "27", "bus": 502, "destination": "NORTE", "estimateArrive": "12.7"},
                 {"line": " 5 ", "bus": 7, "estimateArrive": "n/d"},
                 {"stop": 86, "line": "7", "bus": "8", "destination": None, "estimateArrive": None},
                 {"stop": "86", "line": "27", "bus": None, "estimateArrive": 30},
                 {"stop": "86", "line": "X99", "bus": 9, "estimateArrive": 30},
                 {"stop": "abc", "line": "27", "bus": 10, "estimateArrive": 30}],
                [{"line": "027", "label": "27"}, {"line": "099", "label": "27"}])
EMPTY_NEWER = envelope("2026-07-13T12:25:00", [], [])
BAD_TIME = envelope("13/07/2026 12:00:00", [{"stop": "86", "line": "27", "bus": 1, "estimateArrive": 1}], [])

ROWS = [
    ("a", dt.datetime(2026, 7, 13, 10, 19, 34, tzinfo=UTC), "86", 200, GOOD),
    ("a", dt.datetime(2026, 7, 13, 10, 19, 34, tzinfo=UTC), "86", 200, GOOD),       # exact repeat
    ("b", dt.datetime(2026, 7, 13, 10, 20, 0, tzinfo=UTC), "86", 200, GOOD),        # re-fetch, same body
    ("c", dt.datetime(2026, 7, 13, 10, 21, 0, tzinfo=UTC), "90", 200, GOOD[:120]),  # truncated JSON
    ("d", dt.datetime(2026, 7, 13, 10, 22, 0, tzinfo=UTC), "91", 200, BAD_TIME),
    ("e", dt.datetime(2026, 7, 13, 10, 23, 0, tzinfo=UTC), "86", 200, envelope("x", [], [], code="90")),
    ("f", dt.datetime(2026, 7, 13, 10, 24, 0, tzinfo=UTC), "86", 503, "<html>503</html>"),
    ("g", dt.datetime(2026, 7, 13, 10, 25, 2, tzinfo=UTC), "par_4_86", 200, EMPTY_NEWER),
]


@pytest.fixture(scope="module")
def responses(spark):
    return spark.createDataFrame(
        [(i, t, "bus_openapi", "arrives", k, s, b) for i, t, k, s, b in ROWS],
        "ingest_id string, ingested_at timestamp, source_system string, resource_kind string, "
        "resource_key string, http_status int, body string")


@pytest.fixture(scope="module")
def catalogue(spark):
    stop_lines = spark.createDataFrame([(86, "005", "5"), (86, "006", "5")], "stop_id int, line_id string, line_label string")
    lines = spark.createDataFrame([("007", "7"), ("008", "7"), ("027", "27")], "line_id string, line_label string")
    return stop_lines, lines


def test_landing(responses):
    landed = {r.ingest_id: r for r in landing.land_arrivals(responses).collect()}
    assert sorted(landed) == ["a", "b", "c", "d", "g"]
    assert landed["c"].api_code is None and landed["a"].api_code == "00"
    assert landed["g"].request_stop_id == 86
    failed = {r.ingest_id for r in landing.failed_arrival_calls(responses).collect()}
    assert failed == {"e", "f"}


def test_items_and_lookup_levels(responses, catalogue):
    bronze = landing.land_arrivals(responses)
    resolved = arr.resolve_items(arr.poll_items(bronze), *catalogue).filter(F.col("ingest_id") == "a")
    got = {r.item_pos: r for r in resolved.collect()}
    assert got[0].line_id == "099" and got[0].level == 1          # last matching payload entry
    assert got[1].eta_seconds == 12
    assert got[2].line_id == "005" and got[2].level == 2 and got[2].stop_id == "86" and got[2].eta_seconds is None
    assert got[2].destination == ""
    assert got[3].line_id == "007" and got[3].level == 3 and got[3].stop_id == "86"
    assert got[5].line_id is None


def test_every_item_is_kept_or_rejected(responses, catalogue):
    bronze = landing.land_arrivals(responses)
    resolved = arr.resolve_items(arr.poll_items(bronze), *catalogue)
    cand = {(r.ingest_id, r.item_pos) for r in arr.observation_candidates(resolved).collect()}
    rejects = arr.quarantine_rejects(bronze, resolved).collect()
    items = {(r.ingest_id, r.item_pos) for r in resolved.collect()}
    rej_items = {(r.ingest_id, r.item_pos) for r in rejects if r.item_pos is not None}
    assert cand | rej_items == items and not cand & rej_items
    reasons = {(r.ingest_id, r.item_pos): r.reason for r in rejects}
    assert reasons[("c", None)] == "bad_json" and reasons[("d", None)] == "bad_datetime"
    assert reasons[("a", 4)] == "missing_keys" and reasons[("a", 6)] == "missing_keys"
    assert reasons[("a", 5)] == "unresolved_line"


def test_observations_dedupe_to_earliest_ingest(responses, catalogue):
    bronze = landing.land_arrivals(responses)
    obs = arr.dedupe_observations(arr.observation_candidates(arr.resolve_items(arr.poll_items(bronze), *catalogue)))
    rows = obs.collect()
    assert len(rows) == 4 and len({r._rk for r in rows}) == 4
    assert {r.ingested_at for r in rows} == {dt.datetime(2026, 7, 13, 10, 19, 34)}
    key = hashlib.sha256(b"860995012026-07-13T10:19:32").hexdigest()
    assert key in {r._rk for r in rows}


def test_empty_newest_poll_clears_board(spark, responses, catalogue):
    bronze = landing.land_arrivals(responses)
    latest = brd.latest_polls(bronze).collect()
    by_stop = {r.request_stop_id: r for r in latest}
    assert by_stop[86].ingest_id == "g" and by_stop[86].poll_time == dt.datetime(2026, 7, 13, 10, 25, 0)
    obs = arr.dedupe_observations(arr.observation_candidates(arr.resolve_items(arr.poll_items(bronze), *catalogue)))
    assert brd.best_arrival(obs, brd.latest_polls(bronze)).filter(F.col("stop_id") == 86).count() == 0


def test_polls_at_a_second_are_those_of_the_stops_wanted(spark):
    """Two stops polled in the same second, made up for the test: each time belongs to one stop."""
    rows = spark.createDataFrame([("a", "1", EMPTY_NEWER), ("b", "2", EMPTY_NEWER), ("c", "2", BAD_TIME)],
                                 "ingest_id string, resource_key string, body string")
    times = spark.sql("select '2' as stop_id, timestamp'2026-07-13 10:25:00Z' as poll_time union all select '1', null")
    assert [r.ingest_id for r in arr.polls_at(rows, times, "stop_id").collect()] == ["b"]
    assert {r.ingest_id for r in arr.polls_at(rows, times).collect()} == {"a", "b"}
