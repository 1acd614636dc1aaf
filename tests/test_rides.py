"""Waits, rides and tracks against direct computations over random rows made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from omnibus.operators import rides, service, tracks
from omnibus.session import use_utc

START = int(dt.datetime(2026, 3, 27, 22, 0, tzinfo=dt.timezone.utc).timestamp())      # an hour before a Saturday in Madrid


@pytest.fixture(autouse=True)
def _utc(spark):
    use_utc(spark)


def test_arrivals_of_followed_buses(spark):
    told = [(0, 300), (4, 50), (20, 30), (60, 900), (61, 999_999), (62, None)]
    rows = [(1, "L", "b", e, dt.datetime.fromtimestamp(START + 60 * m, dt.timezone.utc)) for m, e in told]
    df = spark.createDataFrame(rows, "stop_id int, line_id string, bus_id string, eta_seconds int, datetime_polling timestamp")
    assert sorted(r.arrived - START for r in service.bus_arrivals(df).collect()) == [290, 1230]


def test_waits(spark):
    rng = random.Random(1)
    arrivals = [(s, "L", f"b{i}", START + rng.randrange(0, 20_000)) for s in (1, 2, 3) for i in range(40)]
    arrivals += [(2, "L", "x", arrivals[45][3]), (2, "L", "y", arrivals[45][3])]                  # three buses at once
    polls = sorted(START - 300 + t for t in range(0, 20_400, 90) if rng.random() < 0.85)
    polled = [(s, t) for s in (1, 2) for t in polls] + [(1, polls[0])]
    got = rides.rider_waits(
        spark.createDataFrame(arrivals, "stop_id int, line_id string, bus_id string, arrived long"),
        spark.createDataFrame([(s, dt.datetime.fromtimestamp(t, dt.timezone.utc)) for s, t in polled] + [(1, None)], "request_stop_id int, poll_time timestamp"),
        spark.createDataFrame([], "cal_date date, cal_day_type string"))

    midnight, gaps = START + 3600, defaultdict(list)
    for stop in (1, 2, 3):
        for late in (False, True):
            times = sorted(t for s, _, _, t in arrivals if s == stop and (t >= midnight) == late)
            gaps[stop, "weekend" if late else "weekday"] += zip(times, times[1:])

    def watched(stop, a, b):
        return stop != 3 and all(any(t - 180 <= p <= t for p in polls) for t in range(a, b + 1))

    def mean(lengths):
        return pytest.approx(sum(g * g for g in lengths) / (2 * sum(lengths)) / 60) if sum(lengths) else None

    want = {}
    for (stop, window), pairs in gaps.items():
        if pairs:
            seen = [b - a for a, b in pairs if watched(stop, a, b)]
            every = [b - a for a, b in pairs]
            want[stop, window] = (len(every), len(seen), pytest.approx(max(every) / 60), mean(every), mean(seen))
    found = {(r.stop_id, r.day_window): tuple(r)[3:] for r in got.collect()}
    assert found == want
    assert 0 < found[1, "weekend"][1] < found[1, "weekend"][0] and found[3, "weekend"][1] == 0


def test_rides(spark):
    rng = random.Random(2)
    arrivals = [(rng.randrange(1, 7), line, bus, START + 60 * rng.randrange(0, 600)) for line in "LM" for bus in ("b1", "b2") for _ in range(120)]
    paths = {("L", 1): [1, 2, 3, 4, 1], ("L", 2): [4, 3, 2], ("M", 1): [5, 6], ("M", 3): [6, 5]}
    lists = [(line, path, f"par_{stop}", i) for (line, path), stops in paths.items() for i, stop in enumerate(stops)]
    got = rides.ride_times(spark.createDataFrame(arrivals, "stop_id int, line_id string, bus_id string, arrived long"),
                           spark.createDataFrame(lists, "line_id string, path int, stop_id string, list_pos int"))
    want = defaultdict(list)
    for (line, path), stops in paths.items():
        pairs = {(a, b) for i, a in enumerate(stops) for b in stops[i + 1:] if a != b} if path < 3 else ()
        for a, b in pairs:
            for stop, of, bus, t in arrivals:
                if (stop, of) == (a, line):
                    later = [(u, s) for s, o, x, u in arrivals if (o, x) == (line, bus) and u > t]
                    end = min((u for u, s in later if s == b), default=math.inf)
                    if end - t <= 7200 and not any(s == a and u < end for u, s in later):
                        want[line, path - 1, a, b].append((end - t) / 60)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()}
    assert found == {k: (len(v), pytest.approx(np.percentile(v, 50)), pytest.approx(np.percentile(v, 90))) for k, v in want.items()}


def _metres(lon1, lat1, lon2, lat2):
    lon1, lat1, lon2, lat2 = (np.radians(v) for v in (lon1, lat1, lon2, lat2))
    a = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.sqrt(a))


def test_tracks(spark):
    rng = random.Random(3)
    route = [(-3.75 + 0.002 * i, 40.38 + 0.02 * math.sin(i / 6)) for i in range(50)]
    lines = spark.createDataFrame([("s1", route), ("s2", [(-3.6, 40.5)])], "shape_id string, points array<struct<lon: double, lat: double>>")
    trips = spark.createDataFrame([("L", " s1 "), ("L", "s1"), ("L", "s2"), ("N", "")], "route_id string, shape_id string")
    places = [(-3.75 + 0.1 * rng.random(), 40.36 + 0.05 * rng.random()) for _ in range(150)] + [(0.0, 0.0), (-3.6, 40.5), route[3]]
    seen = [dt.datetime.fromtimestamp(START + 900 * i, dt.timezone.utc) for i in range(len(places))]
    rows = [("L", "b", at, *p) for at, p in zip(seen, places)] + [("N", "b", seen[0], *places[0])]
    got = tracks.bus_tracks(spark.createDataFrame(rows, "line_id string, bus_id string, seen_at timestamp, lon double, lat double"),
                            tracks.route_pieces(lines, trips)).orderBy("line_id", "seen_at").collect()
    assert got[-1].off_route_m is None and got[-1].moved_m is None and got[0].moved_m is None
    ends = np.array(route)
    dense = np.concatenate([a + (b - a) * np.linspace(0, 1, 400)[:, None] for a, b in zip(ends, ends[1:])] + [np.array([(-3.6, 40.5)])])
    for row, before in zip(got[:-1], [None, *got[:-2]]):
        nearest = _metres(row.lon, row.lat, dense[:, 0], dense[:, 1]).min()
        assert abs(row.off_route_m - nearest) <= max(1, 0.01 * nearest)
        if before:
            assert row.moved_m == pytest.approx(_metres(before.lon, before.lat, row.lon, row.lat), abs=1e-6)


def test_positions_of_the_first_response(spark):
    at = dt.datetime.fromtimestamp(START, dt.timezone.utc)
    items = spark.createDataFrame([("a", 0, at, "x"), ("b", 0, at, "w"), ("c", 0, at, "v")], "ingest_id string, item_pos int, ingested_at timestamp, payload_sha string")
    items = items.selectExpr("*", "'L' line_id", "'b' bus_id", "ingested_at poll_time")
    places = spark.createDataFrame([("a", 0, 1.0, 2.0), ("b", 0, 3.0, 4.0), ("c", 0, None, None)], "ingest_id string, item_pos int, bus_lat double, bus_lon double")
    assert [(r.lon, r.lat) for r in tracks.bus_positions(items, places).collect()] == [(4.0, 3.0)]
