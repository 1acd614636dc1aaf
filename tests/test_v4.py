"""The v4 model end to end on a made-up one-line network."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from omnibus.operators import board as brd
from omnibus.plans import v4
from omnibus.sources.tables import Tables

UTC = dt.timezone.utc
AS_OF = dt.datetime(2026, 3, 27, 9, 10, tzinfo=UTC)


def write(folder, name, rows, schema):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), folder / f"{name}.parquet")


def text_schema(*cols):
    return pa.schema([(c, pa.string()) for c in cols])


def arrives(key, local_time, items):
    return {"code": "00", "description": "ok", "datetime": local_time,
            "data": [{"Arrive": items, "StopInfo": [{"lines": [{"line": "001", "label": "1"}]}]}]}


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """A made-up network: stop 100 at the centre, stop 200 far out, one line both ways."""
    f = tmp_path_factory.mktemp("net")
    write(f, "gtfs_stops", [{"stop_id": "100", "stop_name": "Plaza Centro", "stop_lat": "40.41862", "stop_lon": "-3.70107"},
                            {"stop_id": "200", "stop_name": "Lejos", "stop_lat": "40.5", "stop_lon": "-3.8"}],
          text_schema("stop_id", "stop_name", "stop_lat", "stop_lon"))
    write(f, "gtfs_routes", [{"route_id": "001", "route_short_name": "1"}], text_schema("route_id", "route_short_name"))
    write(f, "gtfs_trips", [{"route_id": "001", "service_id": "s", "trip_id": "t0", "trip_headsign": "NORTE", "direction_id": "0"},
                            {"route_id": "001", "service_id": "s", "trip_id": "t1", "trip_headsign": "SUR", "direction_id": "1"}],
          text_schema("route_id", "service_id", "trip_id", "trip_headsign", "direction_id"))
    write(f, "gtfs_stop_times", [{"trip_id": "t0", "stop_id": "100", "stop_sequence": "1"},
                                 {"trip_id": "t0", "stop_id": "200", "stop_sequence": "2"},
                                 {"trip_id": "t1", "stop_id": "200", "stop_sequence": "1"},
                                 {"trip_id": "t1", "stop_id": "100", "stop_sequence": "2"}],
          text_schema("trip_id", "stop_id", "stop_sequence"))

    def line_stops(path, stops):
        return {"code": "00", "data": [{"line": "001", "label": "1", "nameA": "SUR", "nameB": "NORTE", "path": path,
                                        "stops": [{"stop": s, "name": f"Parada {s}", "postalAddress": "C/ X"} for s in stops]}]}

    p1 = [{"stop": "100", "line": "1", "bus": 1, "destination": "Norte", "estimateArrive": 300},
          {"stop": "100", "line": "1", "bus": 2, "destination": "NORTE", "estimateArrive": 120},
          {"stop": "100", "line": "1", "bus": 3, "destination": "norte.", "estimateArrive": 600},
          {"stop": "100", "line": "X", "bus": 4, "destination": "?", "estimateArrive": 60}]
    p2 = [{"stop": "100", "line": "1", "bus": 7, "destination": "Sur", "estimateArrive": 50}]
    feed = {"header": {"timestamp": int((AS_OF - dt.timedelta(hours=1)).timestamp())},
            "entity": [{"id": "A1", "alert": {"active_period": [{"start": int((AS_OF - dt.timedelta(hours=2)).timestamp())}],
                                               "informed_entity": [{"route_id": "001"}, {"route_id": "999"}],
                                               "cause": "CONSTRUCTION", "effect": "DETOUR",
                                               "header_text": {"translation": [{"text": "Works", "language": "en"},
                                                                               {"text": "Obras", "language": "es"}]}}}]}
    t = lambda h, m: dt.datetime(2026, 3, 27, h, m, 1, tzinfo=UTC)
    rows = [
        ("l1", t(3, 0), "bus_openapi", "line_stops", "001:1", 200, line_stops(1, ["100", "200"])),
        ("l2", t(3, 0), "bus_openapi", "line_stops", "001:2", 200, line_stops(2, ["200", "100"])),
        ("c1", t(0, 0), "bus_openapi", "calendar", "20260327", 200,
         {"code": "00", "data": [{"date": "27/03/2026", "dayType": "FE"}]}),
        ("a1", t(9, 0), "bus_openapi", "arrives", "100", 200, arrives("100", "2026-03-27T10:00:00.5", p1)),
        ("a2", t(9, 5), "bus_openapi", "arrives", "100", 200, arrives("100", "2026-03-27T10:05:00", p2)),
        ("s1", t(8, 10), "gtfs_rt_feed", "servicealerts", "proto", 200, feed),
    ]
    schema = pa.schema([("ingest_id", pa.string()), ("ingested_at", pa.timestamp("us", tz="UTC")),
                        ("source_system", pa.string()), ("resource_kind", pa.string()), ("resource_key", pa.string()),
                        ("http_status", pa.int32()), ("body", pa.string())])
    write(f, "api_responses", [dict(zip(schema.names, r[:-1] + (json.dumps(r[-1]),))) for r in rows], schema)
    return str(f)


def test_poll_facts(spark, network):
    facts = v4.poll_facts_of(Tables(spark, network))
    rows = facts.collect()
    assert len({r._rk for r in rows}) == len(rows)
    unresolved = [r for r in rows if not r.map_ok]
    assert len(unresolved) == 1 and unresolved[0].line_id is None and unresolved[0].line_label == "X"
    p1 = [r for r in rows if r.map_ok and r.datetime_polling == dt.datetime(2026, 3, 27, 9, 0, 0)]
    assert sorted((r.direction_id, r.bus_id) for r in p1) == [(0, "1"), (0, "2"), (0, "3"), (1, None)]
    assert {r.day_type for r in rows} == {"FE"}
    slots = brd.two_slot_eta(facts.filter(F.col("datetime_polling") == dt.datetime(2026, 3, 27, 9, 0, 0))).collect()
    d0 = [r for r in slots if r.direction_id == 0][0]
    assert (d0.eta_seconds_1, d0.bus_id_1, d0.eta_seconds_2, d0.bus_id_2, d0.n_buses) == (120, "2", 300, "1", 3)
    assert d0.destination == "NORTE"


def test_board(spark, network):
    board = {r.direction_id: r for r in v4.gold_board_v4(spark, network, as_of=AS_OF).collect()}
    assert set(board) == {0, 1}
    d0, d1 = board[0], board[1]
    assert d0.eta_seconds_1 is None and not d0.has_upcoming_bus and d0.is_terminus and d0.origin_stop_notice
    assert (d1.eta_seconds_1, d1.bus_id_1, d1.destination, d1.origin_stop_notice) == (50, "7", "Sur", False)
    assert d0.updated_at == dt.datetime(2026, 3, 27, 9, 5, 0) and d0.is_stale
    assert d0.day_type == "FE" and d0.stop_name == "Plaza Centro"
    assert (d0.freq_sample_size_weekday, d0.freq_sample_size_weekend, d0.freq_observed_weekend_min) == (0, 4, None)
    assert d0.alert_active and d0.alert_header == "Obras" and d0.alert_effect == "DETOUR"


def test_slots_from_last_polls_only(spark, network):
    """The board's buses are the same whether all polls become facts or only each stop's last one."""
    t = Tables(spark, network)
    expected = brd.two_slot_eta(v4.poll_facts_of(t)).collect()
    assert expected and sorted(v4.bus_slots_of(t).collect(), key=repr) == sorted(expected, key=repr)
