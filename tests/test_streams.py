"""Streams against batch: any split of the log, replays and restarts give the batch result."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from omnibus.operators.arrivals import bus_places, first_observations
from omnibus.plans import arrivals as batch_jobs
from omnibus.plans.v4 import gold_board_v4, silver_arrives_v4
from omnibus.schemas import GOLD_V4
from omnibus.streaming.arrivals import stream_arrivals
from omnibus.streaming.live_board import stored_facts, stream_board
from tests.helpers import rows_of


@pytest.fixture(scope="module")
def split_log(sf0001, tmp_path_factory):
    """The response log cut into four files in landing order, plus a replayed first file."""
    table = pq.read_table(os.path.join(sf0001, "api_responses.parquet"))
    src = tmp_path_factory.mktemp("landing")
    n = table.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    for i in range(4):
        os.makedirs(src / f"b{i}")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), src / f"b{i}" / "part.parquet")
    return src, table.slice(0, cuts[1])


def test_stream_equals_batch_with_restart_and_replay(spark, sf0001, split_log, tmp_path):
    src, first = split_log
    root = str(tmp_path / "stream")
    board = stream_arrivals(spark, sf0001, root=root, source=str(src), max_files_per_trigger=1)
    want = batch_jobs.transform_v1(spark, sf0001)
    assert rows_of(board) == rows_of(want)

    silver = spark.read.parquet(f"{root}/tables/silver_arrival_observations")
    obs = batch_jobs.arrival_observations(spark, sf0001)
    assert sorted(r._rk for r in silver.select("_rk").collect()) == sorted(r._rk for r in obs.select("_rk").collect())

    os.makedirs(src / "replay")
    pq.write_table(first, src / "replay" / "part.parquet")       # the first file lands again
    board2 = stream_arrivals(spark, sf0001, root=root, source=str(src), max_files_per_trigger=1)
    silver2 = spark.read.parquet(f"{root}/tables/silver_arrival_observations")
    assert silver2.count() == silver.count()
    assert silver2.groupBy("_rk").count().filter(F.col("count") > 1).count() == 0
    assert rows_of(board2) == rows_of(want)


def test_live_board_equals_the_batch_board_for_any_split(spark, sf0001, split_log, tmp_path):
    src, first = split_log
    root = str(tmp_path / "live")
    want = rows_of(gold_board_v4(spark, sf0001), GOLD_V4.fieldNames())
    board = stream_board(spark, sf0001, root=root, source=str(src), max_files_per_trigger=2)
    assert rows_of(board, GOLD_V4.fieldNames()) == want
    silver = silver_arrives_v4(spark, sf0001)
    assert rows_of(stored_facts(spark, f"{root}/tables/silver_arrives")) == rows_of(silver)

    places = {}
    for row in spark.read.parquet(f"{sf0001}/api_responses.parquet").filter("resource_kind = 'arrives'").collect():
        if row.body.startswith("{") and row.body.endswith("}"):         # the others were cut off
            for entry in json.loads(row.body).get("data") or []:
                for item in entry.get("Arrive") or []:
                    places.setdefault((row.resource_key, str(item["bus"])), set()).add(tuple(item["geometry"]["coordinates"]))
    shown = 0
    for row in board.collect():
        for bus, lat, lon in ((row.bus_id_1, row.bus_lat_1, row.bus_lon_1), (row.bus_id_2, row.bus_lat_2, row.bus_lon_2)):
            assert (lon, lat) in places[row.stop_id, bus] if bus else lat is lon is None
            shown += bus is not None
    assert shown and board.filter("stop_lat is not null").count()

    os.makedirs(src / "again")
    pq.write_table(first, src / "again" / "part.parquet")       # the first quarter lands again, after a restart
    assert rows_of(stream_board(spark, sf0001, root=root, source=str(src))) == rows_of(board)
    assert spark.read.parquet(f"{root}/tables/silver_arrives").count() == silver.count()


def test_a_bus_has_no_place_without_two_numbers(spark):
    # Made up for the test: geometries with one number, none, a null and a third value.
    items = [{"geometry": {"coordinates": c}} for c in ([-3.7], [], [-3.7, None], [-3.7, 40.4, 650.0])] + [{"geometry": None}, {}]
    polls = spark.createDataFrame([("a", json.dumps({"data": [{"Arrive": items}]})), ("b", "{}")], "ingest_id string, payload_json string")
    found = {r.item_pos: (r.bus_lat, r.bus_lon) for r in bus_places(polls).collect() if r.ingest_id == "a"}
    assert found == {0: (None, None), 1: (None, None), 2: (None, None), 3: (40.4, -3.7), 4: (None, None), 5: (None, None)}


@pytest.mark.parametrize("turned", [False, True])
def test_silver_is_the_same_for_any_order_of_tied_responses(spark, sf0001, tmp_path, turned):
    """Two responses that landed at once and tell of one bus at one time, in separate batches."""
    log = pq.read_table(os.path.join(sf0001, "api_responses.parquet"))
    rows = [r for r in log.to_pylist() if r["resource_kind"] == "arrives" and r["http_status"] == 200 and '"estimateArrive": 1' in r["body"].replace(":1", ": 1")]
    body = json.loads(next(r["body"] for r in rows if r["body"].endswith("}")))
    for item in body["data"][0]["Arrive"]:
        item["estimateArrive"] = 101
    other = json.loads(json.dumps(body))
    for item in other["data"][0]["Arrive"]:
        item["estimateArrive"] = 102
    tied = [{**rows[0], "ingest_id": name, "body": json.dumps(b)} for name, b in (("made-up-1", body), ("made-up-2", other))]
    tables = tmp_path / "tables"
    os.makedirs(tables / "api_responses.parquet")
    for name in os.listdir(sf0001):
        if name != "api_responses.parquet":
            os.symlink(os.path.join(sf0001, name), tables / name)
    for n, row in enumerate(reversed(tied) if turned else tied):
        path = tables / "api_responses.parquet" / f"part-{n}.parquet"
        pq.write_table(pa.Table.from_pylist([row], log.schema), path)
        os.utime(path, (1000 + n, 1000 + n))
    board = stream_arrivals(spark, str(tables), root=str(tmp_path / "stream"), max_files_per_trigger=1)
    stored = batch_jobs.V1Store(str(tmp_path / "stream" / "tables")).read_silver(spark)
    want = batch_jobs.arrival_observations(spark, str(tables))
    assert want.count() and rows_of(first_observations(stored), want.columns) == rows_of(want)
    assert rows_of(board) == rows_of(batch_jobs.transform_v1(spark, str(tables)))
