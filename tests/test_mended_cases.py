"""Inputs that are allowed but rare: odd JSON, capitals, far dates, failed and empty stream batches."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from omnibus.functions.json import envelope_head, is_json
from omnibus.operators import catalogue
from omnibus.plans import arrivals as batch_jobs
from omnibus.plans import v4
from omnibus.session import use_utc
from omnibus.sources.sinks import read_snapshot
from omnibus.streaming import alerts as alert_stream
from omnibus.streaming import arrivals as arrival_stream
from tests.helpers import rows_of


def test_json_validity(spark):
    use_utc(spark)
    texts = {'{"code":"00","a":1,"a":2}': True, '{"code":"00"} x': False, '{"code":"00"},{}': False, "": False, "null": True, '{"code":': False, None: False,
             '{"code":"00"}]': False, '{"code":"00"}] junk': False, '{"code":"00"}}': False, "1,2": False, "[1,2]": True, " 1 ": True, "{'code':'00'}": False, '{"a":NaN}': False}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json("t").alias("ok"), envelope_head("t").alias("h"))
    rows = df.collect()
    assert {r.t: r.ok for r in rows} == texts and {r.t: r.h.valid for r in rows} == texts
    assert [r.h.code for r in rows][:2] == ["00", None]


def _answers(spark, *texts):
    schema = ("message_id string, role string, text string, question_text string, "
              "agent_meta struct<stop_id:string,stop_name:string,line_number:string,wait_time:string>")
    return spark.createDataFrame([(str(i), "agent", t, None, None) for i, t in enumerate(texts)], schema)      # made up


def _feed(at, *ids, end=9223372036854775807):
    return json.dumps({"header": {"timestamp": at}, "entity": [{"id": i, "alert": {
        "active_period": [{"start": 1, "end": end}], "informed_entity": [{"route_id": "001"}]}} for i in ids]})


@pytest.fixture(scope="module")
def many_files(sf0001, tmp_path_factory):
    """The tables with the response log as a folder of files; the first has no arrivals."""
    root = tmp_path_factory.mktemp("tables")
    for name in os.listdir(sf0001):
        if name != "api_responses.parquet":
            os.symlink(os.path.join(sf0001, name), root / name)
    log = pq.read_table(os.path.join(sf0001, "api_responses.parquet"))
    kind = log["resource_kind"].to_pylist()
    os.makedirs(root / "api_responses.parquet")
    polls, others = ([i for i, k in enumerate(kind) if (k == "arrives") == wanted] for wanted in (True, False))
    for n, part in enumerate((others, polls[::2], polls[1::2])):
        pq.write_table(log.take(part), root / "api_responses.parquet" / f"part-{n}.parquet")
        os.utime(root / "api_responses.parquet" / f"part-{n}.parquet", (1000 + n, 1000 + n))
    return str(root)


def test_failed_batch_loses_nothing(spark, sf0001, many_files, tmp_path, monkeypatch):
    whole, calls = arrival_stream.process_bronze_batch, []

    def failing(*args, **more):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("made up: an executor was lost")
        return whole(*args, **more)

    monkeypatch.setattr(arrival_stream, "process_bronze_batch", failing)
    with pytest.raises(Exception):
        arrival_stream.stream_arrivals(spark, many_files, root=str(tmp_path), max_files_per_trigger=1)
    board = arrival_stream.stream_arrivals(spark, many_files, root=str(tmp_path), max_files_per_trigger=1)
    assert rows_of(board) == rows_of(batch_jobs.transform_v1(spark, sf0001))


def test_alert_stream_equals_snapshot(spark, sf0001, many_files, tmp_path):
    alert_stream.stream_alerts(spark, many_files, root=str(tmp_path))
    stored = read_snapshot(spark, f"{tmp_path}/silver_alerts")
    assert rows_of(stored) == rows_of(v4.silver_alerts_v4(spark, sf0001), stored.columns)


def test_stop_ids_stay_as_listed(spark):
    body = json.dumps({"code": "00", "data": [{"line": "1", "label": "1", "nameA": "a", "nameB": "b", "path": path, "stops": [
        {"stop": " 73", "name": "x", "postalAddress": "y"}]} for path in "12"]})           # made up
    log = spark.createDataFrame([("i", "line_stops", "1:1", 200, body)], "ingest_id string, resource_kind string, resource_key string, http_status int, body string")
    stops = spark.createDataFrame([("73", "Sol", "40.41862", "-3.70107")], "stop_id string, stop_name string, stop_lat string, stop_lon string")
    found = catalogue.seed_served_stops(log.withColumn("ingested_at", F.lit("2026-03-23").cast("timestamp")), stops).collect()
    assert {(r.stop_id, r.stop_name) for r in found} == {(" 73", "Sol")} and len(found) == 2
