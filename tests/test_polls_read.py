"""Responses are read once, and the same polls, items and feeds come out of them."""

import json

from pyspark.sql import functions as F
from omnibus.operators import arrivals as arr
from omnibus.plans import v4
from omnibus.plans.arrivals import V1Store
from omnibus.sources import landing
from omnibus.sources.tables import Tables
from omnibus.streaming.arrivals import response_stream
from tests.helpers import rows_of
from tests.test_plans import details_of, plan_of

ITEM = {"line": " 27 ", "stop": "73.0", "bus": 3017.0, "destination": "Sol", "estimateArrive": 12.7}
LINES = [{"lines": [{"line": "027", "label": "27"}, {"line": " 127 ", "label": "27 "}, {"line": "", "label": "27"}]}]


def _responses(spark, kind, bodies):
    rows = [(f"r{i:02d}", kind, "par_4_73", 200, i, body) for i, body in enumerate(bodies)]
    df = spark.createDataFrame(rows, "ingest_id string, resource_kind string, resource_key string, http_status int, s int, body string")
    return df.select("*", F.timestamp_seconds("s").alias("ingested_at")).drop("s")


def _poll(**more):
    return json.dumps({"code": "00", "datetime": "2026-03-23T01:00:03+01:00", "data": [{"Arrive": [ITEM, {}], "StopInfo": LINES}]} | more)


def test_polls_read_once_equal_those_parsed_from_bronze(spark):
    good = _poll()
    # Bodies made up for the test, most of them damaged on purpose.
    bodies = [good, good + " x", good[:-1], good.replace('"', "'"), f"[{good}]", "", "null", _poll(code="80"), _poll(data={}), _poll(data="x"),
              _poll(data=[{"Arrive": 5}]), _poll(data=[]), _poll(datetime="soon"), _poll(datetime=" 2026-03-23T01:00:03.5Z\n"), _poll(code=None)]
    responses = _responses(spark, "arrives", bodies)
    bronze, read = landing.arrival_polls(responses), arr.read_polls(responses)
    items = arr.poll_items(bronze).drop("payload_sha")
    assert rows_of(arr.items_of(read), items.columns) == rows_of(items)
    times = arr.poll_times(bronze).drop("request_stop_id")
    assert rows_of(arr.times_of(read), times.columns) == rows_of(times)
    first = items.filter("ingest_id = 'r00' and item_pos = 0").first()
    assert (first.stop_id, first.stop_int, first.line_label, first.bus_id, first.eta_seconds, first.level1_line_id) == ("73", 73, "27", "3017", 12, "127")


def test_headways_and_slots_share_the_polls_read(spark, sf0001):
    t = Tables(spark, sf0001)
    assert "body" not in details_of(v4.sightings_of(t)) and "payload_json" not in details_of(v4.sightings_of(t))
    assert v4.polls_read(t) is v4.polls_read(t)


def test_the_alerts_of_a_board_are_written_once(spark, sf0001):
    t = Tables(spark, sf0001)
    assert v4.alerts_of(t) is v4.alerts_of(t) and "from_json" not in plan_of(v4.alerts_of(t))


def test_streamed_and_landed_responses_keep_their_place(spark, sf0001, tmp_path):
    assert "_metadata" in response_stream(spark, sf0001).columns
    store = V1Store(str(tmp_path))
    responses = Tables(spark, sf0001).api_responses
    landed = landing.land_arrivals(responses)
    assert store.land(landed, responses) == landed.count()
    assert store.land(landed, responses) == 0
