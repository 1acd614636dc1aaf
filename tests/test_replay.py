"""Replayed questions, reports on what the agent said, and the fields of responses."""

import datetime as dt
import json

import pytest
from omnibus.session import use_utc
from omnibus.sources.fields import field_counts, payload_fields

NOON = dt.datetime(2026, 3, 26, 12, 0, tzinfo=dt.timezone.utc)
RESPONSES = "ingest_id string, ingested_at timestamp, resource_kind string, resource_key string, http_status int, body string"


@pytest.fixture(autouse=True)
def _utc(spark):
    use_utc(spark)


def test_fields_of_responses(spark):
    assert field_counts('[1, [2.5, "x"], {"a.b": null, "": true}]') == {
        ("", "array"): 1, ("[]", "number"): 1, ("[]", "array"): 1, ("[]", "object"): 1, ("[][]", "number"): 1, ("[][]", "string"): 1,
        ("[].a.b", "null"): 1, ("[].", "boolean"): 1}
    assert field_counts("9" * 5000) == {("", "number"): 1}
    at = [NOON + dt.timedelta(minutes=i) for i in range(4)]
    bodies = ['{"d": [{"Bus": 1}, {"Bus": 2}]}', '{"d": [{"Bus": "1"}]}', '{"d": [{"Bus": 3}]}', '{"d": 1']
    df = spark.createDataFrame([(str(i), t, "k", "r", 500, b) for i, (t, b) in enumerate(zip(at, bodies))], RESPONSES)
    got = {(r.field_path, r.value_type): (r.n_responses, r.n_values, r.first_seen, r.last_seen) for r in payload_fields(df.coalesce(2)).collect()}
    naive = [t.astimezone().replace(tzinfo=None) for t in at]
    assert got[("d[].Bus", "number")] == (2, 3, naive[0], naive[2])
    assert got[("d[].Bus", "string")] == (1, 1, naive[1], naive[1])
    assert got[("", "object")][:2] == (3, 3) and len(got) == 5
