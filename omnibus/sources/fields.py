"""Which fields the captured responses really carry, found without naming any beforehand."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.functions.json import is_json
from omnibus.session import ship_package

_COUNTS = "resource_kind string, field_path string, value_type string, responses bigint, number bigint, first bigint, last bigint"
_TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def field_counts(text: str) -> dict[tuple[str, str], int]:
    """How often each (path, type) occurs in a JSON text; ``[]`` in a path is a step into a list."""
    found: dict[tuple[str, str], int] = {}
    # Numbers are not read, as only their type counts; very long ones would be refused.
    waiting = [("", json.loads(text, strict=False, parse_int=len, parse_float=len))]
    while waiting:
        path, value = waiting.pop()
        key = path, _TYPES.get(type(value), "number")
        found[key] = found.get(key, 0) + 1
        if isinstance(value, dict):
            waiting += [(f"{path}.{name}" if path else name, item) for name, item in value.items()]
        elif isinstance(value, list):
            waiting += [(path + "[]", item) for item in value]
    return found


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        total: dict[tuple[str, str, str], list[int]] = {}
        for kind, at, body in zip(batch["resource_kind"], batch["at"], batch["body"]):
            for (path, value_type), n in field_counts(body).items():
                row = total.setdefault((kind, path, value_type), [0, 0, at, at])
                row[:] = row[0] + 1, row[1] + n, min(row[2], at), max(row[3], at)
        yield pd.DataFrame([(*key, *row) for key, row in total.items()], columns=[c.split()[0] for c in _COUNTS.split(", ")])


def payload_fields(responses: DataFrame) -> DataFrame:
    """Per kind of response, field and type: in how many responses it occurs, how often, and when it was first and last seen.

    Bodies are counted where they are read; only the counts are shuffled.  Bodies that are not JSON are left out.
    """
    ship_package(responses.sparkSession)
    bodies = responses.filter(is_json("body")).select("resource_kind", F.unix_micros("ingested_at").alias("at"), "body")
    return bodies.mapInPandas(_count_batches, _COUNTS).groupBy("resource_kind", "field_path", "value_type").agg(
        F.sum("responses").alias("n_responses"), F.sum("number").alias("n_values"),
        F.timestamp_micros(F.min("first")).alias("first_seen"), F.timestamp_micros(F.max("last")).alias("last_seen"))
