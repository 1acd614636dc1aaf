"""Whole jobs against one another, and route maps against values worked out by hand."""

import json

from pyspark.sql import functions as F

from omnibus.operators import board, geometry
from omnibus.operators.catalogue import lines_missing_a_path
from omnibus.plans import arrivals, v4
from omnibus.plans import geometry as routes
from omnibus.sources import landing
from tests.helpers import rows_of


def test_layer_audit(spark, sf0001):
    got = {(r.layer, r.metric): r.value for r in arrivals.layer_audit(spark, sf0001).collect()}
    stored = arrivals.arrival_observations(spark, sf0001).count()
    assert got["bronze", "rows"] == arrivals.ingest_arrivals(spark, sf0001).count()
    assert got["silver", "rows"] == got["silver", "inserted_first_run"] == stored
    assert got["silver", "inserted_second_run"] == got["silver", "duplicate_rk_groups"] == 0
    rejected = {r.reason: r["count"] for r in arrivals.quarantine_rejects(spark, sf0001).groupBy("reason").count().collect()}
    assert rejected and all(got["quarantine", reason] == n for reason, n in rejected.items())


def test_merged_columns_equal_the_board(spark, sf0001):
    merged = v4.merge_columns(spark, sf0001)
    assert rows_of(merged) == rows_of(v4.gold_board_v4(spark, sf0001), merged.columns)


def test_approximate_headway(spark):
    times = [0, 300, 900, 1800]                                          # gaps of 5, 10 and 15 minutes
    facts = spark.createDataFrame([("L", "LA", f"b{t}", t) for t in times], "line_id string, day_type string, bus_id string, t long").select(
        "*", F.lit(True).alias("map_ok"), F.timestamp_seconds("t").alias("datetime_polling"))
    lines = spark.createDataFrame([("L",), ("M",)], "line_id string")
    got = sorted(map(tuple, board.approx_observed_headway(facts, lines, min_samples=4).collect()))
    assert got == [("L", 10.0, None, 4, 0), ("M", None, None, 0, 0)]


POINTS = "points array<struct<lon:double,lat:double>>"


def test_longest_shape_and_its_map(spark):
    line = [(-3.7, 40.4), (-3.6, 40.5)]
    chosen = spark.createDataFrame([("27", 1, "027", s) for s in ("c", "b", "a")] + [("5", 0, "005", "a")],
                                   "line_label string, direction_id int, line_id string, shape_id string")
    thinned = spark.createDataFrame([("a", 1, line[:1]), ("b", 2, line), ("c", 2, line[::-1])], f"shape_id string, n_points int, {POINTS}")
    best = geometry.longest_shapes(chosen, thinned)
    assert sorted(r.shape_id for r in best.collect()) == ["a", "b"]
    asked = spark.createDataFrame([(1, " 27", None), (2, "5", 0), (3, "99", 1), (4, None, 1)], "request_id long, line string, direction_id int")
    one, five, none = geometry.route_geojson(asked, best).orderBy("request_id").collect()
    assert (one.line_label, one.used_direction, one.n_points) == ("27", 1, 2)          # the other direction stands in
    assert json.loads(one.geojson)["geometry"]["coordinates"] == [list(p) for p in line]
    assert (five.line_label, five.geojson) == ("5", None) and (none.line_label, none.geojson) == (None, None)


def test_exported_routes_are_the_longest(spark, sf0001):
    rows = routes.route_shapes_export(spark, sf0001).collect()
    lengths = {r.shape_id: r.n_points for r in routes.thin_polylines(spark, sf0001).collect()}
    keys = [(r.line_label, r.direction_id) for r in rows]
    assert rows and len(set(keys)) == len(keys) and all(lengths[r.shape_id] == r.n_points == len(r.points) for r in rows)


def test_lines_with_one_path(spark):
    lists = spark.createDataFrame([("1", 1), ("1", 2), ("2", 1), ("2", 1)], "line_id string, path int")
    assert [r.line_id for r in lines_missing_a_path(None, lists).collect()] == ["2"]


def test_repeats_go_without_shuffling_bodies(spark, sf0001):
    """Each id once, as with a plain comparison, from files and from rows that lie in none."""
    log = spark.read.parquet(f"{sf0001}/api_responses.parquet")
    found = landing.distinct_responses(log)
    ids = [r[0] for r in log.select("ingest_id").collect()]
    assert sorted(r[0] for r in found.select("ingest_id").collect()) == sorted(set(ids)) and len(set(ids)) < len(ids)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and found.columns == log.columns
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), (None, "y"), (None, "y")], "ingest_id string, body string")
    assert landing.distinct_responses(rows).count() == 2
