"""Table sinks: idempotent append, replace by key and column merges."""

import pytest

from omnibus.sources import sinks

BOARD = "k string, eta int, alert_active boolean, alert_header string"


def test_append_new_is_idempotent(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 9), ("c", 3), ("c", 3)], "k string, v int")
    inserted = sinks.append_new(batch, target, "k")
    assert [r.k for r in inserted.collect()] == ["c"]
    assert sinks.append_new(batch, target.unionByName(inserted), "k").count() == 0


def test_replace_by_key(spark):
    state = spark.createDataFrame([(1, "old"), (2, "old")], "s int, v string")
    batch = spark.createDataFrame([(2, "new"), (3, "new")], "s int, v string")
    got = sorted(tuple(r) for r in sinks.replace_by_key(state, batch, "s").collect())
    assert got == [(1, "old"), (2, "new"), (3, "new")]


def test_column_merges_commute(spark):
    target = spark.createDataFrame([("a", 10, True, "h"), ("b", 20, False, None)], BOARD)
    arrivals = spark.createDataFrame([("a", None), ("c", 5)], "k string, eta int")
    alerts = spark.createDataFrame([("b", True, "x")], "k string, alert_active boolean, alert_header string")

    def arrival_merge(df):
        return sinks.merge_columns(df, arrivals, ["k"], ["eta"], insert=True, defaults={"alert_active": False})

    def alert_merge(df):
        return sinks.merge_columns(df, alerts, ["k"], ["alert_active", "alert_header"], insert=False,
                                   defaults={"alert_active": False})

    ab = sorted(tuple(r) for r in alert_merge(arrival_merge(target)).collect())
    ba = sorted(tuple(r) for r in arrival_merge(alert_merge(target)).collect())
    assert ab == [("a", None, False, None), ("b", 20, True, "x"), ("c", 5, False, None)]
    assert ba == ab


def test_create_tables_is_repeatable(spark, tmp_path):
    from omnibus.schemas import TABLES
    first = sinks.create_tables(spark, str(tmp_path), "v4")
    again = sinks.create_tables(spark, str(tmp_path), "v4")
    assert first == again and set(first) == set(TABLES["v4"])
    gold = spark.read.parquet(first["gold_emt_stop_line"])
    assert gold.count() == 0 and len(gold.columns) == 29


def test_failed_snapshot_keeps_the_former_one(spark, tmp_path):
    path = str(tmp_path / "board")
    assert sinks.read_snapshot(spark, path) is None
    sinks.overwrite_snapshot(spark.range(3), path)
    broken = spark.range(2).selectExpr("id / 0 as id") if spark.conf.get("spark.sql.ansi.enabled") == "true" else None
    for df in filter(None, [broken, spark.range(0)]):
        with pytest.raises(Exception):
            sinks.overwrite_snapshot(df, path)
    assert sinks.read_snapshot(spark, path).count() == 3
    doubled = sinks.read_snapshot(spark, path).unionAll(spark.range(3))           # reads the table that it replaces
    assert sinks.overwrite_snapshot(doubled, path).count() == sinks.read_snapshot(spark, path).count() == 6


def test_append_counts_rows(spark, tmp_path):
    path = str(tmp_path / "log")
    assert [sinks.append_rows(df, path) for df in (spark.range(5), spark.range(0))] == [5, 0]
    assert sinks.append_rows(spark.read.parquet(path), path) == 5 and spark.read.parquet(path).count() == 10
