"""Table sinks on Parquet: typed creation, idempotent append, replace by key, column
merges and whole snapshots.

Parquet has no MERGE or DELETE, so changes are computed as DataFrames and written as
a new version of a table; no stored file is ever changed or removed.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from omnibus.schemas import TABLES

log = logging.getLogger(__name__)


def create_tables(spark: SparkSession, root: str, model: str = "v1") -> dict[str, str]:
    """Create the empty typed tables of ``model`` under ``root``; existing ones are kept."""
    paths = {}
    for name, schema in TABLES[model].items():
        path = f"{root.rstrip('/')}/{name}"
        if not table_exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
        paths[name] = path
    return paths


def table_exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return False            # asked first, as Spark logs each failed read as an error
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The last committed version of a table kept by :func:`overwrite_snapshot`.

    Before the first one, plain files at ``path`` (an empty table made by
    :func:`create_tables`), else an empty table of ``schema``, else None.
    """
    path = path.rstrip("/")
    reader = spark.read if schema is None else spark.read.schema(schema)
    last = _last_commit(spark, path)
    if last:
        return reader.parquet(f"{path}/versions/{last.version}")
    if table_exists(spark, path):
        return reader.parquet(path)
    return None if schema is None else spark.createDataFrame([], schema)


def _last_commit(spark: SparkSession, path: str):
    commits = f"{path}/commits"
    if not table_exists(spark, commits):
        return None
    return spark.read.parquet(commits).agg(F.max(F.struct("n", "version")).alias("c")).select("c.*").first()


def overwrite_snapshot(df: DataFrame, path: str, allow_empty: bool = False) -> DataFrame:
    """Make ``df`` the whole content of the table at ``path`` and return the stored rows.

    Each call writes a new folder and then commits it with one small file, so a write that
    fails leaves the former version as it was, and ``df`` may read the table it replaces.
    An empty result is refused unless ``allow_empty``: a failed upstream step never blanks a
    serving table.  Former versions stay until a retention job outside this library drops them.
    """
    spark, path, version = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{path}/versions/{version}")
    stored = spark.read.parquet(f"{path}/versions/{version}")
    if not allow_empty and stored.isEmpty():
        raise ValueError(f"refusing to overwrite {path} with an empty result")
    last = _last_commit(spark, path)
    commit = spark.range(0, 1, 1, 1).select(F.lit(last.n + 1 if last else 1).cast("bigint").alias("n"),
                                            F.lit(version).alias("version"))
    commit.write.mode("append").parquet(f"{path}/commits")
    return stored


def append_new(batch: DataFrame, target: DataFrame, key: list[str] | str) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``target``, batch repeats removed.

    Running again after appending the result inserts nothing.
    """
    key = [key] if isinstance(key, str) else list(key)
    return batch.dropDuplicates(key).join(target.select(*key), key, "left_anti")


def append_first(batch: DataFrame, target: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Rows of ``batch`` (one per key) that ``target`` lacks, or holds only later ones of by ``order``.

    With these rows appended, the first row of each key is the same for any split into batches.
    """
    held = target.select(F.col(key).alias("_key"), F.struct(*order).alias("_order"))
    return batch.join(held, (batch[key] == held["_key"]) & (held["_order"] <= F.struct(*[batch[c] for c in order])), "left_anti")


def within(table: DataFrame, column: str, rows: DataFrame) -> DataFrame:
    """The part of a table whose partition ``column`` has a value that occurs in ``rows``.

    The values (dates of one batch) become constants, so other partitions are not even listed.
    """
    return table.filter(F.col(column).isin([r[0] for r in rows.select(column).distinct().collect()]))


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Append ``df`` to the Parquet table at ``path``; returns the number of rows written.

    ``df`` may read the table: its files are listed before the new ones appear.
    """
    written = Observation()
    w = df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    n = written.get.get("n", 0)
    log.info("appended %d rows to %s", n, path)
    return n


def replace_by_key(target: DataFrame, batch: DataFrame, key: list[str] | str) -> DataFrame:
    """Every batch row plus the target rows whose key the batch does not hold."""
    key = [key] if isinstance(key, str) else list(key)
    return batch.unionByName(target.join(batch.select(*key).distinct(), key, "left_anti"))


def merge_columns(target: DataFrame, updates: DataFrame, key: list[str], columns: list[str],
                  insert: bool = True, defaults: dict | None = None) -> DataFrame:
    """Upsert only ``columns`` of ``target`` from ``updates`` by ``key``.

    Matched keys take every listed column from the update, NULLs included.  With
    ``insert``, keys only in the update are added with ``defaults`` (else NULL) for the
    other columns; without it, unmatched target keys get ``defaults`` for the listed
    columns (an update that is absent means the default state).  Other columns are
    never touched.
    """
    defaults = defaults or {}
    others = [c for c in target.columns if c not in key and c not in columns]
    t = target.withColumn("_in_t", F.lit(True))
    u = updates.select(*key, *[F.col(c).alias("_u_" + c) for c in columns]).withColumn("_in_u", F.lit(True))
    how = "full_outer" if insert else "left"
    j = t.join(u, key, how)
    cols = []
    for c in target.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in columns:
            fallback = F.col(c) if insert else _default(c, defaults, target)
            cols.append(F.when(F.col("_in_u").isNotNull(), F.col("_u_" + c)).otherwise(fallback).alias(c))
        else:
            d = _default(c, defaults, target)
            cols.append(F.when(F.col("_in_t").isNotNull(), F.col(c)).otherwise(d).alias(c))
    assert set(others) <= set(target.columns)
    return j.select(*cols)


def _default(c: str, defaults: dict, target: DataFrame):
    dtype = target.schema[c].dataType
    return F.lit(defaults.get(c)).cast(dtype)


def write_text_lines(df: DataFrame, path: str) -> str:
    """Write a one-column DataFrame as text, one value per line, in one file."""
    df.coalesce(1).write.mode("errorifexists").text(path)
    return path
