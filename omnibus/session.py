"""Session settings and shared storage for jobs that write tables."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Stored times are UTC instants; formatting and date extraction follow the session zone.
UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so that dates and formatted times are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")      # JSON with repeated keys is valid


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables written by jobs: the cluster's ``spark.checkpoint.dir``.

    When the session names none (a local run), a fresh folder is made and set as the
    checkpoint directory, so that ``DataFrame.checkpoint`` and written tables share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="omnibus-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this run, under the shared work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back, cutting the lineage."""
    df.write.mode("errorifexists").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.parquet(path)


def stage(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """Write an intermediate that several later steps read into this run's folder under the
    shared work root, so its plan runs once and a lost executor never replays it."""
    return materialize(df, new_run_dir(df.sparkSession, name), rows_per_file)


class Workspace:
    """A folder of its own under the shared work root for one step's intermediates, removed at the end of the ``with`` block."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root = spark, new_run_dir(spark, name)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        return materialize(df, f"{self.root}/{name}")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *failure) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for the few Arrow UDFs).

    A cluster normally installs the package on every executor; this also covers a
    session whose workers do not share the driver's import path, by adding a zip of the
    package once per application.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    here = os.path.dirname(os.path.abspath(__file__))
    root = work_root(spark)
    if "://" in root and not root.startswith("file://"):
        folder = tempfile.mkdtemp(prefix="omnibus-pkg-")       # the archive is only read by the driver
    else:
        folder = os.path.join(root.replace("file://", ""), f"omnibus-pkg-{uuid.uuid4().hex[:12]}")
        os.makedirs(folder)
    archive = shutil.make_archive(os.path.join(folder, "omnibus"), "zip", os.path.dirname(here), "omnibus")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
