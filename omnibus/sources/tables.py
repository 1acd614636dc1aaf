"""Input tables stored as Parquet, one file or folder per table in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from omnibus.session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).api_responses``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._memo: dict = {}
        use_utc(spark)

    def memo(self, name: str, build):
        """The value ``build()`` made once per ``Tables`` (one job): intermediates that
        several steps of a job read are built, and written, only once."""
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.folder, name)
        setattr(self, name, df)
        return df
