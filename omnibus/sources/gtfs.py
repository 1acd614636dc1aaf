"""GTFS feeds as DataFrames of text columns, from a folder (nested folders allowed) or a zip.

Every column is read as text, as the catalogue operators expect; a UTF-8 byte-order mark
and doubled quotes inside quoted fields are accepted.  A feed without stops, routes,
trips or stop times is refused.  Optional columns that a feed lacks (a trip headsign,
a shape id) are present as NULL.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from omnibus.session import ship_package

# Columns read per GTFS file (the ones the catalogue and geometry jobs use, plus common extras).
GTFS_COLUMNS = {
    "stops": ["stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id", "location_type",
              "parent_station", "wheelchair_boarding"],
    "routes": ["route_id", "agency_id", "route_short_name", "route_long_name", "route_type", "route_color",
               "route_text_color", "route_url"],
    "trips": ["route_id", "service_id", "trip_id", "trip_headsign", "direction_id", "shape_id", "block_id",
              "wheelchair_accessible"],
    "stop_times": ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "pickup_type",
                   "drop_off_type", "shape_dist_traveled"],
    "shapes": ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"],
}
REQUIRED = ("stops", "routes", "trips", "stop_times")

_ROWS = T.StructType([T.StructField("header", T.ArrayType(T.StringType())),
                      T.StructField("values", T.ArrayType(T.StringType()))])


def _columns(df: DataFrame, name: str) -> DataFrame:
    have = set(df.columns)
    return df.select(*[F.col(c) if c in have else F.lit(None).cast("string").alias(c) for c in GTFS_COLUMNS[name]])


def _read_folder(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    try:
        df = (spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
              .option("recursiveFileLookup", True).option("pathGlobFilter", f"{name}.txt").csv(path))
    except Exception:
        return None
    if not df.columns:
        return None
    return df.toDF(*[c.lstrip("﻿").strip() for c in df.columns])


def _member_rows(name: str, chunk: int = 50_000):
    """Rows of member ``<name>.txt`` (at any depth) of each zip, read in chunks on executors."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    for member in z.namelist():
                        if member.rsplit("/", 1)[-1] != f"{name}.txt":
                            continue
                        with z.open(member) as raw:
                            reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline=""))
                            header = [h.strip() for h in next(reader, [])]
                            rows = []
                            for row in reader:
                                rows.append(row)
                                if len(rows) == chunk:
                                    yield pd.DataFrame({"header": [header] * len(rows), "values": rows})
                                    rows = []
                            if rows:
                                yield pd.DataFrame({"header": [header] * len(rows), "values": rows})
    return read


def _read_zip(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    ship_package(spark)
    blobs = spark.read.format("binaryFile").load(path).select("content")
    rows = blobs.mapInPandas(_member_rows(name), _ROWS)
    cells = F.map_from_arrays(F.col("header"), F.slice(F.col("values"), 1, F.size("header")))
    df = rows.select(cells.alias("m"))
    cols = [F.when(F.col("m")[c] != "", F.col("m")[c]).alias(c) for c in GTFS_COLUMNS[name]]
    return df.select(*cols)


def read_gtfs(spark: SparkSession, path: str, tables: tuple[str, ...] = tuple(GTFS_COLUMNS)) -> dict[str, DataFrame]:
    """The feed's files as text DataFrames keyed by name (``stops``, ``routes``, ...).

    ``path`` is a folder of ``.txt`` files or a ``.zip``; shapes are optional.
    """
    is_zip = path.lower().endswith(".zip")
    out, missing = {}, []
    for name in tables:
        df = _read_zip(spark, path, name) if is_zip else _read_folder(spark, path, name)
        if df is None or (is_zip and df.isEmpty()):
            if name in REQUIRED:
                missing.append(name)
            continue
        out[name] = _columns(df, name)
    if missing:
        raise FileNotFoundError(f"GTFS feed at {path} lacks {', '.join(sorted(missing))}")
    return out
