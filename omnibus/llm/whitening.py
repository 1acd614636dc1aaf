"""Whitening of embeddings, fitted on distinct vectors.

Vectors are put on a grid of whole numbers, and identical ones are grouped.  Each group counts once
in the fit, or as often as it occurs.  Sums are exact, so vectors are centred without rounding before
they are multiplied, and each distinct vector is whitened once, however many rows hold it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.text import map_arrow
from omnibus.session import stage

STEPS, ORIGIN = 64, 1_000_000      # a component c becomes floor(STEPS * c) + ORIGIN
NOISE = 1e-12                      # components with less of the largest variance are taken as constant

_OUT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def grid_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, width, x): usable vectors as whole numbers in bytes; null ones and those with null or
    non-finite components are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for values in batch["embedding"]:
                vector = np.array([np.nan]) if not values.is_valid or values.values.null_count else values.values.to_numpy(zero_copy_only=False)
                vector = np.floor(vector.astype(float) * STEPS)
                found.append((vector.astype(np.int64) + ORIGIN).tobytes() if np.isfinite(vector).all() else None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([len(x) // 8 if x else None for x in found], pa.int32()),
                                              pa.array(found, pa.binary())], ["vec_id", "width", "x"])
    return map_arrow(rows.select(F.col("vec_id").cast("long"), "embedding"), run, "vec_id long, width int, x binary").where("width > 0")


def _matrix(batch: pa.RecordBatch, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(batch[column].to_pylist()), kind).reshape(batch.num_rows, -1)


def _summed(table: DataFrame, of: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """Sum of a small matrix over all batches: one per task, then added up by cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = of(batch) if total is None else total + of(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["i", "cells"])
    cells = (map_arrow(table, run, f"i int, cells array<{kind}>").select("i", F.posexplode("cells").alias("j", "v"))
             .groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow().sort_by([("i", "ascending"), ("j", "ascending")]))
    return cells["v"].to_numpy().reshape(int(cells["i"][-1].as_py()) + 1, -1)


def _whiten(vectors: DataFrame, components: int) -> tuple[DataFrame, int, np.ndarray, float]:
    """Fit on the distinct vectors of one length and whiten them: (table, n, shares of the variance, error)."""
    n = vectors.agg(F.sum("weight")).first()[0]
    total = _summed(vectors, lambda b: (b["weight"].to_numpy() @ _matrix(b, "x", np.int64))[None], "long")[0]

    def spread(centred: np.ndarray, weight: np.ndarray) -> np.ndarray:
        return (centred * weight[:, None]).T @ centred / n

    def apart(batch: pa.RecordBatch) -> np.ndarray:
        return _matrix(batch, "x", np.int64) * n - total           # n times the distance from the mean, exact

    variance = _summed(vectors, lambda b: spread(apart(b) / n, b["weight"].to_numpy()), "double")
    size, axes = np.linalg.eigh((variance + variance.T) / 2)
    chosen = np.argsort(-size, kind="stable")[:components]
    chosen = chosen[size[chosen] > NOISE * max(size.max(), 0)]
    scaled = axes[:, chosen] / np.sqrt(size[chosen])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            far = apart(batch)
            wide = int(np.abs(far).max()) ** 2 * far.shape[1] >= 2**63
            square = (far.astype(object) if wide else far) ** 2
            yield pa.RecordBatch.from_arrays(
                [batch["x"], batch["weight"], pa.array([str(s) for s in square.sum(axis=1).tolist()]),
                 pa.array([v.tobytes() for v in far / n @ scaled], pa.binary())], ["x", "weight", "deviation", "whitened"])

    white = stage(map_arrow(vectors.select("x", "weight"), run, "x binary, weight long, deviation string, whitened binary"), "whitened-vectors")
    if not len(chosen):
        return white, n, np.zeros(0), 0.0
    mean = _summed(white, lambda b: (b["weight"].to_numpy() @ _matrix(b, "whitened", float))[None], "double")[0] / n
    again = _summed(white, lambda b: spread(_matrix(b, "whitened", float) - mean, b["weight"].to_numpy()), "double")
    return white, n, size[chosen] / np.trace(variance), float(np.abs(again - np.eye(len(chosen))).max())


def whitened(rows: DataFrame, components: int = 16, counted: bool = False) -> DataFrame:
    """The leading principal components of every embedding, each scaled to variance 1.

    ``rows`` needs ``vec_id`` and ``embedding``; other columns are ignored.  One row per usable vector
    and component (numbered from 1 by falling variance): ``n`` (size of the fit), ``deviation`` (sum
    over dimensions of the squared distance from the mean, times n squared, exact), ``whitened``,
    ``explained`` (share of all variance) and ``identity_error`` (largest departure of the whitened
    vectors' covariance from the identity, measured on them).  The fit takes each distinct vector once,
    or with ``counted`` as often as it occurs.  Null vectors and those with null or non-finite entries
    give no rows; repeated rows and null ids are kept.  Directions without variance are left out, so a
    single distinct vector gives none.  Vectors of different lengths are whitened apart.
    """
    points = stage(grid_vectors(rows), "grid-vectors")
    weight = F.count(F.lit(1)) if counted else F.lit(1).cast("long")
    distinct = stage(points.groupBy("width", "x").agg(weight.alias("weight")), "distinct-vectors")
    found = []
    for row in distinct.select("width").distinct().collect():
        white, n, shares, error = _whiten(distinct.where(F.col("width") == row.width).drop("width"), components)

        def unpack(batches: Iterator[pa.RecordBatch], shares=shares, n=n, error=error) -> Iterator[pa.RecordBatch]:
            k = len(shares)
            for batch in batches:
                if k and batch.num_rows:
                    take = pa.array(np.repeat(np.arange(batch.num_rows), k))
                    yield pa.RecordBatch.from_arrays(
                        [batch["vec_id"].take(take), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), batch.num_rows)),
                         pa.array(np.full(len(take), n)), batch["deviation"].take(take).cast(pa.decimal128(38, 0)),
                         pa.array(_matrix(batch, "whitened", float).ravel()), pa.array(np.tile(shares, batch.num_rows)),
                         pa.array(np.full(len(take), error))], [c.split()[0] for c in _OUT.split(", ")])

        own = points.where(F.col("width") == row.width).join(white, "x").select("vec_id", "deviation", "whitened")
        found.append(map_arrow(own, unpack, _OUT))
    return reduce(DataFrame.union, found) if found else rows.sparkSession.createDataFrame([], _OUT)
