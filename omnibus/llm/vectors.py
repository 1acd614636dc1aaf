"""Near-duplicate embeddings: an exact metric range join over pivot cells.

Vectors of one label are split among the cells of their nearest pivots.  For unit vectors, a
cosine of at least ``c`` is a distance of at most ``r = sqrt(2 - 2c)``.  If a vector in another
cell lies within ``r`` of a member of this one, the triangle inequality puts it within ``r`` of
the plane between the two pivots; such vectors visit this cell too.  So every cell can be joined
alone and still sees all partners of its members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.links import block_pairs, components, merge_links
from omnibus.llm.text import map_arrow
from omnibus.session import stage


def unit_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, unit): vectors of length 1 as bytes, null where a vector can't be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for values in batch["embedding"]:
                vector = (np.array([]) if not values.is_valid or values.values.null_count
                          else values.values.to_numpy(zero_copy_only=False).astype(float))
                scale = np.abs(vector).max(initial=0)
                if scale > 0 and np.isfinite(scale):
                    vector = vector / scale
                    units.append((vector / np.sqrt(vector @ vector)).tobytes())
                else:
                    units.append(None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(units, pa.binary())],
                                             ["vec_id", "label", "unit"])
    return map_arrow(rows.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding"), run,
                     "vec_id long, label string, unit binary")


def _cells(classes: DataFrame, reach: float, cell_rows: int, max_pivots: int) -> DataFrame:
    """Each vector in its own cell (``home``) and in every cell that it may have partners in."""
    share = max(cell_rows, -(-classes.count() // max_pivots))
    pivots: dict = {}
    chosen = classes.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).orderBy("id").limit(2 * max_pivots)
    for row in chosen.select("label", "unit").collect():
        pivots.setdefault((row.label, len(row.unit)), []).append(np.frombuffer(row.unit))
    pivots = {key: np.array(found) for key, found in pivots.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, labels = batch["unit"].to_pylist(), batch["label"].to_pylist()
            groups: dict = {}
            for i, key in enumerate(zip(labels, map(len, units))):
                groups.setdefault(key, []).append(i)
            for (label, width), rows in groups.items():
                vectors = np.frombuffer(b"".join(units[i] for i in rows)).reshape(len(rows), -1)
                points = pivots.get((label, width), np.zeros((1, vectors.shape[1])))
                near = vectors @ points.T
                home = near.argmax(axis=1)
                # For unit pivots p and q, the distance from v to the plane between them is v(p - q) / |p - q|.
                apart = np.sqrt(np.maximum(2 - 2 * points @ points.T, 0))[home]
                visits = near.max(axis=1)[:, None] - near <= reach * apart + 1e-9
                visits[np.arange(len(rows)), home] = True
                at, cell = np.nonzero(visits)
                picked = batch.take(pa.array(np.array(rows)[at]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{label}/{width}/{c}" for c in cell.tolist()]), pa.array(home[at] == cell),
                     picked["id"], picked["copies"], picked["unit"]], ["cell", "home", "id", "copies", "unit"])
    return map_arrow(classes, run, "cell string, home boolean, id long, copies long, unit binary")


def near_duplicates(rows: DataFrame, cosine: float = 0.98, cell_rows: int = 2048, max_pivots: int = 4096) -> DataFrame:
    """Links between vectors of one label with at least this cosine, and the classes they form.

    ``rows`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.  One row
    per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable) and ``kept``.  Vectors without a label, null or zero vectors and
    those with null or non-finite components link with nothing; vectors of different lengths
    neither.  Equal vectors are compared once and counted as often as they occur.  At most about
    ``max_pivots`` pivots are taken; fuller cells are joined block by block.
    """
    vectors = stage(unit_vectors(rows), "vectors")
    usable = vectors.where("label is not null and unit is not null")
    classes = stage(usable.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
                    .where("id is not null"), "vector-classes")
    cells = stage(_cells(classes, float(np.sqrt(2 - 2 * cosine)), cell_rows, max_pivots), "vector-cells")

    def join(unit: pa.Table) -> pa.Table:
        vectors = np.frombuffer(b"".join(unit["unit"].to_pylist())).reshape(unit.num_rows, -1)
        ids, copies, home, block = (unit[c].to_numpy() for c in ("id", "copies", "home", "block"))
        across = unit["unit_a"][0] != unit["unit_b"][0]
        labels, links, own = np.arange(len(ids)), np.zeros(len(ids), np.int64), np.flatnonzero(home)
        step = max(1, (4 << 20) // len(ids))
        for at in range(0, len(own), step):
            some = own[at:at + step]
            close = vectors[some] @ vectors.T >= cosine
            if across:
                close &= block[some, None] != block[None, :]
            close[np.arange(len(some)), some] = False
            links[some] = close @ copies
            close[np.arange(len(some)), some] = True
            merge_links(labels, close)
        told = (links > 0) | (labels != np.arange(len(ids)))
        return pa.table({"a": ids[told], "b": ids[labels[told]], "links": links[told]})

    found = stage(block_pairs(cells, "cell", "id", 2 * cell_rows).groupBy("cell", "unit_a", "unit_b")
                  .applyInArrow(join, "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    reached = components(found.select("a", "b")).withColumnRenamed("node", "id")
    named = classes.join(counts, "id", "left").join(reached, "id", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    out = vectors.join(named, ["label", "unit"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
