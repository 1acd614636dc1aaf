"""Near-duplicate documents by SimHash fingerprints and an index over their byte positions.

Fingerprints with at most ``distance`` differing bits differ in at most ``distance`` of their
eight bytes, so such a pair shares at least ``8 - distance`` (position, byte) entries.  The
inverted index is keyed by a run of positional bytes that every such pair must have in common;
for each pair that meets under a key the shared positional bytes are counted, pairs below the
guaranteed minimum are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.links import block_pairs, components, merge_links
from omnibus.llm.text import encoded, map_arrow, text_slices
from omnibus.session import stage

_LOW_BITS = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes, shingle: int, seed: int) -> list[int]:
    words = text.lower().split()          # on bytes both touch ASCII only
    if not words:
        return []
    joined, code = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return [code(joined, seed)]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    last = shingle - 1
    return [code(joined[a:b], seed) for a, b in zip(starts[:len(words) - last].tolist(), ends[last:].tolist())]


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per group of hashes (``first`` marks the groups' begins, and the end): the bits set in over half."""
    out = np.zeros(len(first) - 1, np.uint64)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return out
    # Eight bits at a time are counted side by side in the bytes of one integer, 255 hashes at most.
    blocks = [np.arange(first[i], first[i + 1], 255) for i in full.tolist()]
    at = np.concatenate(blocks)
    of_group = np.cumsum([0, *map(len, blocks[:-1])])
    counts = np.empty((len(full), 8, 8), np.int64)
    for bit in range(8):
        tally = np.add.reduceat((hashes >> np.uint64(bit)) & _LOW_BITS, at)
        counts[:, :, bit] = np.add.reduceat(tally.view(np.uint8).reshape(-1, 8).astype(np.int64), of_group, axis=0)
    over = 2 * counts.reshape(len(full), 64) > np.diff(first)[full][:, None]
    out[full] = np.packbits(over, axis=1, bitorder="little").view(np.uint64)[:, 0]
    return out


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint) of every whole text; a text without words has fingerprint 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                each = [_shingle_hashes(t, shingle, seed) for t in encoded(part["text"].to_pylist())]
                first = np.cumsum([0, *map(len, each)])
                hashes = np.fromiter((h for hs in each for h in hs), np.uint64, int(first[-1]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(majority_bits(hashes, first).view(np.int64))], ["doc_id", "fingerprint"])
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fingerprint long")


def index_keys(distance: int) -> list[tuple[int, ...]]:
    """Byte positions whose bytes make one index key each.

    At most ``distance`` bytes of a pair differ, so one half of the positions has at most half
    as many differing bytes; the keys are all ways to leave that many out of either half.
    """
    if distance >= 8:
        raise ValueError("the index needs at least one byte in common")
    halves, spare = (range(4), range(4, 8)), distance // 2
    return [keep for half in halves for keep in combinations(half, 4 - spare)]


def linked_fingerprints(found: DataFrame, distance: int = 3, block: int = 8192) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within ``distance`` bits."""
    keys = []
    for slot, keep in enumerate(index_keys(distance)):
        mask = sum(0xFF << (8 * p) for p in keep)
        mask -= (mask >> 63) << 64
        keys.append(F.struct(F.lit(slot).alias("slot"), F.col("fingerprint").bitwiseAND(F.lit(mask)).alias("bytes")))
    postings = found.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    units = block_pairs(postings, "key", "fingerprint", block)

    def join(unit: pa.Table) -> pa.Table:
        prints = unit["fingerprint"].to_numpy()
        labels = np.arange(len(prints))
        step = max(1, (8 << 20) // max(1, len(prints)))
        for at in range(0, len(prints) if len(prints) > 1 else 0, step):
            differ = prints[at:at + step, None] ^ prints[None, :]
            shared = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(axis=2, dtype=np.uint8)
            rows, cols = np.nonzero(shared >= 8 - distance)
            close = np.zeros(differ.shape, bool)
            close[rows, cols] = np.bitwise_count(differ[rows, cols].view(np.uint64)) <= distance
            merge_links(labels, close)
        moved = labels != np.arange(len(prints))
        return pa.table({"a": prints[moved], "b": prints[labels[moved]]})

    met = units.groupBy("key", "unit_a", "unit_b").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return (units.join(met, ["key", "unit_a", "unit_b"]).groupBy("key", "unit_a", "unit_b")
            .applyInArrow(join, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Fingerprint and near-duplicate class of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The result has one row
    per input row: ``doc_id``, ``fingerprint`` (64 bits as a long) and ``component_id``, the
    smallest doc_id reachable over links of at most ``distance`` differing bits.  Null and empty
    texts have fingerprint 0 and link like any other; copies share a fingerprint and are compared
    once; a null doc_id is never the smallest, and alone in its class it has a null class.
    """
    prints = stage(fingerprints(docs, shingle), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reached = components(linked_fingerprints(classes.select("fingerprint"), distance))
    named = classes.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
