"""Substring deduplication by hashed windows of words, dealt to groups by prefix.

Every run of ``window`` consecutive words is a passage, and two equal ones are a repeat.  Passages
are dealt to groups by their first word, and where one word begins too many, by their first two,
four and so on, so that each group fits in memory.  There the earliest of equal passages stays and
the words of the others are marked; each document then gets its marks back and drops those words.
This removes the words that a suffix tree's nodes at that depth would, without building the tree:
suffixes are not put in word order, and longer repeats are found as overlapping windows.

Passages are compared by 64-bit codes of their words within a prefix group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.llm.text import (
    WHITE_SPACE, byte_table, encoded, map_arrow, packed, ready_workers, span_codes, text_slices, unpacked, word_codes)

WORDS = byte_table(lambda b: b not in WHITE_SPACE, lower=False)
GROUP_BYTES = 8 << 20          # text whose suffixes one group holds, on average
BUCKET_BYTES = 8 << 20         # text of the documents that get their marks back together


# Ids are spread over buckets by (a * id + b) mod p, so that ids in regular steps fill all of them alike.
SPREAD_A, SPREAD_B, SPREAD_P = 1_103_515_245, 12_345, 2**31 - 1


def _bucket(ids, buckets: int):
    """The bucket of each id, alike for numpy arrays and Spark columns (no step exceeds 64 bits)."""
    if isinstance(ids, Column):
        return F.pmod(F.pmod(F.pmod(ids, F.lit(SPREAD_P)) * SPREAD_A + SPREAD_B, F.lit(SPREAD_P)), F.lit(buckets))
    return (ids % SPREAD_P * SPREAD_A + SPREAD_B) % SPREAD_P % buckets


def _depths(window: int) -> list[int]:
    return [d for d in (1, 2, 4, 8, 16) if d < window]


def _prefix_codes(codes: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    return span_codes(codes, at, np.minimum(at + depth, len(codes)))


def heavy_prefixes(docs: DataFrame, window: int, groups: int, n_docs: int, sample_docs: int = 20_000) -> dict[int, np.ndarray]:
    """Prefixes too common for one group, by their length in words.

    They only balance the groups and never change a result, so they are taken from about
    ``sample_docs`` documents.  A prefix is heavy when it begins over 1 in 4 * ``groups``
    suffixes of the sample, so no length has more than 4 * ``groups`` of them.
    """
    depths, least = _depths(window), 1 / (4 * groups)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                codes, _ = word_codes(encoded(part["text"].to_pylist()), WORDS)
                at = np.arange(len(codes))
                for depth in depths:
                    values, counts = np.unique(_prefix_codes(codes, at, depth), return_counts=True)
                    often = counts >= len(codes) * least / 4
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(often.sum(), depth)), pa.array(values[often].view(np.int64)),
                         pa.array(counts[often])], ["depth", "prefix", "n"])
                yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([0]), pa.array([len(codes)])], ["depth", "prefix", "n"])

    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(-(-n_docs // sample_docs))) == 0) if n_docs else docs
    sums = map_arrow(some.select("text"), run, "depth long, prefix long, n long").groupBy("depth", "prefix").agg(F.sum("n").alias("n"))
    total = F.max(F.when(F.col("depth") == 0, F.col("n")))
    words = sums.agg(total).first()[0] or 0
    rows = sums.where((F.col("depth") > 0) & (F.col("n") > words * least)).collect()
    return {d: np.sort(np.array([r.prefix for r in rows if r.depth == d], np.int64).view(np.uint64)) for d in depths}


def _suffixes(window: int, groups: int, heavy: dict[int, np.ndarray]):
    """Deal the suffixes of a batch to groups, one packed row for each group.

    Within the batch a passage is sent once, at its earliest place; later places are already
    known to repeat it and travel as ``again``.  So a passage that very many documents share
    reaches its group once per batch, not once per document.  Rows that share an id hold the
    same places, so a copy of the earliest place is no repeat of it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["doc_id"].is_valid()).sort_by("doc_id")
            for part in text_slices(batch):
                codes, first = word_codes(encoded(part["text"].to_pylist()), WORDS)
                doc = np.repeat(np.arange(part.num_rows), np.diff(first))
                at = np.flatnonzero(np.arange(len(codes)) + window <= first[doc + 1]) if len(codes) else np.zeros(0, int)
                if not len(at):
                    continue
                ids = part["doc_id"].to_numpy(zero_copy_only=False)
                shared = (ids[1:] == ids[:-1]).any()
                ids, starts = ids[doc[at]], (at - first[doc[at]]).astype(np.int32)
                if shared:
                    place = np.lexsort((starts, ids))
                    at, ids, starts = at[place], ids[place], starts[place]
                whole = span_codes(codes, at, at + window)
                order = np.argsort(whole, kind="stable")
                new = np.concatenate([[True], whole[order[1:]] != whole[order[:-1]]])
                head = order[new][np.cumsum(new) - 1]
                earliest, repeated = np.zeros(len(at), bool), np.zeros(len(at), bool)
                earliest[order[new]] = True
                repeated[order] = (ids[order] != ids[head]) | (starts[order] != starts[head])
                prefix, left = whole.copy(), np.arange(len(at))
                for depth in _depths(window):
                    short = _prefix_codes(codes, at[left], depth)
                    light = ~np.isin(short, heavy[depth]) if len(heavy[depth]) else np.ones(len(short), bool)
                    prefix[left[light]] = short[light]
                    left = left[~light]
                group = (prefix % np.uint64(groups)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                edges = np.searchsorted(group[order], np.arange(groups + 1))
                rows = []
                for g in np.flatnonzero(np.diff(edges)).tolist():
                    mine = order[edges[g]:edges[g + 1]]
                    sent, again = mine[earliest[mine]], mine[repeated[mine]]
                    rows.append((g, len(sent), packed(whole[sent]), packed(ids[sent], True), packed(starts[sent], True),
                                 len(again), packed(ids[again], True), packed(starts[again], True)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], _SUFFIX_COLUMNS)
    return run


_SUFFIX_COLUMNS = ["group", "n", "codes", "ids", "starts", "n_again", "again_ids", "again_starts"]
_SUFFIX_SCHEMA = ("group long, n long, codes binary, ids binary, starts binary, "
                  "n_again long, again_ids binary, again_starts binary")


def _joined(table: pa.Table, n: str, column: str, kind: type, step: bool = True) -> np.ndarray:
    parts = [unpacked(b, k, kind, step) for b, k in zip(table[column].to_pylist(), table[n].to_pylist())]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _subtree(buckets: int):
    """Starts of the passages of one group that also start earlier, by bucket of their document."""
    def run(table: pa.Table) -> pa.Table:
        codes = _joined(table, "n", "codes", np.uint64, False)
        ids, starts = _joined(table, "n", "ids", np.int64), _joined(table, "n", "starts", np.int32)
        order = np.argsort(codes)
        same = codes[order[1:]] == codes[order[:-1]]
        under = np.zeros(len(codes), bool)              # leaves below a deep node
        under[order[1:][same]] = under[order[:-1][same]] = True
        leaves = np.flatnonzero(under)
        leaves = leaves[np.lexsort((starts[leaves], ids[leaves], codes[leaves]))]
        node = np.cumsum(np.concatenate([[True], codes[leaves[1:]] != codes[leaves[:-1]]])[:len(leaves)]) - 1
        head = leaves[np.searchsorted(node, np.arange(node[-1] + 1 if len(node) else 0))][node]
        later = leaves[(ids[leaves] != ids[head]) | (starts[leaves] != starts[head])]
        ids = np.concatenate([ids[later], _joined(table, "n_again", "again_ids", np.int64)])
        starts = np.concatenate([starts[later], _joined(table, "n_again", "again_starts", np.int32)])
        bucket = _bucket(ids, buckets)
        order = np.lexsort((starts, ids, bucket))
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(b, len(m), packed(ids[m], True), packed(starts[m], True))
                for b in np.flatnonzero(np.diff(edges)).tolist() for m in [order[edges[b]:edges[b + 1]]]]
        return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                        ["bucket", "n", "ids", "starts"])
    return run


def _cut(window: int, one_space: bool):
    """Drop the marked words of a bucket's documents."""
    def run(docs: pa.Table, marks: pa.Table) -> pa.Table:
        ids, starts = _joined(marks, "n", "ids", np.int64), _joined(marks, "n", "starts", np.int32)
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        own = docs["doc_id"].to_pylist()
        known = np.array([0 if i is None else i for i in own], np.int64)
        lows, highs = np.searchsorted(ids, known), np.searchsorted(ids, known, "right")
        texts, words_of, removed_of = [], [], []
        for row, (doc_id, text) in enumerate(zip(own, docs["text"].to_pylist())):
            words = (text or "").encode().split()
            low, high = (lows[row], highs[row]) if doc_id is not None else (0, 0)
            removed = 0
            if high > low:
                begins = np.minimum(starts[low:high], len(words))
                ends = np.minimum(begins + window, len(words))
                change = np.bincount(begins, minlength=len(words) + 1) - np.bincount(ends, minlength=len(words) + 1)
                keep = np.cumsum(change)[:len(words)] == 0
                removed = len(words) - int(keep.sum())
                kept = [w for w, k in zip(words, keep.tolist()) if k]
            texts.append(b" ".join(kept if removed else words).decode() if removed or one_space else text)
            words_of.append(len(words))
            removed_of.append(removed)
        return pa.table([docs["doc_id"], pa.array(texts, pa.string()), docs["more"], pa.array(words_of, pa.int64()),
                         pa.array(removed_of, pa.int64())], ["doc_id", "text", "more", "n_words", "n_removed"])
    return run


def without_repeats(docs: DataFrame, window: int = 20, one_space: bool = False) -> DataFrame:
    """Remove every word inside a passage of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document of smaller ``doc_id``, or before it in the same document.  One
    row per input row: ``doc_id``, ``text`` (the kept words joined by one space where some were
    removed, else the text as it was; with ``one_space`` always joined), ``more`` (a struct of
    all other columns), ``n_words`` and ``n_removed``.  Words are separated by ASCII white
    space.  Null texts have no words; rows with a null id neither lose words nor make others
    lose them; rows that share an id count as one document, whose copies all stay.
    """
    ready_workers(docs.sparkSession)
    size = docs.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    groups, buckets = (int(size.bytes // b) + 1 | 1 for b in (GROUP_BYTES, BUCKET_BYTES))
    heavy = heavy_prefixes(docs, window, groups, size.docs)
    suffixes = map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), _suffixes(window, groups, heavy), _SUFFIX_SCHEMA)
    marks = suffixes.groupBy("group").applyInArrow(_subtree(buckets), "bucket long, n long, ids binary, starts binary")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.struct(*others or [F.lit(None).cast("int").alias("none")]).alias("more"),
                       F.coalesce(_bucket(F.col("doc_id").cast("long"), buckets), F.pmod(F.xxhash64("text"), F.lit(buckets))).alias("bucket"))
    more = rows.schema["more"].dataType.simpleString()
    return rows.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInArrow(
        _cut(window, one_space), f"doc_id long, text string, more {more}, n_words long, n_removed long")
