"""Benchmark decontamination by a positional inverted index of the training corpus.

The index is a table with one row per shard of documents: for every term the ascending
positions of its occurrences.  Because each document lies in one shard, phrases are found
shard by shard without moving postings.  A phrase starts from its rarest term in the shard;
the other terms' lists, shifted by their offset in the phrase, are intersected with it from
rare to common, so most phrases are settled after one or two short lists.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.text import SLICE_BYTES, byte_table, encoded, map_arrow, packed, text_slices, unpacked, word_codes
from omnibus.session import stage

# Words are runs of ASCII letters and digits and of any characters outside ASCII; A-Z count as a-z.
WORDS = byte_table(lambda b: b >= 128 or chr(b).isalnum(), lower=True)
BLOCK_WORDS = 1 << 17          # words of items that are searched at once

_INDEX = "shard long, n_docs long, doc_ids binary, known binary, first binary, n_terms long, terms binary, ends binary, positions binary"


def index_documents(docs: DataFrame) -> DataFrame:
    """Write the positional index of ``docs`` to the shared work folder and return it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                codes, first = word_codes(encoded(part["text"].to_pylist()), WORDS)
                positions = np.argsort(codes, kind="stable").astype(np.int32)
                terms, counts = np.unique(codes[positions], return_counts=True)
                ids = part["doc_id"]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
                    int.from_bytes(os.urandom(7)), part.num_rows, packed(ids.fill_null(0).to_numpy(zero_copy_only=False)),
                    packed(ids.is_valid().to_numpy(zero_copy_only=False)), packed(first[1:].astype(np.int64), True),
                    len(terms), packed(terms), packed(np.cumsum(counts).astype(np.int32), True), packed(positions))],
                    [c.split()[0] for c in _INDEX.split(", ")])
    return stage(map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, _INDEX), "phrase-index")


class _Shard:
    def __init__(self, row: dict):
        self.first = np.concatenate([[0], unpacked(row["first"], row["n_docs"], np.int64, True)])
        self.terms = unpacked(row["terms"], row["n_terms"], np.uint64)
        self.ends = np.concatenate([[0], unpacked(row["ends"], row["n_terms"], np.int32, True)])
        self.positions = unpacked(row["positions"], int(self.first[-1]), np.int32)

    def find(self, phrases: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the phrases (rows of term codes) that occur, and where they start.

        With ``slack`` the first word is at the start, and each other one in the same document
        and at most ``slack`` words from its place.
        """
        nothing = np.zeros(0, np.int64)
        if not len(self.terms) or not len(phrases):
            return nothing, nothing
        term = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        counts = np.where(self.terms[term] == phrases, self.ends[term + 1] - self.ends[term], 0)
        which, where = [nothing], [nothing]
        for number in np.flatnonzero(counts.min(axis=1) > 0).tolist():
            starts = None
            for offset in np.argsort(counts[number], kind="stable").tolist():
                t = term[number, offset]
                found = self.positions[self.ends[t]:self.ends[t + 1]]
                if starts is None:
                    reach = slack if offset else 0
                    starts = np.unique(found[:, None] - offset + np.arange(-reach, reach + 1)) if reach else found - offset
                    starts = starts[(starts >= 0) & (starts < self.first[-1])]
                    if not slack:
                        continue
                low = high = starts + offset
                if slack and offset:
                    doc = np.searchsorted(self.first, starts, "right") - 1
                    low, high = np.maximum(low - slack, self.first[doc]), np.minimum(high + slack, self.first[doc + 1] - 1)
                near = np.searchsorted(found, low)
                starts = starts[(near < len(found)) & (found[np.minimum(near, len(found) - 1)] <= high)]
                if not len(starts):
                    break
            which.append(np.full(len(starts), number))
            where.append(starts)
        which, where = np.concatenate(which), np.concatenate(where).astype(np.int64)
        if slack:
            return which, where
        doc = np.searchsorted(self.first, where, "right") - 1
        inside = (where >= 0) & (where + phrases.shape[1] <= self.first[np.minimum(doc + 1, len(self.first) - 1)])
        return which[inside], where[inside]


def phrase_blocks(items: DataFrame, window: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Word codes of the items in rows of about ``block_words`` words.

    A longer item is cut into pieces that overlap, so that each of its windows lies in one piece.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                codes, first = word_codes(encoded(part["text"].to_pylist()), WORDS)
                names, pieces, size = [], [], 0
                for name, a, b in zip(part["item_id"].to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                    for at in range(a, max(a, b - window) + 1 if b > a else a, block_words):
                        piece = codes[at:min(b, at + block_words + window - 1)]
                        if pieces and size + len(piece) > block_words:
                            yield block(names, pieces)
                            names, pieces, size = [], [], 0
                        names.append(name)
                        pieces.append(piece)
                        size += len(piece)
                if pieces:
                    yield block(names, pieces)

    def block(names: list, pieces: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(pieces)
        return pa.RecordBatch.from_arrays(
            [pa.array([len(words)]), pa.array([packed(words)]), pa.array([[len(p) for p in pieces]], pa.list_(pa.int64())),
             pa.array([names], pa.list_(pa.string()))], ["n_words", "words", "sizes", "names"])

    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return map_arrow(items.select(F.col("item_id").cast("string"), "text").coalesce(1 + size // SLICE_BYTES), run,
                     "n_words long, words binary, sizes array<long>, names array<string>")


def _phrases(codes: np.ndarray, sizes: list[int], window: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(phrases, item numbers) for each phrase length: all windows of every item."""
    by_length: dict[int, tuple[list, list]] = {}
    for number, (size, end) in enumerate(zip(sizes, np.cumsum(sizes).tolist())):
        length = min(window, size)
        rows = np.lib.stride_tricks.sliding_window_view(codes[end - size:end], length)
        found = by_length.setdefault(length, ([], []))
        found[0].append(rows)
        found[1].append(np.full(len(rows), number))
    return [(np.concatenate(rows), np.concatenate(numbers)) for rows, numbers in by_length.values()]


def find_phrases(index: DataFrame, items: DataFrame, window: int = 10, slack: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Occurrences of the items' windows: ``shard``, ``doc`` (its place there), ``item_id``, ``start``, ``end``.

    With ``slack`` 0 the words must follow each other exactly; else each after the first may lie up
    to ``slack`` words from its place in the same document (a proximity match).  The items are
    searched in blocks of about ``block_words`` words, each in the whole index; overlapping
    occurrences of one item in a block are joined.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = known = None
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != known:
                    shard, known = _Shard(row), row["shard"]
                names = row["names"]
                for rows, numbers in _phrases(unpacked(row["words"], row["n_words"], np.uint64), row["sizes"], window):
                    which, start = shard.find(rows, slack)
                    item, doc = numbers[which], np.searchsorted(shard.first, start, "right") - 1
                    order = np.lexsort((start, item, doc))
                    item, doc, start = item[order], doc[order], start[order]
                    end = np.minimum(start + rows.shape[1], shard.first[doc + 1])
                    new = np.ones(len(start), bool)
                    new[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (start[1:] > end[:-1])
                    last = np.roll(new, -1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(new.sum(), row["shard"])), pa.array(doc[new]),
                         pa.array([names[i] for i in item[new].tolist()], pa.string()),
                         pa.array(start[new]), pa.array(end[last])], ["shard", "doc", "item_id", "start", "end"])

    blocks = stage(phrase_blocks(items, window, block_words), "phrase-blocks")
    pairs = index.select("shard", "n_docs", "first", "n_terms", "terms", "ends", "positions").crossJoin(blocks)
    return map_arrow(pairs, run, "shard long, doc long, item_id string, start long, end long")


def _documents(index: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = row["n_docs"]
                ids, known = unpacked(row["doc_ids"], n, np.int64), unpacked(row["known"], n, np.bool_)
                words = np.diff(unpacked(row["first"], n, np.int64, True), prepend=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["shard"])), pa.array(np.arange(n)), pa.array(ids, mask=~known), pa.array(words)],
                    ["shard", "doc", "doc_id", "n_words"])
    return map_arrow(index.select("shard", "n_docs", "doc_ids", "known", "first"), run,
                     "shard long, doc long, doc_id long, n_words long")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slack: int = 0) -> DataFrame:
    """How far each document repeats benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other
    columns are ignored.  One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of a window of ``window`` item words), ``item_ids`` (sorted as strings) and
    ``contaminated``.  A shorter item is one window; null and empty texts have no words; an item
    without an id marks words but is not listed.
    """
    index = index_documents(docs)
    words = F.flatten(F.transform(F.collect_list(F.struct("start", "end")), lambda s: F.sequence(s["start"], s["end"] - 1)))
    hits = find_phrases(index, items, window, slack).groupBy("shard", "doc").agg(
        F.size(F.array_distinct(words)).cast("long").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    return _documents(index).join(hits, ["shard", "doc"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"))
