"""Ranked lexical search in reverse: the queries are indexed, and the documents stream past them.

An inverted index over the items' terms goes to every task.  Each document's term counts are looked
up there, which scores it for all items at once, and every task keeps only its best documents for
each item.  These short lists are merged in the end, so no list of matches is ever built.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from omnibus.llm.phrases import WORDS
from omnibus.llm.text import encoded, map_arrow, packed, text_slices, unpacked, word_codes
from omnibus.session import stage

BLOCK_TERMS = 1 << 20          # terms of items that are searched at once: about 20 MB in each task
CELLS = 1 << 21                # scores and matches that a task works on at once
NO_ID = 2**63 - 1              # stands for a null id, which sorts last

_COUNTS = ("n_docs long, ids binary, sizes binary, n_terms long, terms binary, holding binary, "
           "n_pairs long, docs binary, counts binary, with_terms long, words long")


def term_counts(docs: DataFrame) -> DataFrame:
    """Write how often each document has each of its terms, in slices of documents, and return it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                codes, first = word_codes(encoded(part["text"].to_pylist()), WORDS)
                sizes = np.diff(first)
                doc = np.repeat(np.arange(part.num_rows, dtype=np.int32), sizes)
                order = np.argsort(codes, kind="stable")
                codes, doc = codes[order], doc[order]
                new = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (doc[1:] != doc[:-1]))[:len(codes)])
                terms, holding = np.unique(codes[new], return_counts=True)
                ids = part["doc_id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (
                    len(ids), packed(ids), packed(sizes.astype(np.int64)), len(terms), packed(terms), packed(holding.astype(np.int32)),
                    len(new), packed(doc[new]), packed(np.diff(np.append(new, len(codes))).astype(np.int32)),
                    int((sizes > 0).sum()), len(codes))], [c.split()[0] for c in _COUNTS.split(", ")])
    return stage(map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, _COUNTS), "term-counts")


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term): the distinct terms of every item; rows that share an id are one item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                codes, first = word_codes(encoded(part["text"].to_pylist()), WORDS)
                row = np.repeat(np.arange(part.num_rows), np.diff(first))
                yield pa.RecordBatch.from_arrays([part["item_id"].take(pa.array(row)), pa.array(codes.view(np.int64))], ["item_id", "term"])
    kind = items.schema["item_id"].dataType.simpleString()
    return map_arrow(items.select("item_id", "text"), run, f"item_id {kind}, term long").distinct()


class _Best:
    """The best documents of each item so far, from best to worst; a score of 0 is a free place."""

    def __init__(self, items: int, top: int):
        self.scores = np.zeros((items, top), np.int64)
        self.ids = np.full((items, top), NO_ID)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in the scores of more documents (rows) for all items (columns)."""
        top = self.scores.shape[1]
        doc, item = np.nonzero((scores > 0) & (scores >= self.scores[:, -1]))
        held = np.unique(item)
        score = np.concatenate([scores[doc, item], self.scores[held].ravel()])
        found, item = np.concatenate([ids[doc], self.ids[held].ravel()]), np.concatenate([item, np.repeat(held, top)])
        order = np.lexsort((found, -score, item))
        item = item[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        order, item, place = order[place < top], item[place < top], place[place < top]
        self.scores[item, place], self.ids[item, place] = score[order], found[order]


def _matches(terms: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``terms`` are in the sorted vocabulary, and their places there."""
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    return vocabulary[at] == terms, at


def _search(counts: DataFrame, wanted: pa.Table, n_docs: int, n_words: int, top: int, kind: str) -> DataFrame:
    """Every task's best documents for the items of one block."""
    names = wanted["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    codes, item = wanted["term"].to_numpy().view(np.uint64), names.indices.to_numpy()
    order = np.argsort(codes, kind="stable")
    vocabulary, first = np.unique(codes[order], return_index=True)
    item, first, names = item[order], np.append(first, len(order)), names.dictionary

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                known, at = _matches(unpacked(row["terms"], row["n_terms"], np.uint64), vocabulary)
                held[at[known]] += unpacked(row["holding"], row["n_terms"], np.int32)[known]
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "n"])

    held = map_arrow(counts.select("n_terms", "terms", "holding"), spread, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(len(vocabulary), np.int64)
    holding[held["term"].to_numpy()] = held["n"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(names), top)
        for batch in batches:
            for row in batch.to_pylist():
                known, at = _matches(unpacked(row["terms"], row["n_terms"], np.uint64), vocabulary)
                holding = unpacked(row["holding"], row["n_terms"], np.int32)
                pairs = np.repeat(known, holding)
                term = np.repeat(at[known], holding[known])
                doc, n = (unpacked(row[c], row["n_pairs"], np.int32)[pairs].astype(np.int64) for c in ("docs", "counts"))
                ids, sizes = (unpacked(row[c], row["n_docs"], np.int64) for c in ("ids", "sizes"))
                length = np.array([10 + 90 * size * n_docs // n_words for size in sizes.tolist()])
                worth = weights[term] * (1_000_000_000 * n // (1000 * n + 8 * length[doc]))
                order = np.argsort(doc, kind="stable")
                doc, term, worth = doc[order], term[order], worth[order]
                # Cut between documents, so that scores and matches of a step fit in memory.
                width = first[term + 1] - first[term]
                step = np.cumsum(len(names) + np.bincount(doc, width, len(ids))) // CELLS
                edges = np.append(np.flatnonzero(np.diff(step, prepend=-1)), len(ids))
                for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    a, b = np.searchsorted(doc, (low, high))
                    wide, start = width[a:b], first[term[a:b]]
                    place = np.arange(wide.sum()) + np.repeat(start - np.cumsum(wide) + wide, wide)
                    scores = np.zeros((high - low) * len(names), np.int64)
                    np.add.at(scores, np.repeat(doc[a:b] - low, wide) * len(names) + item[place], np.repeat(worth[a:b], wide))
                    best.add(scores.reshape(high - low, -1), ids[low:high])
        at, place = np.nonzero(best.scores)
        yield pa.RecordBatch.from_arrays([names.take(pa.array(at)), pa.array(best.ids[at, place]), pa.array(best.scores[at, place])],
                                         ["item_id", "doc_id", "score"])

    return map_arrow(counts.drop("with_terms", "words"), run, f"item_id {kind}, doc_id long, score long")


def _first(rows: DataFrame, top: int, *by) -> DataFrame:
    order = Window.partitionBy("item_id", *by).orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def best_documents(docs: DataFrame, items: DataFrame, top: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents of each item by the terms that they share: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    ignored.  Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z.
    Rare terms and short documents count for more; every score is a whole number, so ties are real,
    and the smaller ``doc_id`` comes first.  Only documents that score above 0 are listed.  Null and
    empty texts have no terms; repeated documents are listed each; rows of items that share an id
    (null included) are one item.  Items are searched in blocks of about ``block_terms`` terms.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    wanted = stage(item_terms(items), "item-terms")
    counts = term_counts(docs)
    corpus = counts.agg(F.sum("with_terms").alias("docs"), F.sum("words").alias("words")).first()
    blocks = -(-wanted.count() // block_terms) if corpus.words else 0
    found = [_search(counts, wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow(), corpus.docs, corpus.words, top, kind)
             for block in range(blocks)]
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    # In two steps, as an item has a list from every task.
    some = _first(reduce(DataFrame.union, found), top, F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    return _first(some, top).select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
