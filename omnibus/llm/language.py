"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent runs of one to three characters of a language, most frequent
first.  A document is given the language whose profile is nearest by out-of-place distance: how
far each of the document's own most frequent runs lies from its place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.text import map_arrow, text_slices
from omnibus.session import stage

UNKNOWN = "und"
_BITS = np.uint64(21)           # a code point needs 21 bits, so three fit in one integer


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def ngrams(text: str) -> np.ndarray:
    """Codes of all runs of one to three characters; what isn't a letter counts as one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.uint64)
    before = np.concatenate([[True], letter[:-1]])
    points = np.concatenate([[32], np.where(letter, points, 32)[letter | before], [32]]).astype(np.uint64)
    two = (points[:-1] << _BITS) | points[1:]
    return np.concatenate([points[points != 32], two, (two[:-1] << _BITS) | points[2:]])


def _ranked(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent codes and their places; equally frequent ones share their mean place."""
    values, counts = np.unique(grams, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    values, counts = values[order], counts[order]
    new = np.flatnonzero(np.diff(counts, prepend=-1))
    ends = np.append(new[1:], len(counts))
    return values[:size], np.repeat((new + ends - 1) / 2, ends - new)[:size]


def learn_profiles(docs: DataFrame, size: int = 400) -> dict[str, np.ndarray]:
    """Profiles of all values of ``lang``, from every text that has one.

    Only ``size`` runs per language come to the driver, whatever the corpus size.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                by_lang: dict[str, list] = {}
                for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                    by_lang.setdefault(lang, []).append(text)
                for lang, texts in by_lang.items():
                    values, counts = np.unique(ngrams(" ".join(texts)), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(values), pa.string()), pa.array(values.view(np.int64)),
                                                      pa.array(counts)], ["lang", "gram", "n"])

    counts = map_arrow(docs.where("lang is not null and text is not null").select("lang", "text"), run,
                       "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    counts = stage(counts, "ngram-counts")
    profiles = {}
    for lang in sorted(r.lang for r in counts.select("lang").distinct().collect()):
        best = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(size).select("gram").collect()
        profiles[lang] = np.array([r.gram for r in best], np.int64).view(np.uint64)
    return profiles


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = 400) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The score is 1 when the
    document's runs lie just where the profile has them and 0 when the profile has none of them.
    A null text, or one without letters, is ``und`` with score 0, and so is every text when no
    profile was learnt.  Between equally near profiles the first language in order wins.
    """
    names = list(profiles)
    grams = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.uint64)]))
    places = np.full((len(names), len(grams) + 1), np.inf)
    for row, profile in enumerate(profiles.values()):
        places[row, np.searchsorted(grams, profile)] = np.arange(len(profile))

    def judge(text: str | None) -> tuple[str, float]:
        found = ngrams(text or "")
        if not len(found) or not names:
            return UNKNOWN, 0.0
        values, place = _ranked(found, size)
        at = np.searchsorted(grams, values)
        at[np.append(grams, 0)[at] != values] = len(grams)
        distance = np.minimum(np.abs(places[:, at] - place), size).mean(axis=1) / size
        best = int(distance.argmin())
        return names[best], float(1 - distance[best])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            judged = [judge(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([j[0] for j in judged], pa.string()),
                                              pa.array([j[1] for j in judged], pa.float64())], ["doc_id", "lang_pred", "score"])
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, lang_pred string, score double")
