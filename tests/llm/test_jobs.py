"""Corpus jobs over a folder of small made-up tables: folds, digests and checksums against direct computations."""

import hashlib
import random
import re
import zlib

import pytest

from omnibus.llm import jobs


def fold(doc_id, parts):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % parts


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(150)] + ["Él", "x-y"]
    passage = rng.choices(words, k=40)
    texts = [" ".join([*rng.choices(words, k=rng.randrange(1, 60)), *(passage if i % 8 == 0 else [])]) for i in range(90)]
    docs = list(enumerate([*texts, None, "", texts[3], "é" * 50]))
    items = [(i, " ".join(passage[i:i + 12])) for i in (0, 2, 10)] + [(11, "nowhere to be found"), (12, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


def test_benchmark_digests(spark, tables):
    folder, docs, items = tables
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    expected = {}
    for doc_id, text in docs:
        own, hit, names = split(text), set(), set()
        for item_id, phrase in items:
            phrase = split(phrase)
            size = min(10, len(phrase))
            windows = {tuple(phrase[a:a + size]) for a in range(len(phrase) - size + 1)} if size else set()
            for start in range(len(own) - size + 1):
                if tuple(own[start:start + size]) in windows:
                    hit.update(range(start, start + size))
                    names.add(str(item_id))
        expected[doc_id] = (len(own), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit))
    found = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_contamination(spark, folder).collect()}
    assert found == expected and any(e[2] > 1 for e in expected.values())


def test_kept_text_digests(spark, tables):
    folder, docs, _ = tables
    seen, expected = set(), {}
    for doc_id, text in docs:
        words, cut = (text or "").split(), set()
        for at in range(len(words) - 19):
            cut.update(range(at, at + 20) if tuple(words[at:at + 20]) in seen else ())
            seen.add(tuple(words[at:at + 20]))
        kept = " ".join(w for i, w in enumerate(words) if i not in cut)
        expected[doc_id] = (len(words), len(cut), hashlib.sha256(kept.encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeated_passages(spark, folder).collect()} == expected


def test_shard_columns(spark, tables):
    folder, docs, _ = tables
    found = {r.doc_id: r for r in jobs.document_shards(spark, folder).collect()}
    assert {i: (r.size, r.text_crc32) for i, r in found.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in docs}
    counts = [sum(r.shard == s for r in found.values()) for s in range(8)]
    assert max(counts) - min(counts) <= 1 and {r.law for r in found.values()} == {"rows"}


def test_likelihood_folds(spark, tables):
    folder, docs, _ = tables
    found = {r.doc_id: r for r in jobs.text_likelihoods(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: fold(i, 7) == 2 for i, _ in docs}
    assert {r.train_tokens for r in found.values()} == {sum(len((t or "").split()) + 1 for i, t in docs if fold(i, 7) != 2)}


def test_matches_of_benchmark_items(spark, tables):
    folder, docs, items = tables
    found = jobs.benchmark_matches(spark, folder).collect()
    holding = {i for i, _ in docs if i % 8 == 0 and i < 90}
    assert {r.doc_id for r in found if r.item_id == 0} <= holding and sorted(r.rank for r in found if r.item_id == 0) == list(range(1, 11))
    assert not [r for r in found if r.item_id in (11, 12)]
