"""Ranked search against a direct computation."""

import math
import random
import re
from collections import Counter

import pytest

from omnibus.llm import ranking


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def direct(docs, items, top):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holding = Counter(t for _, b in bags for t in b)
    wanted, found = {}, []
    for item_id, text, *_ in items:
        wanted.setdefault(item_id, set()).update(terms(text))
    for item_id, own in wanted.items():
        scores = []
        for doc_id, bag in bags:
            long = 10 + 90 * bag.total() * n_docs // max(n_words, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * long))
                        for t in own if bag[t])
            if score:
                scores.append((-score, doc_id is None, doc_id or 0))
        found += [(item_id, rank, None if null else doc_id, -score) for rank, (score, null, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=repr)


def made_up():
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(3000)] + ["Ünder", "x_y", "A1-b2"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 60))), "x", 1) for i in range(300)]
    docs += [(1000 + i, docs[7][1], "x", 1) for i in range(30)] + [(5, docs[5][1], "x", 1), (None, docs[7][1], "x", 1), (None, None, "x", 1), (900, "", "x", 1),
                                                                   (901, " ".join(rng.choices(words, k=40_000)), "x", 1)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 25))), "x") for i in range(40)]
    items += [(50, docs[7][1], "x"), (51, None, "x"), (52, "...", "x"), (53, "absent", "x"), (None, "w1 w2", "x"), (3, "w9 ÜNDER", "x"), (54, "a1 B2 y", "x")]
    return docs, items


@pytest.mark.parametrize("block_terms", [60, 1 << 20])
def test_best_documents(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranking, "CELLS", 500)
    docs, items = made_up()
    found = ranking.best_documents(spark.createDataFrame(docs, "doc_id long, text string, score string, rank int").repartition(6),
                                   spark.createDataFrame(items, "item_id int, text string, score string"), block_terms=block_terms)
    assert found.schema["item_id"].dataType.simpleString() == "int"
    assert sorted(map(tuple, found.collect()), key=repr) == direct(docs, items, 10)


def test_nothing_to_rank(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [tuple(r)[:3] for r in ranking.best_documents(docs, items).collect()] == [("q", 1, 1)]
    assert ranking.best_documents(docs.limit(0), items).count() == 0
    assert ranking.best_documents(docs.where("doc_id = 2"), items).count() == 0
    assert ranking.best_documents(docs, items.limit(0)).count() == 0
