"""Operators on texts against brute-force versions, with odd rows in every table."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from omnibus.llm import language, packing, phrases, quality, repeats, simhash

SCHEMA = "doc_id long, text string, n_words string, label string"     # two names that operators use themselves


def documents(n=120, seed=3):
    """Made-up texts that share passages, with null, empty, blank, one-word and very long ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Über", "ñandú", "A1", "x-y", "end."]
    passage = " ".join(rng.choices(words, k=60))
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 90))) for _ in range(n)]
    texts = [f"{t}\n{passage}  {t}" if i % 9 == 0 else t for i, t in enumerate(texts)]
    texts += [None, "", " \t\n", "one", "one", texts[0], texts[0], texts[5] + " more", "same " * 400, " ".join(rng.choices(words, k=30_000))]
    return [(i, t, "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_repeated_passages(docs, rows):
    for window in (3, 20):
        seen, expected = set(), {}
        for doc_id, text, *_ in rows:
            words, cut = (text or "").encode().split(), set()
            for at in range(len(words) - window + 1):
                passage = tuple(words[at:at + window])
                cut.update(range(at, at + window) if passage in seen else ())
                seen.add(passage)
            expected[doc_id] = (len(words), len(cut), b" ".join(w for i, w in enumerate(words) if i not in cut).decode())
        found = repeats.without_repeats(docs, window, one_space=True).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == expected
        assert len(found) == len(rows) and found[0].more.n_words == "x"


def test_untouched_texts_keep_their_layout(spark):
    df = spark.createDataFrame([(1, "a  b\nc"), (None, "a  b\nc"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in repeats.without_repeats(df, 2).collect()} == {(1, "a  b\nc"), (None, "a  b\nc"), (2, None)}


@pytest.mark.parametrize("partitions", [1, 3])
def test_copies_of_a_row_stay(spark, partitions):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(7, text), (7, text), (7, f"{text} {text}"), (9, f"new {text}")]
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(7, text), (7, text), (7, text), (9, "new")]


def test_benchmark_passages(spark, docs, rows):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(1, rows[0][1]), (2, "ÜBER"), (10, None), (11, "..."), (12, "absent words only"), (13, "one"), (None, "same same")]
    expected = {}
    for doc_id, text, *_ in rows:
        own, hit, names = words(text), set(), set()
        for item, phrase in items:
            phrase = words(phrase)
            size = min(10, len(phrase))
            for at in range(len(phrase) - size + 1 if size else 0):
                for start in range(len(own) - size + 1):
                    if own[start:start + size] == phrase[at:at + size]:
                        hit.update(range(start, start + size))
                        names |= {str(item)} if item is not None else set()
        expected[doc_id] = (len(own), len(hit), sorted(names), bool(hit))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = phrases.contamination(docs.where("doc_id < 40 or doc_id > 118"), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found} == {
        k: v for k, v in expected.items() if k < 40 or k > 118}


def test_proximity_and_blocks_of_items(spark):
    df = spark.createDataFrame([(1, "red green big blue"), (2, "red blue green"), (3, "red x y z green blue")], "doc_id long, text string")
    items = spark.createDataFrame([(i, "red green blue") for i in range(5)], "item_id long, text string")
    index = phrases.index_documents(df)
    assert phrases.find_phrases(index, items, slack=0).count() == 0
    near = phrases.find_phrases(index, items, slack=1, block_words=6)
    assert near.select("item_id").distinct().count() == 5


def test_long_items_are_searched_in_pieces(spark):
    words = [f"w{i}" for i in range(1000)]
    items = spark.createDataFrame([(1, " ".join(words)), (2, "w5 w6"), (3, None)], "item_id long, text string")
    assert max(r.n_words for r in phrases.phrase_blocks(items, 10, 64).collect()) <= 64 + 9
    df = spark.createDataFrame([(i, " ".join(["x", *words[i:i + 10], "y"])) for i in range(991)], "doc_id long, text string")
    index = phrases.index_documents(df)
    found = phrases.find_phrases(index, items.where("item_id = 1"), block_words=64)
    assert found.count() == found.select("shard", "doc").distinct().count() == 991


@pytest.mark.parametrize("slack", [0, 1, 3])
def test_proximity_against_all_places(spark, slack):
    rng = random.Random(slack)
    texts = [rng.choices("abcdefgh", k=rng.randrange(0, 12)) for _ in range(150)] + [["c", "b", "x", "x", "x", "x", "a"]]
    items = [rng.choices("abcdefgh", k=rng.randrange(1, 5)) for _ in range(30)] + [["a", "b", "c"]]
    expected = {i: sorted(str(j) for j, item in enumerate(items) if any(
        text[at] == item[0] and all(word in text[max(0, at + k - slack):at + k + slack + 1] for k, word in enumerate(item) if k)
        for at in range(len(text)))) for i, text in enumerate(texts)}
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{name} long, text string").coalesce(1)
    found = phrases.contamination(table(texts, "doc_id"), table(items, "item_id"), slack=slack).collect()
    assert {r.doc_id: r.item_ids for r in found} == expected and all(r.n_hit <= r.n_words for r in found)


def test_fingerprints_and_classes(docs, rows):
    def fingerprint(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows if r[0] != len(rows) - 1}
    for distance in (3, 4):
        label = {i: i for i in prints}
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= distance and label[a] != label[b]:
                    old, new = max(label[a], label[b]), min(label[a], label[b])
                    label = {i: new if x == old else x for i, x in label.items()}
        found = simhash.near_duplicates(docs.where(f"doc_id < {len(rows) - 1}"), distance=distance).collect()
        assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], label[i]) for i in prints}


def test_large_groups_are_joined_in_blocks(spark):
    rows = [(1 << (i % 60) | 1 << (i % 7), ) for i in range(300)]
    prints = spark.createDataFrame(rows, "fingerprint long").distinct()
    whole, blocks = (simhash.components(simhash.linked_fingerprints(prints, 3, size)).collect() for size in (8192, 16))
    assert sorted(whole) == sorted(blocks) and len(whole) > 50


def test_packing_keeps_every_token_once(spark, docs, rows):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    reader = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    extra = spark.createDataFrame([(900, "a <|endoftext|> b", "", ""), (901, "  don't\t\n stop ", "", "")], SCHEMA)
    found = packing.packed_sequences(docs.union(extra), folder, length=64, group_docs=50).collect()
    texts = {r[0]: r[1] for r in rows} | {900: "a <|endoftext|> b", 901: "  don't\t\n stop "}
    for doc_id, text in texts.items():
        pieces = sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start)
        ids = [i for p in pieces for i in p.ids]
        assert ids == reader.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a[1] == b[0] for a, b in zip(parts, parts[1:])) and parts[-1][1] <= 64
    assert len(sequences) * 64 < 1.05 * sum(r.length for r in found)


def test_packing_of_very_long_white_space(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    text = "one" + " " * 1_100_000 + "two"
    ids = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    found = packing.packed_sequences(spark.createDataFrame([(1, text), (2, "three")], "doc_id long, text string"), folder).collect()
    assert [i for r in sorted(found, key=lambda r: r.start) if r.doc_id == 1 for i in r.ids] == [*ids, 1]
    assert {r.doc_id for r in found} == {1, 2}


def test_first_fit(spark):
    tree = packing.BinTree(4, 10)
    assert [tree.place(s)[0] for s in (7, 6, 4, 3, 10)] == [0, 1, 1, 0, 2]


def test_languages(spark):
    texts = {"en": "the house and the garden are with this and that ", "es": "la casa y el jardín que están en la ciudad de los ",
             "el": "το σπίτι και ο κήπος είναι στην πόλη "}
    known = spark.createDataFrame([(i, t * (i % 3 + 1), lang) for i, (lang, t) in enumerate(list(texts.items()) * 5)] + [(99, None, "en"), (98, "x", None)],
                                  "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "the garden and that house"), (2, "el jardín de la casa"), (3, "ο κήπος και το σπίτι"), (4, None), (5, "12 !? 3"), (6, "")],
                                  "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(asked, language.learn_profiles(known)).collect()}
    assert [found[i][0] for i in range(1, 7)] == ["en", "es", "el", "und", "und", "und"]
    assert all(0 <= s <= 1 for _, s in found.values())
    assert {r.lang_pred for r in language.identify(asked, {}).collect()} == {"und"}


def test_quality_on_held_out_documents(spark):
    rng = random.Random(5)
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(400)]
    good = lambda: " ".join(rng.choices(words, k=80)) + "."
    bad = lambda: rng.choice([lambda: (rng.choice(words) + " ") * 60, lambda: " ".join(w.upper() + "!!" for w in rng.choices(words, k=60))])()
    rows = [(i, good() if i % 3 else bad(), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9001, None), (9002, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 400] + [(1, None), (None, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.quality_scores(docs, labels).collect()}
    assert len(found) == 602 and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].predicted == q for i, _, q in rows[400:]) >= 196
    kept = quality.without_poor(docs, labels)
    assert kept.columns == docs.columns and 390 <= kept.count() <= 405


def test_rule_scores_without_labels(spark, docs):
    nothing = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality.quality_scores(docs, nothing).collect()} == {0.5}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (repeats.without_repeats(docs), phrases.contamination(docs, items), simhash.near_duplicates(docs),
                  packing.packed_sequences(docs, os.environ["TOKENIZER_DIR"]), language.identify(docs, language.learn_profiles(docs))):
        assert found.count() == 0


def test_ids_in_steps_fill_all_buckets(spark):
    for step in (1, 50, 97, 1 << 20, -97 * 64):
        ids = np.arange(9700, dtype=np.int64) * step
        found = repeats._bucket(ids, 97)
        assert np.bincount(found, minlength=97).max() <= 300                     # 100 each, were they all alike
    rows = spark.range(0, 5000, 97).withColumn("id", F.col("id") - 2500)
    for r in rows.select("id", repeats._bucket(F.col("id"), 97).alias("b")).collect():
        assert r.b == repeats._bucket(np.array([r.id]), 97)[0]


def test_long_documents_are_packed_in_more_groups(spark):
    docs = spark.createDataFrame([(i, "word " * 2000) for i in range(40)], "doc_id long, text string")
    found = packing.packed_sequences(docs, os.environ["TOKENIZER_DIR"], group_bytes=40_000).collect()
    groups = {r.doc_id: r.sequence_id >> 32 for r in found}
    assert len(groups) == 40 and len(set(groups.values())) > 4
