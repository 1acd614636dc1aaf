"""URL rules, chat formatting, embeddings, sharding and the pipeline."""

import hashlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from omnibus.llm import chat, sharding, url_rules, vectors

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block"))


def test_fixed_url_rules(spark):
    urls = {"http://a.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
            "http://org?q": ("org", "", None, "allow"), "https://x.com/de/a#b": ("x.com", "/de/a", "com/de/", "block"), "no scheme": ("", "", None, "allow"),
            None: ("", "", None, "allow"), "a://b://c/d": ("b:", "//c/d", None, "allow"), "http://x.com\n/de/": ("x.com\n", "/de/", None, "allow")}
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(None, None, "x")], "page_id long, url string, host string")
    nothing = spark.createDataFrame([], "url string, bad boolean")
    found = {r.page_id: tuple(r)[1:5] for r in url_rules.judged(pages, nothing, RULES).collect()}
    assert [found[i] for i in range(len(urls))] == list(urls.values()) and None in found


def test_mined_url_rules(spark):
    bad = [(f"http://win{i}.example.net/casino/free?id={i}", True) for i in range(40)]
    good = [(f"http://site{i}.example.net/{w}/{i}", False) for i in range(60) for w in ("casino", "free", "news")]
    labelled = spark.createDataFrame(bad + good + [(None, True), ("x", None)], "url string, bad boolean")
    pages = spark.createDataFrame([(1, "http://new.example.net/free/casino?id=7"), (2, "http://new.example.net/casino"), (3, "http://x.org/free/casino?id=1")],
                                  "page_id long, url string")
    found = {r.page_id: (r.verdict, r.rule) for r in url_rules.judged(pages, labelled, RULES).collect()}
    assert found == {1: ("block", None), 2: ("allow", None), 3: ("allow", "org/")}


def test_url_rules_of_a_large_table(spark):
    urls = [(f"https://site{i}.org/{i}", False) for i in range(6000)]
    urls += [(f"http://spam.example/{i}", True) for i in range(10)]
    urls += [(f"http{'s' * (i % 2)}://a{i}.net/shop/{i}", i % 2 == 1) for i in range(60)]
    urls += [("http://long.info/" + "/".join(f"part{i}" for i in range(60)), True)] * 12
    asked = {"http://spam.example/new": "block", "https://b.com/shop": "block", "http://b.com/shop": "allow", "https://b.com/": "allow",
             "http://b.com/part7": "block", "http://b.com/part": "allow"}
    pages = spark.createDataFrame(list(enumerate(asked)), "page_id long, url string")
    found = url_rules.judged(pages, spark.createDataFrame(urls, "url string, bad boolean")).collect()
    assert [r.verdict for r in sorted(found)] == list(asked.values())


def test_urls_that_share_many_tokens(spark):
    """Forty tracking parameters on each bad URL, of which one is missing here and there (made up)."""
    urls = [("http://x.net/?" + "&".join(f"p{k}" for k in range(40) if k != i % 41), True) for i in range(200)]
    urls += [(f"http://x.net/{w}/{i}", i % 2 == 0) for i in range(60) for w in ("a", "b")]
    urls += [("http://x.net/a/b", True)] * 40 + [(f"http://x.net/news/{i}", False) for i in range(200)]
    pages = spark.createDataFrame([(1, "http://y.net/p7"), (2, "http://y.net/a"), (3, "http://y.net/a/b"), (4, "http://y.net/p41")], "page_id long, url string")
    mined = url_rules.mine_rules(spark.createDataFrame(urls, "url string, bad boolean"))
    assert mined.count() < 100
    found = url_rules.judged(pages, spark.createDataFrame(urls, "url string, bad boolean")).collect()
    assert [r.verdict for r in sorted(found)] == ["block", "allow", "block", "allow"]


PIECES = st.lists(st.sampled_from(["[INST]", "[/INST]", "</s>", "<s>", "[ROLE]", "[/ROLE]", "\\", "[", "<", "/", "s>", "INST]", "[\\INST]", "a", "\n", "é"]), max_size=8).map("".join)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system", ""]), PIECES), PIECES), max_size=5))
def test_any_conversation_reads_back(turns):
    written = [chat.format_turn(role, text) for role, text in turns]
    whole = "".join(w[0] for w in written)
    assert [t[:2] for t in chat.parse(whole)] == turns
    assert [chat.unescape(w[a:b]) for w, a, b in written] == [t for _, t in turns]


def test_plain_texts_are_not_escaped():
    assert chat.format_turn("user", "a \\ b [x] <y>")[0] == "[INST]a \\ b [x] <y>[/INST]"


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "</s>ok"), (1, 0, "user", "hi"), (1, 2, "assistant", None), (2, 0, None, "x"), (None, None, "user", "[INST]"), (1, 1, "assistant", "</s>ok")]
    found = {r.conv_id: r for r in chat.digests(chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert set(found) == {1, 2, None} and found[1].n_turns == 4
    said = "user\nhi\nassistant\n</s>ok\nassistant\n</s>ok\nassistant\n\n"
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256("</s>ok</s>ok".encode()).hexdigest() and found[1].loss_chars == 12


@pytest.mark.parametrize("cell_rows", [8, 2048])
def test_near_vectors(spark, cell_rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.1 * (i % 5)).tolist(), i % 2) for i in range(240)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 0), (302, [2 * x for x in rows[0][1]], 0), (303, None, 0), (304, [0.0] * 16, 0),
             (305, [float("nan")] * 16, 0), (306, rows[0][1], None), (307, rows[0][1][:8], 0), (308, [None] + rows[0][1][1:], 0), (309, [], 0)]
    usable = {i: np.array(v, float) for i, v, label in rows if label is not None and i not in (303, 304, 305, 308, 309)}
    label = {r[0]: r[2] for r in rows}
    links, component = {r[0]: set() for r in rows}, {r[0]: r[0] for r in rows}
    for a, x in usable.items():
        for b, y in usable.items():
            if a != b and label[a] == label[b] and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98:
                links[a].add(b)
    for _ in rows:
        component = {i: min([c, *(component[j] for j in links[i])]) for i, c in component.items()}
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = vectors.near_duplicates(df, cell_rows=cell_rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (len(links[i]), c, c == i) for i, c in component.items()}
    assert vectors.near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 5000])
def test_permutation(spark, n):
    places = [r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n)).collect()]
    assert sorted(places) == list(range(n))
    assert n < 90 or places != sorted(places)


def test_shards(spark):
    rows = [(i, "é" * (i % 5), "x") for i in range(1003)] + [(5, "é", "x"), (5, "é", "x"), (None, None, "x"), (None, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    found = sharding.sharded(df, 8).collect()
    again = sharding.sharded(df.repartition(13), 8).collect()
    assert sorted(found, key=repr) == sorted(again, key=repr)
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(8)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} <= {125, 126}
    assert {r.size for r in found if r.doc_id is None} == {1}
    assert sharding.sharded(df.limit(0)).count() == 0


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, function in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stage(function(spark, docs, sf0001), "stage")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.pack(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()
