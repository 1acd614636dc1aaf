"""Quality classifier: a sparse ensemble of rules over text statistics.

Paths from the roots of small decision trees are conjunctive rules ("few distinct words and many
capitals").  A logistic model with a lasso penalty weighs them and sets most weights to zero;
the rest become one Spark column expression over the statistics.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from omnibus.llm.text import ready_workers
from omnibus.session import stage

STATISTICS = ["words", "word_length", "distinct_words", "top_word", "same_word_runs", "distinct_lines", "line_words",
              "letters", "capitals", "digits", "beyond_ascii", "marks", "rare_marks", "marked_words"]

_KINDS = np.array([1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else 4 if b >= 128 else
                   0 if b <= 32 else 5 if chr(b) in ".,;:'\"()-?" else 6 for b in range(256)])

Rule = tuple[tuple[str, bool, float], ...]      # (statistic, above, threshold), all of which must hold


def describe(text: str | None) -> list[float]:
    """The statistics of one whole text; all shares lie between 0 and 1."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, counts = len(words), Counter(words)
    kinds = np.bincount(_KINDS[np.frombuffer(data, np.uint8)], minlength=7)
    lines = [line for line in data.split(b"\n") if line.strip()]
    seen = max(1, int(kinds[1:].sum()))
    letters = max(1, int(kinds[1] + kinds[2]))
    return [float(np.log1p(n)), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, len(set(lines)) / len(lines), float(np.log1p(n / len(lines))),
            (kinds[1] + kinds[2]) / seen, kinds[2] / letters, kinds[3] / seen, kinds[4] / seen, kinds[5] / seen, kinds[6] / seen,
            sum(not (w[-1:].isalnum() or w[-1] >= 128) for w in words) / n]


def statistics(text: Column) -> Column:
    """The :data:`STATISTICS` of a text column as a struct."""
    def run(texts: pa.Array) -> pa.Array:
        rows = np.array([describe(t) for t in texts.to_pylist()], float).reshape(-1, len(STATISTICS))
        return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], STATISTICS)
    # Called non-deterministic so that the optimizer never copies it into several expressions.
    return F.arrow_udf(run, ", ".join(f"{s} double" for s in STATISTICS)).asNondeterministic()(text)


def condition(rule: Rule) -> Column:
    return reduce(Column.__and__, [F.col(s) > limit if above else F.col(s) <= limit for s, above, limit in rule])


def tree_rules(model) -> list[Rule]:
    """Every path that starts at a root of the forest, each once, at its tightest thresholds."""
    found: dict[Rule, None] = {}

    def walk(node, path: dict) -> None:
        if path:
            found[tuple(sorted((s, above, limit) for (s, above), limit in path.items()))] = None
        if node.subtreeDepth():
            name, limit = STATISTICS[node.split().featureIndex()], node.split().threshold()
            for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
                old = path.get((name, above), limit)
                walk(child, {**path, (name, above): max(old, limit) if above else min(old, limit)})

    for tree in model.trees:
        walk(tree._java_obj.rootNode(), {})
    return list(found)


def learn(rows: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.002, seed: int = 1) -> Column:
    """The score (0 to 1) as an expression over the statistics, from rows with a ``label`` of 0 or 1.

    With no row, or rows of a single label, the score is constant.
    """
    share = rows.agg(F.avg("label"), F.count("label")).first()
    if not share[1] or share[0] in (0.0, 1.0):
        return F.lit(float(share[0] if share[1] else 0.5))
    features = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.5").fit(features)
    rules = tree_rules(forest)
    if not rules:
        return F.lit(float(share[0]))
    held = rows.select("label", F.array(*(condition(r).cast("double") for r in rules)).alias("held"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=40).fit(
        held.select("label", array_to_vector("held").alias("features")).coalesce(1).cache())
    weights = [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w]
    total = reduce(Column.__add__, [F.when(condition(r), w).otherwise(0.0) for r, w in weights], F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-total))


def learn_from(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> Column:
    """The score expression taught by about ``sample_rows`` labelled documents, picked by a hash of their id."""
    ready_workers(docs.sparkSession)
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    some = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(-(-max(1, known.count()) // sample_rows))) == 0)
    told = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")         # about sample_rows rows
    return learn(stage(told.select("label", statistics(F.col("text")).alias("told")).select("label", "told.*"), "labelled-statistics"))


def scored(docs: DataFrame, score: Column) -> DataFrame:
    """``score`` (0 to 1) and ``row``, a struct of all columns of the input row."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    return docs.select(row, statistics(F.col("text")).alias("told")).select("row", "told.*").select("row", score.alias("score"))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by what the labelled ones teach.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (1 good,
    0 bad); other columns are ignored.  One row per document: ``doc_id``, ``score`` and
    ``predicted`` (1 from 0.5 on).  Null and empty texts have statistics of 0 and are scored like
    any other; labels that are null or lack a document are ignored.
    """
    found = scored(docs.select("doc_id", "text"), learn_from(docs, labels))
    return found.select("row.doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least 0.5, with all their columns."""
    return scored(docs, learn_from(docs, labels)).where("score >= 0.5").select("row.*")
