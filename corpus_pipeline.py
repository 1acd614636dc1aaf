"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; it is written as Parquet before
the next one reads it, so a lost executor never repeats more than one stage.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm import packing, phrases, quality, repeats, simhash
from omnibus.session import stage
from omnibus.sources.tables import read_table

BROADCAST_IDS = 500_000


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without these ids; a short list is sent to the documents, a long one joined by shuffle."""
    ids = stage(ids.select("doc_id").distinct(), "dropped-ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_anti").select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.without_poor(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class."""
    return _without(docs, simhash.near_duplicates(docs).where("doc_id != component_id"))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier in the corpus; a document that loses all its words goes."""
    cut = repeats.without_repeats(docs).where("n_removed = 0 or n_removed < n_words").select("doc_id", "text", "more.*")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return _without(docs, phrases.contamination(docs, read_table(spark, folder, "benchmark")).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed into sequences of 2,048."""
    return packing.packed_sequences(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality classifier", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
