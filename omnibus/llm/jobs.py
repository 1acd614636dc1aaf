"""Corpus jobs: each reads its tables from a folder and applies one operator to all of their rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnibus.llm import context_mixing, language, packing, phrases, quality, ranking, repeats, sharding, simhash, url_rules, vectors, whitening
from omnibus.sources.tables import read_table

# Hosts and paths that were decided on by hand.
SITE_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def _part(parts: int) -> Column:
    """The fold of a document: a checksum of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the profiles."""
    docs = read_table(spark, folder, "documents")
    found = language.identify(docs, language.learn_profiles(docs.where(_part(4) != 2)))
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL.  A page's path ends in the number of the document
    that it shows; pages of low-quality or toxic documents are the bad examples."""
    pages, labels = read_table(spark, folder, "pages"), read_table(spark, folder, "labels")
    document = F.regexp_extract("url", r"://[^/?#]*/[^?#]*?([0-9]{1,18})(?:\.html)?/?(?:[?#]|$)", 1).try_cast("long")
    labelled = pages.select("url", document.alias("doc_id")).join(labels, "doc_id").select(
        "url", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_rules.judged(pages, labelled, SITE_RULES)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item."""
    found = phrases.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of twenty words that occur earlier."""
    found = repeats.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), one_space=True)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def vector_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate class of every embedding, within its label."""
    return vectors.near_duplicates(read_table(spark, folder, "embeddings"))


def training_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    found = packing.packed_sequences(read_table(spark, folder, "documents"), tokenizers or os.environ["TOKENIZER_DIR"], keep_ids=False)
    return found.drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; labels of a third of the documents are held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    found = quality.quality_scores(docs, labels.where(_part(3) != 1))
    return found.select("doc_id", (_part(3) == 1).alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over eight shards."""
    found = sharding.sharded(read_table(spark, folder, "documents"), shards=8)
    return found.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by terms."""
    return ranking.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the text of every document is; a seventh of the documents is held out of the model."""
    docs = read_table(spark, folder, "documents").withColumn("training", _part(7) != 2)
    found = context_mixing.text_scores(docs)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen leading components of every embedding, scaled to variance 1.

    ``deviation`` is null where it needs more than 64 bits, which takes millions of distinct vectors.
    """
    found = whitening.whitened(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
