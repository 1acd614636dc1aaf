"""Linked rows: blocks for hot groups, local merging, and connected components over tables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.session import stage


def block_pairs(members: DataFrame, key: str, member: str, size: int) -> DataFrame:
    """Spread the members of each ``key`` over units of at most about ``2 * size`` rows.

    A key with more than ``size`` members is cut into blocks, and each pair of blocks is a
    unit of its own, so every two members meet in some unit however large the key is.
    Adds ``unit_a`` <= ``unit_b`` (the two blocks) and ``block`` (the row's own).
    """
    large = (members.groupBy(key).count().where(F.col("count") > size)
             .select(key, F.ceil(F.col("count") / size).cast("int").alias("blocks")))
    spread = members.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    spread = spread.withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    return (spread.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("unit_a", F.least("block", "other")).withColumn("unit_b", F.greatest("block", "other"))
            .drop("blocks", "other"))


def merge_links(labels: np.ndarray, linked: np.ndarray) -> None:
    """Merge labels in place: ``linked[i, j]`` says that some row links to row ``j``.

    Each row of ``linked`` holds all partners of one row, that row included.
    """
    low = np.where(linked, labels, len(labels)).min(axis=1)
    high = np.where(linked, labels, -1).max(axis=1)
    for i in np.flatnonzero(low < high):
        met = np.unique(labels[linked[i]])
        if len(met) > 1:
            labels[np.isin(labels, met)] = met[0]


def components(edges: DataFrame) -> DataFrame:
    """(a, b) links to (node, component): the smallest node that each linked node reaches.

    Alternating star contraction: every node's larger neighbours, then its smaller ones, are
    hung on its smallest neighbour until nothing moves.  Each step is a few equi-joins on a
    table in the shared work folder, so neither the driver nor one task holds a component.
    """
    def tidy(df):
        return df.where("hi != lo").distinct()

    pairs = stage(tidy(edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))), "links")
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("hi", "lo"), F.lit(1 << 31)))).first()
        if state == seen or not state[0]:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component"))).distinct()
        seen = state
        both = pairs.union(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        lowest = both.groupBy("hi").agg(F.min("lo").alias("least"))
        large = tidy(both.join(lowest, "hi").where("lo > hi")
                     .select(F.col("lo").alias("hi"), F.least("hi", "least").alias("lo")))
        lowest = large.groupBy("hi").agg(F.min("lo").alias("least"))
        small = (large.join(lowest, "hi")
                 .select(F.explode(F.array(F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")),
                                           F.struct("hi", F.col("least").alias("lo")))).alias("p")).select("p.*"))
        pairs = stage(tidy(small), "links")
