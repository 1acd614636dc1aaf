"""Reproducible shuffling into shards by a Feistel permutation of global row numbers.

A row's number is permuted within 0..n-1, and the permuted number alone gives its shard and
slot, so either can be computed for any row number without reading the table.  Only built-in
column functions are used.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_BUCKETS = 1 << 16


def permuted(number: Column, n: int, seed: int = 0, rounds: int = 6) -> Column:
    """The place of row ``number`` in a keyed permutation of 0..n-1.

    The numbers are written as two digits of a rectangle just larger than ``n``; each round
    shifts one digit by a hash of the other.  A result outside 0..n-1 is permuted again
    (cycle walking).  Fewer than sqrt(n) + 1 numbers lie outside, so a walk of 64 steps is
    either longer than all of them together or out of reach (a chance below n ** -30).
    """
    rows = isqrt(max(n, 1) - 1) + 1
    columns = -(-max(n, 1) // rows)

    def shift(state: Column, k: Column) -> Column:
        high, low = state["high"], state["low"]
        even = F.pmod(k, F.lit(2)) == 0
        mixed = F.xxhash64(F.when(even, low).otherwise(high), k, F.lit(seed))
        return F.struct(
            F.when(even, F.pmod(high + F.pmod(mixed, F.lit(rows)), F.lit(rows))).otherwise(high).cast("long").alias("high"),
            F.when(even, low).otherwise(F.pmod(low + F.pmod(mixed, F.lit(columns)), F.lit(columns))).cast("long").alias("low"))

    def once(x: Column) -> Column:
        digits = F.struct(F.call_function("div", x, F.lit(columns)).cast("long").alias("high"),
                          F.pmod(x, F.lit(columns)).cast("long").alias("low"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), digits, shift, lambda s: s["high"] * columns + s["low"])

    walk = min(rows * columns - n + 1, 64)
    return F.aggregate(F.sequence(F.lit(1), F.lit(walk)), once(number.cast("long")),
                       lambda x, _: F.when(x < n, x).otherwise(once(x)))


def numbered(rows: DataFrame, key: str, bucket_rows: int = 1000) -> tuple[DataFrame, int]:
    """Add a gapless ``row_number`` from 0, fixed by the rows alone, and return the row count.

    Rows are numbered within hash buckets of ``key`` and shifted by the counts of the buckets
    before; that table has at most ``MAX_BUCKETS`` rows, so it can be broadcast.
    """
    total = rows.select(key).count()
    buckets = max(1, min(MAX_BUCKETS, total // bucket_rows))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    before = dealt.groupBy("_bucket").count().select("_bucket", F.coalesce(
        F.sum("count").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    order = Window.partitionBy("_bucket").orderBy(*(F.col(c) for c in [key, *(x for x in rows.columns if x != key)]))
    return (dealt.withColumn("_in", F.row_number().over(order) - 1).join(F.broadcast(before), "_bucket")
            .withColumn("row_number", F.col("_before") + F.col("_in")).drop("_bucket", "_before", "_in")), total


def sharded(docs: DataFrame, shards: int = 8, seed: int = 0) -> DataFrame:
    """Shard and slot of every document; shard sizes differ by one row at most.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row per input row:
    ``doc_id``, ``size`` (UTF-8 bytes and one more; 1 for a null text), ``text_crc32`` (0 for a
    null or empty text), ``row_number``, ``shard`` and ``slot``.  Repeated rows and null ids are
    numbered like any others.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows, total = numbered(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                       F.crc32(text).alias("text_crc32")), "doc_id")
    place = rows.withColumn("_place", permuted(F.col("row_number"), total, seed))
    return place.select("doc_id", "size", "text_crc32", "row_number", F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
                        F.call_function("div", F.col("_place"), F.lit(shards)).cast("long").alias("slot"))
