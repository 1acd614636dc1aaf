"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into pieces of the sequence length; what is left of each is placed by
first-fit decreasing.  A tournament tree over the bins' free space finds the first bin that
fits in logarithmic time.  Documents are dealt at random to groups that are packed on their own.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from omnibus.llm.text import map_arrow, ready_workers

# How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}

GROUP_BYTES = 32 << 20         # text of the documents whose ids are packed in one task, on average

_ENCODERS: dict = {}
_READERS: dict = {}


def encoder(folder: str):
    """The byte-level vocabulary of 50,257 ids in ``folder``, loaded once per process."""
    import tiktoken
    if folder not in _ENCODERS:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _ENCODERS[folder] = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
    return _ENCODERS[folder]


def token_ids(text: str, folder: str) -> list[int]:
    """Ids of a text.  ``tiktoken`` can't split a run of over about a million white-space
    characters; ``tokenizers``, which is slower, can and gives the same ids."""
    try:
        return encoder(folder).encode(text, allowed_special="all")
    except ValueError:
        import tokenizers
        if folder not in _READERS:
            _READERS[folder] = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        return _READERS[folder].encode(text, add_special_tokens=False).ids


def tokenised(docs: DataFrame, folder: str, length: int = 2048, end_id: int = 1, keep_ids: bool = True) -> DataFrame:
    """``doc_id``, ``doc_tokens``, ``checks`` (CRC-32 of each piece) and, on request, ``ids`` (32-bit, little-endian)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, checks, kept = [], [], []
            for text in batch["text"].to_pylist():
                ids = np.array([*token_ids(text or "", folder), end_id], "<u4").tobytes()
                sizes.append(len(ids) // 4)
                checks.append([zlib.crc32(ids[at:at + 4 * length]) for at in range(0, len(ids), 4 * length)])
                kept.append(ids if keep_ids else None)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(checks, pa.list_(pa.int64())),
                                              pa.array(kept, pa.binary())], ["doc_id", "doc_tokens", "checks", "ids"])
    return map_arrow(docs.select(F.col("doc_id").cast("long"), "text"), run,
                     "doc_id long, doc_tokens long, checks array<long>, ids binary")


class BinTree:
    """Free space of bins in order; each inner node holds the most that any bin below it has."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put ``size`` into the first bin that has room: (bin, free space before)."""
        node, free = 1, self.free
        while node < self.leaves:
            node *= 2
            if free[node] < size:
                node += 1
        found, before = node - self.leaves, free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found, before


def _pack(length: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("doc_tokens", "ascending")])
        sizes = group["doc_tokens"].to_numpy()
        whole, rest = sizes // length, sizes % length
        base = group["group"][0].as_py() << 32
        tree = BinTree(int((rest > 0).sum()), length)
        place = {}
        for row in np.argsort(-rest, kind="stable")[:int((rest > 0).sum())].tolist():
            found, free = tree.place(int(rest[row]))
            place[row] = (found, length - free)
        bins = 1 + max((b for b, _ in place.values()), default=-1)
        rows = []
        for row, (doc_id, total, checks, ids) in enumerate(zip(*(group[c].to_pylist() for c in ("doc_id", "doc_tokens", "checks", "ids")))):
            for piece, check in enumerate(checks):
                start = piece * length
                if piece < whole[row]:
                    sequence, offset, size, bins = bins, 0, length, bins + 1
                else:
                    (sequence, offset), size = place[row], int(rest[row])
                rows.append((doc_id, start, size, check, total, base + sequence, offset,
                             None if ids is None else np.frombuffer(ids, "<u4")[start:start + size].astype(np.int32)))
        return pa.table([pa.array(c, pa.list_(pa.int32()) if i == 7 else pa.int64()) for i, c in enumerate(zip(*rows))], _PIECE)
    return run


_PIECE = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


def packed_sequences(docs: DataFrame, folder: str, length: int = 2048, end_id: int = 1, keep_ids: bool = True,
                     group_docs: int = 1024, group_bytes: int = GROUP_BYTES, seed: int = 0) -> DataFrame:
    """Pieces of documents and the sequences that hold them.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  One row per piece:
    ``doc_id``, ``start`` (its document's ids before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and ``ids`` (null unless
    ``keep_ids``).  Every document ends with ``end_id``, so a null or empty text is one id.
    Repeated rows and null ids are packed like any others.  A group has about ``group_docs``
    documents, and fewer where their ids travel with them and the texts are long (``group_bytes``).
    """
    ready_workers(docs.sparkSession)
    size = docs.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum(F.octet_length("text") if keep_ids else F.lit(0)), F.lit(0)).alias("bytes")).first()
    groups = max(1, size.docs // group_docs, -(-size.bytes // group_bytes))
    dealt = tokenised(docs, folder, length, end_id, keep_ids).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "doc_tokens", "checks", F.lit(seed)), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(
        _pack(length), "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>")
