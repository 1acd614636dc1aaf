"""Vectorised word codes, and helpers for functions that run over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from omnibus.session import ship_package

SLICE_BYTES = 4 << 20
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

# The six ASCII white-space characters: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ready_workers(spark: SparkSession) -> None:
    """Make this package importable in the Python workers, and bound the text that they get at once.

    By default a batch may hold 64 MB, which a worker then keeps several times over.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` in workers that are ready for texts."""
    ready_workers(df.sparkSession)
    return df.mapInArrow(function, schema)


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``limit`` bytes of text, or one longer row."""
    sizes = np.nan_to_num(np.asarray(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False), float))
    slot = np.floor((np.cumsum(sizes) - sizes) / limit)
    edges = [0, *(np.flatnonzero(np.diff(slot)) + 1).tolist(), batch.num_rows]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def encoded(texts: list[str | None]) -> list[bytes]:
    return [(t or "").encode() for t in texts]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def span_codes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code for each span of ``symbols``: equal spans get equal codes, wherever they lie.

    The code is a polynomial of the symbols, taken from one running sum for all spans.
    """
    up, down = _powers(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * up[:-1], out=sums[1:])
    code = (sums[ends] - sums[starts]) * down[starts]
    code ^= code >> np.uint64(31)
    code *= np.uint64(0xBF58476D1CE4E5B9)
    return code ^ (code >> np.uint64(29))


def byte_table(is_word: Callable[[int], bool], lower: bool) -> np.ndarray:
    """For each byte its symbol, or 0 where it separates words; ``lower`` folds A-Z."""
    fold = [b + 32 if lower and 65 <= b <= 90 else b for b in range(256)]
    return np.array([_SYMBOLS[b] if is_word(b) else 0 for b in fold], np.uint64)


def word_codes(texts: list[bytes], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words of the texts in order, and where each text's words begin (one more at the end).

    Texts are read about ``PIECE_BYTES`` at a time, which bounds the arrays over single bytes.
    """
    codes, first, done, at = [], [np.zeros(1, np.int64)], 0, 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= PIECE_BYTES):
            size += len(texts[end])
            end += 1
        symbols = table[np.frombuffer(b"\n".join([b"", *texts[at:end], b""]), np.uint8)]
        inside = symbols != 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts = edges[::2]
        codes.append(span_codes(symbols, starts, edges[1::2]))
        first.append(done + np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts[at:end]]) + 1))
        done, at = done + len(starts), end
    return np.concatenate([np.zeros(0, np.uint64), *codes]), np.concatenate(first)


def packed(values: np.ndarray, step: bool = False) -> bytes:
    """An integer array as compressed bytes; ``step`` stores differences, for slowly rising values."""
    if step:
        values = np.diff(values, prepend=values.dtype.type(0))
    return pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True) if len(values) else b""


def unpacked(data: bytes, n: int, kind: type, step: bool = False) -> np.ndarray:
    """The array that :func:`packed` stored; ``n`` is its length."""
    if not n:
        return np.zeros(0, kind)
    values = np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)
    return np.cumsum(values, dtype=kind) if step else values
