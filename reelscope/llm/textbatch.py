"""Arrow string columns as flat byte arrays, and vectorised work on them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes that separate words: tab, line feed, vertical tab, form feed, return, space.
WHITE_SPACE = b"\t\n\x0b\x0c\r "


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Hand rows to Python in small batches: texts are long, and a batch exists several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds at most ``max_bytes`` each.

    A single longer text stays whole, in a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
    _POWERS.clear()  # the Python worker lives on after this task
    pa.default_memory_pool().release_unused()


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text begins and ends; null is empty."""
    filled = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    data = filled.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(seed: int, lower: bool = False) -> np.ndarray:
    """A random 64-bit value for each byte; with ``lower``, A-Z share those of a-z."""
    code = np.arange(256, dtype=np.uint64)
    if lower:
        code[65:91] += np.uint64(32)
    return mix((code + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


class SpanHash:
    """64-bit hashes of any byte span of one array, equal for equal content.

    A polynomial over random byte values: prefix sums give the hash of a span in
    constant time, and the odd base can be divided out modulo 2**64.
    """

    BASE = 0xD6E8FEB86659FD93

    def __init__(self, data: np.ndarray, seed: int = 0, lower: bool = False):
        n = len(data) + 1
        inverse = pow(self.BASE, -1, 1 << 64)
        self._unshift = _powers(inverse, n)
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(byte_values(seed, lower)[data] * _powers(self.BASE, n)[:-1], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        length = (end - start).astype(np.uint64)
        return mix((self._sums[end] - self._sums[start]) * self._unshift[start] + length)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(known)
    return known[:n]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every white-space-separated word, and the words before each text.

    The third array has one entry more than there are texts: text ``i`` owns
    words ``first[i]`` up to ``first[i + 1]``.
    """
    inside = np.ones(256, bool)
    inside[list(WHITE_SPACE)] = False
    inside = inside[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:][offsets[1:] > 0] - 1
    ends[cuts] = inside[cuts]
    start = np.flatnonzero(begins)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)
