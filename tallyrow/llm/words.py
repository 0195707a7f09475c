"""Texts of Arrow batches as flat byte arrays, cut into hashed words.

Everything works on a whole batch at once with numpy. Batches are cut into
chunks of a few megabytes first, so memory stays bounded by the chunk size or
by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20

#: Bytes between words: the space and the ASCII controls tab to carriage return.
BLANKS = np.isin(np.arange(256), [32, *range(9, 14)])
#: Bytes between words made of letters, digits and non-ASCII characters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Folds A-Z to a-z and leaves all other bytes alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold at most ``limit`` bytes (or one row).

    At the end, memory that Arrow keeps for later is given back, since idle
    workers stay around.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    pa.default_memory_pool().release_unused()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each row starts (null: empty)."""
    texts = pc.fill_null(texts, b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_spans(data: np.ndarray, starts: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and row of every word; no word crosses a row's edge."""
    inside = np.concatenate(([False], ~breaks[data], [False]))
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = starts[(starts > 0) & (starts < len(data))]
    opens[edges] |= inside[1:-1][edges]
    closes[edges - 1] |= inside[1:-1][edges - 1]
    first = np.flatnonzero(opens)
    return first, np.flatnonzero(closes) + 1, np.searchsorted(starts, first, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(log_n: int, multiplier: int) -> np.ndarray:
    factors = np.full(1 << log_n, multiplier, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def powers(n: int, multiplier: int = _MULTIPLIER) -> np.ndarray:
    """``multiplier`` to the powers 0 to n - 1, modulo 2^64."""
    return _powers(max(16, int(n).bit_length()), multiplier)[:n]


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03))


def span_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span (spans must not overlap)."""
    if not len(first):
        return np.zeros(0, np.uint64)
    sizes = end - first
    total = int(sizes.sum())
    offsets = np.cumsum(sizes) - sizes
    within = np.arange(total) - np.repeat(offsets, sizes)
    values = _BYTE_VALUES[data[within + np.repeat(first, sizes)]] * powers(int(sizes.max()))[within]
    return mix(np.add.reduceat(values, offsets) + sizes.astype(np.uint64))


def sequence_hashes(items: np.ndarray, first: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each span of hashed items; spans may overlap."""
    if not len(first):
        return np.zeros(0, np.uint64)
    values = mix(items + np.uint64(seed)) * powers(len(items))
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    back = powers(len(items), pow(_MULTIPLIER, -1, 1 << 64))
    return mix((sums[end] - sums[first]) * back[first] + (end - first).astype(np.uint64))


def gram_hashes(items: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every ``n`` consecutive items (``n`` a power of two)."""
    total, width = items, 1
    while width < n:
        total = mix(total[:-width] * np.uint64(_MULTIPLIER) + total[width:]) if len(total) > width else total[:0]
        width *= 2
    return total


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)
