"""Hashes of words and word shingles, for whole Arrow batches at a time.

Words are runs of anything but the six ASCII white-space characters; ``A-Z``
count as ``a-z``. All hashes are 64 bits wide and depend on the text alone,
so every executor computes the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 & ~7 | 5


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


CODES = _byte_codes()
SPACES = CODES == 0
_WEIGHTS = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES * 2)
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64),
                                                 np.full(size - 1, base, np.uint64)]))
                      for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers[0], _powers[1]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``CHUNK_BYTES``: first
    row, row after the last, their bytes, and the offsets into these. Null
    texts are empty. A longer text has a chunk of its own."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column), first + 20_000)
        yield (first, last, data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the chunk, and where each text's words begin
    (one more entry than there are texts)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = SPACES[data]
    begins = np.empty(len(data), bool)
    begins[0] = True
    begins[1:] = space[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~space)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    powers, inverse = _power_tables(len(data))
    sums = np.add.reduceat(CODES[data] * powers[:len(data)], starts)
    return mix(sums * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray,
                 words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of all runs of ``words`` words of each text, sorted
    within a text, and where each text's hashes begin. A shorter text counts
    as one shingle; a text without words has none."""
    hashes, bounds = word_hashes(data, offsets)
    sets, sizes = [], np.zeros(len(offsets), np.int64)
    if len(hashes):
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs += hashes[k:k + len(runs)] * _WEIGHTS[k]
        runs = mix(runs)
        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            if b - a >= words:
                found = np.unique(runs[a:b - words + 1])
            elif b > a:
                whole = (hashes[a:b] * _WEIGHTS[:b - a]).sum(dtype=np.uint64)
                found = mix(np.array([whole + np.uint64(b - a)]))
            else:
                continue
            sets.append(found)
            sizes[i + 1] = len(found)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.cumsum(sizes)
