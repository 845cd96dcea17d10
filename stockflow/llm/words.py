"""Vectorised hashing of words and word shingles over Arrow text columns.

A word is a run of bytes other than the six ASCII white-space characters, with
A-Z lower-cased.  Everything works on the column's UTF-8 bytes at once, so no
Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SOLID = bytes(0 if b in SPACES else 1 for b in range(256))
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 3 << 18

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    if len(_powers[base]) < n:
        table = np.full(max(n, SLICE_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = np.cumprod(table, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts: word i has hash[i] and lies at bytes start[i] to end[i] of data;
    text d begins at byte text_start[d] and has the words first[d] to first[d + 1]."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    text_start: np.ndarray
    data: bytes

    def of(self, d: int) -> slice:
        return slice(self.first[d], self.first[d + 1])


def text_bytes(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts of a column as one byte string, and the text boundaries in it; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (bytes(memoryview(data)[bounds[0]:bounds[-1]]) if data else b""), bounds - bounds[0]


def range_hashes(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each byte range of ``data`` that depends on its bytes alone."""
    summed = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=summed[1:])
    return mix((summed[end] - summed[start]) * powers(INVERSE, len(data) + 1)[start])


def split_words(column: pa.Array) -> Words:
    data, bounds = text_bytes(column)
    data = data.translate(LOWER)
    solid = np.frombuffer(data.translate(SOLID), np.uint8).astype(bool)
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = solid[inner]
    ends[inner - 1] = solid[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(range_hashes(data, start, end), start, end, np.searchsorted(start, bounds), bounds, data)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words; fewer words give one run of them all."""
    size = min(size, len(hashes))
    if not size:
        return hashes[:0]
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(BASE) + hashes[k:len(hashes) - size + 1 + k]
    return mix(total + np.uint64(size))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about SLICE_BYTES of text each, so working memory does not follow the batch size."""
    sizes = text_bytes(batch.column(column))[1][1:]
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()
