"""Words and word shingles of whole text columns as hash arrays, a batch at a time.

Words are the runs of characters other than space and the ASCII controls tab to
carriage return. A word becomes a 64-bit hash of its UTF-8 bytes; a shingle of ``n``
words becomes a mixed 64-bit hash of its word hashes in order. The hashes depend on
the text alone, so every task of a cluster gives the same value to the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


WORD_BYTE = np.ones(256, bool)
WORD_BYTE[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Words:
    """``codes[starts[i]:starts[i + 1]]`` are the word hashes of text ``i``."""

    codes: np.ndarray
    starts: np.ndarray

    def __iter__(self) -> Iterator[np.ndarray]:
        for a, b in zip(self.starts[:-1], self.starts[1:]):
            yield self.codes[a:b]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_words(texts: pa.Array, lower: bool = False, word_byte: np.ndarray = WORD_BYTE) -> Words:
    """Word hashes of each text; a null text has no words. ``lower`` folds A-Z only.

    ``word_byte`` says which of the 256 byte values belong to words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    bounds = offsets - offsets[0]
    if lower:
        raw = LOWER[raw]
    inside = word_byte[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(raw)]
    first[cuts] = inside[cuts]
    begins = np.flatnonzero(first)
    if len(begins) == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    number = np.cumsum(first)[inside] - 1
    at = np.flatnonzero(inside)
    place = at - begins[number]
    values = BYTE_VALUE[raw[at]] * mix(np.arange(1, place.max() + 2, dtype=np.uint64))[place]
    hashes = np.add.reduceat(values, np.searchsorted(at, begins))
    return Words(mix(hashes), np.searchsorted(begins, bounds))


BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def shingles(codes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` words; of the whole sequence when it has fewer, but not none."""
    if len(codes) == 0:
        return codes
    n = min(n, len(codes))
    out = codes[: len(codes) - n + 1].copy()
    for k in range(1, n):
        out = out * MULTIPLIER + codes[k : len(codes) - n + 1 + k]
    return mix(out)


def pieces(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes, or one row that holds more.

    After the last one, memory that Arrow keeps for later goes back to the system: workers live on between tasks.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(sizes)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()
