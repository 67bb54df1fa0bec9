"""Vectorised text primitives for Arrow batches: word hashes, word shingles and
prefix polynomial hashes, all as numpy passes over the UTF-8 bytes of many texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: The multiplier of all polynomial hashes (odd, so that it has an inverse modulo 2**64).
BASE = 0x9E3779B97F4A7C15
SLICE_BYTES = 2_000_000
#: Bits of a 64-bit key that number the texts of one slice.
ROW_BITS = 16
#: Entries of the tables of powers that every Python worker keeps; a slice of texts fits them.
POWER_BITS = 21
POWERS = 1 << POWER_BITS


class Texts(NamedTuple):
    """UTF-8 bytes of several texts, and where each begins (one more entry than texts)."""

    data: np.ndarray
    bounds: np.ndarray


class Shingles(NamedTuple):
    """Hashes of word shingles in text order, and the text that each belongs to."""

    hashes: np.ndarray
    rows: np.ndarray


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part take about ``limit`` bytes (a longer text
    stands alone) and can be numbered with ROW_BITS."""
    bounds = texts_of(batch.column(column)).bounds
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1)
        stop = min(stop, start + (1 << ROW_BITS))
        yield batch.slice(start, stop - start)
        start = stop


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a string column; nulls count as empty texts."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data else np.zeros(0, np.uint8)
    return Texts(raw, bounds - bounds[0])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(inverse: bool) -> np.ndarray:
    """BASE**0, BASE**1, ... modulo 2**64, or their inverses: POWERS of them, however long the texts are."""
    return _multiples(pow(BASE, -1, 2**64) if inverse else BASE, POWERS)


def _multiples(factor: int, size: int) -> np.ndarray:
    out = np.full(size, factor, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


class PrefixHash:
    """Polynomial hashes of any stretch of a byte string, from one pass over it."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for at in range(0, len(data), POWERS):
            part = _byte_values()[data[at:at + POWERS]]
            part *= _powers(False)[:len(part)]
            part *= np.uint64(pow(BASE, at, 2**64))
            part[:1] += self.sums[at]
            np.cumsum(part, out=self.sums[at + 1:at + 1 + len(part)])
        # The inverse power of a place beyond the table is that of its place in a block times that of the block.
        self.blocks = _multiples(pow(BASE, -POWERS, 2**64), 1 + len(data) // POWERS)

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        out = self.sums[stop]
        out -= self.sums[start]
        if len(self.blocks) == 1:
            out *= _powers(True)[start]
        else:
            out *= _powers(True)[start & (POWERS - 1)]
            out *= self.blocks[start >> POWER_BITS]
        return out


def word_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (bytes other than space and tab to carriage return),
    and the index of each text's first word (one more entry than texts)."""
    data, bounds = texts
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    word = (data != 32) & ((data < 9) | (data > 13))
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    begins[cuts] = word[cuts]
    ends[cuts - 1] = word[cuts - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def shingles(texts: Texts, width: int) -> Shingles:
    """Hashes of all runs of ``width`` words; a text with fewer words is one shingle,
    a text without words none."""
    starts, ends, first = word_bounds(texts)
    words = mix(PrefixHash(texts.data).of(starts, ends))
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(counts)), counts)
    last = first[1:][rows]
    at = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for k in range(width):
        part = padded[k:k + len(words)] * np.uint64(pow(BASE, 2 * k + 1, 2**64))
        total += np.where(at + k < last, part, np.uint64(0))
    kept = (at + width <= last) | (at == first[:-1][rows])
    return Shingles(mix(total[kept]), rows[kept])


def counted(parts: Shingles) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, hash) pairs, by row, with their number of occurrences."""
    if not len(parts.hashes):
        return parts.rows, parts.hashes, np.zeros(0, np.int64)
    shift = np.uint64(64 - ROW_BITS)
    keys = (parts.hashes >> np.uint64(ROW_BITS)) | (parts.rows.astype(np.uint64) << shift)
    keys.sort()
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, counts = keys[new], np.diff(np.append(new, len(keys)))
    return (keys >> shift).astype(np.int64), keys << np.uint64(ROW_BITS), counts
