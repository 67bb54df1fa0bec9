"""Fixed-size document fingerprints by one-permutation MinHash.

One hash per five-word shingle picks a bin, and the smallest hash of each bin is
kept. An empty bin takes the value of a filled one, tried in an order that depends
on the bin only (optimal densification), so that equal shingle sets stay equal in
every bin. The low-order byte of each bin is stored; the likeness of two
fingerprints corrects for bytes that agree by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paddock.llm.arrays import mix, shingles, slices, texts_of

WIDTH = 5
BINS = 256


def bin_minima(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed low-order bytes of all bins (texts x BINS), and which texts have words."""
    parts = shingles(texts_of(column), WIDTH)
    empty = np.uint64(2**64 - 1)
    bins = np.full(len(column) * BINS, empty)
    place = parts.rows * BINS + (parts.hashes >> np.uint64(56)).astype(np.int64) * BINS // 256
    np.minimum.at(bins, place, mix(parts.hashes))
    bins = bins.reshape(-1, BINS)
    filled = bins != empty
    words = filled.any(axis=1)
    row, at = np.nonzero(~filled & words[:, None])
    source, tries = at.copy(), 0
    while len(row):
        tries += 1
        step = mix(at.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(tries))
        source = (step % np.uint64(BINS)).astype(np.int64)
        found = filled[row, source]
        bins[row[found], at[found]] = bins[row[found], source[found]]
        row, at = row[~found], at[~found]
    return bins.astype(np.uint8), words


def likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Estimated Jaccard similarity, 0 to 1. Two texts without words are alike (1)."""
    chance = 1 / 256
    agree = (one[0] == other[0]).mean(axis=1)
    estimate = np.clip((agree - chance) / (1 - chance), 0, 1)
    return np.where(one[1] & other[1], estimate, (one[1] == other[1]).astype(float))


def _hex(prints: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    return pa.array([row.tobytes().hex() if words else "" for row, words in zip(*prints)], pa.string())


def add_fingerprints(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``<column>_fingerprint`` for each text column, and for each but the first
    ``<column>_likeness``, its estimated similarity to the first.

    A fingerprint is BINS bytes in hexadecimal; that of a null text or one without
    words is the empty string. Whole texts are read, and equal texts get equal fingerprints.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, columns[0]):
                prints = [bin_minima(part.column(c)) for c in columns]
                added = [_hex(p) for p in prints] + [pa.array(likeness(prints[0], p)) for p in prints[1:]]
                kept = [part.column(c) for c in rest]
                yield pa.RecordBatch.from_arrays(kept + added, names=rest + names)

    rest = [c for c in docs.columns if c not in columns]
    names = [f"{c}_fingerprint" for c in columns] + [f"{c}_likeness" for c in columns[1:]]
    kinds = [f"{c} string" for c in names[:len(columns)]] + [f"{c} double" for c in names[len(columns):]]
    schema = docs.select(*rest).schema
    for kind in kinds:
        schema = schema.add(*kind.split())
    return docs.mapInArrow(compute, schema)
