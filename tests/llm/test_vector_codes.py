"""Vector codes against plain distances to all entries."""

from __future__ import annotations

import math

import numpy as np

from paddock.llm.vector_codes import compress_vectors, nearest_entries


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int) -> tuple[list[bytes], list[int], np.ndarray]:
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((cut.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if turn < rounds:
            for part, entry in {(p, c) for p in range(parts) for c in codes[p].tolist()}:
                own = cut[codes[part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    return [bytes(c) for c in codes.T.tolist()], apart.min(axis=2).sum(axis=0).tolist(), books


def test_codes_equal_those_of_plain_distances(spark):
    values = np.random.default_rng(2).normal(0, 0.2, (300, 12)).astype(np.float32)
    values[40:60] = values[3]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(values)]
    odd = [(900, None, 1), (901, [None] * 12, 1), (-5, [math.nan] + [0.0] * 11, 1), (-6, [math.inf] * 12, None)]
    docs = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code int").repartition(3)
    coded, books = compress_vectors(docs, "vec_id", "embedding", parts=3, entries=20, rounds=3)
    codes, errors, expected = plain_codes(np.floor(1024 * values.astype(np.float64)).astype(np.int64), 3, 20, 3)
    found = {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()}
    assert found == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}
    assert (books == expected).all()


def test_wide_values_take_exact_arithmetic():
    vectors = np.array([[1 << 26, -5], [-(1 << 26), 7], [3, 4]], np.int64)
    codes, errors = nearest_entries(vectors, np.array([[[0], [1 << 27]], [[-5], [4]]], np.int64))
    assert codes.tolist() == [[0, 0], [0, 1], [0, 1]]
    assert errors.tolist() == [[1 << 52, 0], [1 << 52, 9], [9, 0]]


def test_few_uneven_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0]), (3, []), (3, [])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    coded, books = compress_vectors(docs)
    assert books.shape == (4, 4, 1)
    assert sorted((r.vec_id, r.error) for r in coded.collect()) == [(1, 0), (2, 0), (3, 0), (3, 0)]
    assert compress_vectors(docs.where("false"))[0].count() == 0
