"""Compression of vectors to one byte per part, with dictionaries of values per dimension.

Components become integers, and each part of a vector is replaced by the number of its
nearest codebook entry. A dimension holds few different integers. Per batch, these form
its dictionary, and the squared difference of each of them to every entry is tabulated
once. The distances of a part are then table rows, gathered by the codes of its
components and added up: no multiplication is done per vector, and all is exact.

Codebooks are refined by rounds that count and sum the parts of each entry. Only these
sums, one row per entry, leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.tables import read_table, stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Integer components are kept within this bound, so that no sum of squares overflows.
LARGEST = 1 << 27
#: Vectors whose distances to all entries are held at once.
TOGETHER = 1024


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as 32-bit integers in one binary value; those with a null or non-finite component go."""
    for batch in batches:
        vectors = batch.column("vector")
        batch = batch.filter(vectors.is_valid())
        vectors = batch.column("vector")
        values = vectors.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        wrong = np.bincount(np.repeat(np.arange(len(sizes)), sizes)[~np.isfinite(values)], minlength=len(sizes)) > 0
        with np.errstate(over="ignore", invalid="ignore"):
            whole = np.clip(np.nan_to_num(np.floor(SCALE * values)), -LARGEST, LARGEST).astype("<i4")
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32) * 4
        data = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(whole)])
        columns = [data if name == "vector" else batch.column(name) for name in batch.schema.names]
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names).filter(pa.array(~wrong))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Binary vectors as a matrix (vectors x width); shorter ones end in zeros."""
    sizes = np.fromiter(map(len, column.to_pylist()), np.int64, len(column)) // 4
    flat = np.frombuffer(b"".join(column.to_pylist()), "<i4")
    if (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int32)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _dictionary(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct integers of a dimension, ascending, and the code of each value."""
    low, high = int(values.min()), int(values.max())
    if high - low > 8 * len(values):
        return np.unique(values, return_inverse=True)
    seen = np.zeros(high - low + 1, bool)
    seen[values - low] = True
    return np.flatnonzero(seen) + low, (np.cumsum(seen) - 1)[values - low]


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For integer vectors (n x width) the nearest entry of each part (n x parts), the lowest of
    several, and its squared distance. ``codebooks`` is (parts x entries x dimensions)."""
    parts, entries, size = codebooks.shape
    codes = np.zeros((len(vectors), parts), np.int64)
    errors = np.zeros((len(vectors), parts), np.int64)
    if not len(vectors):
        return codes, errors
    reach = max(int(vectors.max()), int(codebooks.max())) - min(int(vectors.min()), int(codebooks.min()))
    kind = np.int32 if size * reach * reach < 2**31 else np.int64
    for part in range(parts):
        tables = []
        for k in range(size):
            values, at = _dictionary(vectors[:, part * size + k])
            tables.append((((values[:, None] - codebooks[part, :, k]) ** 2).astype(kind), at))
        total, row = (np.empty((min(TOGETHER, len(vectors)), entries), kind) for _ in range(2))
        for start in range(0, len(vectors), TOGETHER):
            stop = min(start + TOGETHER, len(vectors))
            total[:] = 0
            for table, at in tables:
                np.take(table, at[start:stop], axis=0, out=row[:stop - start], mode="clip")
                total += row
            codes[start:stop, part] = best = total[:stop - start].argmin(axis=1)
            errors[start:stop, part] = total[np.arange(stop - start), best]
    return codes, errors


def _refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the rounded-down mean of the parts nearest to it; unused entries stay."""
    parts, entries, size = codebooks.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts * entries, size + 1), np.int64)
        for batch in batches:
            found = _matrix(batch.column("vector"), parts * size)
            codes, _ = nearest_entries(found, codebooks)
            for part in range(parts):
                order = np.argsort(codes[:, part], kind="stable")
                slot, first = np.unique(codes[order, part], return_index=True)
                if len(slot):
                    own = found[order, part * size:(part + 1) * size]
                    sums[part * entries + slot, 1:] += np.add.reduceat(own, first, axis=0, dtype=np.int64)
                    sums[part * entries + slot, 0] += np.diff(np.append(first, len(order)))
        used = np.flatnonzero(sums[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used)] + [pa.array(sums[used, k]) for k in range(size + 1)],
                                         names=["slot"] + [f"s{k}" for k in range(size + 1)])

    names = [f"s{k}" for k in range(size + 1)]
    sums = vectors.select("vector").mapInArrow(total, "slot long, " + ", ".join(f"{n} long" for n in names))
    found = sums.groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).collect()  # one row per entry at most
    refined = codebooks.reshape(-1, size).copy()
    for slot, number, *totals in found:
        refined[slot] = [t // number for t in totals]
    return refined.reshape(codebooks.shape)


def compress_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", *keep: str,
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (parts x entries x dimensions of a part) they refer to.

    A component x counts as floor(1024 x). The first codebooks are the parts of the ``entries``
    vectors with the smallest ids (fewer if there are fewer vectors); each round assigns all
    parts to their nearest entries and replaces these by their means. The result has a row for
    each vector: id, the ``keep`` columns, ``code`` (a byte per part) and ``error``, the squared distance
    between the vector and its entries. Vectors that are null or hold a null, NaN or infinite
    component are left out. If lengths differ or are no multiple of ``parts``, vectors
    count as ending in zeros; components beyond 131,072 count as that.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.struct(*keep).alias("kept")
                          if keep else F.lit(None).cast("int").alias("kept"))
    whole = T.StructType([rows.schema["id"], T.StructField("vector", T.BinaryType()), rows.schema["kept"]])
    rows = stored(rows.mapInArrow(_integers, whole), "vectors")
    first = rows.select("id", "vector").orderBy("id", "vector").limit(entries).collect()  # the first codebooks
    length = (rows.agg(F.max(F.length("vector"))).first()[0] or 0) // 4
    size = max(1, -(-length // parts))
    start = _matrix(pa.array([r.vector for r in first], pa.binary()), parts * size)
    codebooks = start.reshape(len(first), parts, size).transpose(1, 0, 2).astype(np.int64)
    for _ in range(rounds if len(first) else 0):
        codebooks = _refined(rows, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = nearest_entries(_matrix(batch.column("vector"), parts * size), codebooks)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("kept"), pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()),
                     pa.array(errors.sum(axis=1))], names=["id", "kept", "code", "error"])

    coded = rows.mapInArrow(encode, T.StructType([
        rows.schema["id"], rows.schema["kept"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())]))
    return coded.select(F.col("id").alias(id_column), *[F.col("kept")[name].alias(name) for name in keep], "code", "error"), codebooks


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table, with their error per vector and per label."""
    coded, codebooks = compress_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")
    coded = stored(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
