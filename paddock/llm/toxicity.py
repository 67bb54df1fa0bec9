"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram that a text holds counts by the log-ratio of its frequency in toxic and
in other texts (naive Bayes), and a logistic regression learns how far to trust
each of these. Counts and regression use a bounded sample of the labelled texts, and
the bias is then moved to the class ratio of all of them; every document is scored
over its whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.arrays import PrefixHash, Texts, mix, slices, texts_of
from paddock.llm.tables import read_table

SIZES = (5, 7)
FEATURE_BITS = 18
#: Most labelled texts of each class that the classifier is fitted on.
SAMPLE = 4000
THRESHOLD = 0.3
#: An n-gram counts if its log-ratio is this many standard errors away from zero.
CERTAINTY = 4
PENALTY = 1e-4
STEPS = 200


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every distinct n-gram of each text, by row. ASCII letters count as lower case."""
    fold = np.arange(256, dtype=np.uint8)
    fold[65:91] += 32
    hashes, found = PrefixHash(fold[texts.data]), []
    for size in SIZES:
        starts = np.arange(max(0, len(texts.data) - size + 1))
        row = np.searchsorted(texts.bounds, starts, side="right") - 1
        inside = starts + size <= texts.bounds[row + 1]
        grams = mix(hashes.of(starts[inside], starts[inside] + size) + np.uint64(size))
        found.append((row[inside] << FEATURE_BITS) | (grams >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    keys = np.sort(np.concatenate(found))
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys >> FEATURE_BITS, keys & ((1 << FEATURE_BITS) - 1)


def packed(column: np.ndarray) -> bytes:
    """The features of one text, in order, as compressed gaps."""
    return zlib.compress(np.diff(column, prepend=0).astype(np.int32).tobytes(), 1)


def unpacked(text: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(text), np.int32))


def fit(texts: list[bytes], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of all features and the bias, from the ``packed`` features of each text.

    Without texts of both classes every score is the toxic share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    width = 1 << FEATURE_BITS
    if labels.min(initial=1) >= labels.max(initial=0):
        return np.zeros(width), float(np.log(share / (1 - share)))
    other, toxic = counts = np.ones((2, width))
    for text, label in zip(texts, labels.astype(int)):
        counts[label, unpacked(text)] += 1
    ratio = np.log(toxic / (labels.sum() + 2)) - np.log(other / ((1 - labels).sum() + 2))
    ratio[np.abs(ratio) < CERTAINTY * np.sqrt(1 / toxic + 1 / other)] = 0
    # Most features say nothing; only the others are laid out for the regression.
    used = [column[ratio[column] != 0] for column in map(unpacked, texts)]
    rows, columns = np.repeat(np.arange(len(used)), [len(column) for column in used]), np.concatenate(used)
    scaled = ratio[columns]
    # Gradient descent with momentum; the step follows from the mean squared length of the rows.
    rate = 2 / (1 + np.bincount(rows, scaled**2, len(labels)).mean())
    weight, speed, bias, bias_speed = np.zeros(width), np.zeros(width), 0.0, 0.0
    for _ in range(STEPS):
        total = np.bincount(rows, scaled * weight[columns], len(labels)) + bias
        error = 1 / (1 + np.exp(-np.clip(total, -30, 30))) - labels
        slope = np.bincount(columns, scaled * error[rows], width) / len(labels) + PENALTY * weight
        speed = 0.9 * speed - rate * slope
        bias_speed = 0.9 * bias_speed - 10 * rate * error.mean()
        weight, bias = weight + speed, bias + bias_speed
    return weight * ratio, float(bias)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by the checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """Fit on up to SAMPLE labelled texts of each class, chosen by the hash of their id.

    Sampling the classes at different rates shifts the log-odds of every text by the
    log-ratio of the rates; the bias takes that back.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(~held_out(F.col("doc_id")))
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order, "doc_id").limit(SAMPLE).union(
        known.where("toxic = 0").orderBy(order, "doc_id").limit(SAMPLE))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, column = features(texts_of(part.column("text")))
                cuts = np.searchsorted(row, np.arange(1, part.num_rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("toxic"),
                     pa.array([packed(x) for x in np.split(column, cuts)], pa.binary())],
                    names=["doc_id", "toxic", "features"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    # Of an id with several texts the smallest counts, so the sample is bounded however often ids repeat.
    texts = texts.groupBy("doc_id", F.col("toxic").cast("int").alias("toxic")).agg(F.min("text").alias("text"))
    sample = texts.mapInArrow(
        collect, texts.select("doc_id").schema.add("toxic", "integer").add("features", "binary"))
    found = sorted(sample.collect())  # at most 2 * SAMPLE texts
    weights, bias = fit([r["features"] for r in found], np.array([r["toxic"] for r in found], float))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(sizes) == 2:
        bias += float(np.log(max(1, sizes[1] / SAMPLE)) - np.log(max(1, sizes[0] / SAMPLE)))
    return weights, bias


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score (0 to 1) and predicted (score of THRESHOLD or more).

    ``labels`` has doc_id and toxic (0 or 1; others are ignored; 1 wins if an id has
    both). Labels of held-out documents are never read. A null or empty text has no
    n-grams and gets the score of the bias alone. Other columns are ignored.
    """
    weights, bias = train(docs, labels)
    weights = weights.astype(np.float32)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, column = features(texts_of(part.column("text")))
                total = np.bincount(row, weights[column], part.num_rows) + bias
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))], names=["doc_id", "score"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    scored = rows.mapInArrow(score, rows.select("doc_id").schema.add("score", "double"))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learnt from ``labels``."""
    return toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
