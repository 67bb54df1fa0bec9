"""Near-duplicate documents by the multiset overlap of their word shingles.

Signatures are BagMinHash: every distinct shingle starts Poisson processes over
the weight intervals [0, 1), [1, 2), [2, 4), ... up to its number of occurrences;
a point counts if its random weight lies below that number, and each component
keeps the earliest point that falls to it. Two texts agree in a component with
exactly the probability of their weighted Jaccard similarity. Only points before
the time by which all components are expected to be filled are drawn, so the work
per shingle hardly depends on the number of components.

Texts that share a band of components are candidates. Every band has a centre, the
text that shares most bands with others, and all its texts are compared with it by
their true multisets. A group of n copies thus costs about n comparisons. Two texts
that are not both like their centre may still be like each other, but only if they have
enough in common beyond the centre: by the size of their overlap with it, each text knows
how many of its other shingles a partner of a given size must share, so that its
rarest ones find every possible partner. Texts that share just a template never meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.arrays import counted, mix, shingles, slices, texts_of
from paddock.llm.components import merged_components
from paddock.llm.lookups import FREQUENT, join_frequent
from paddock.llm.tables import read_table, stored

WIDTH = 5
SIMILARITY = 0.8
BANDS = 24
BAND_ROWS = 4
#: Texts that are compared with a copy of one centre.
TOGETHER = 5000


def bag_signatures(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray,
                   texts: int, size: int) -> np.ndarray:
    """BagMinHash signatures (texts x size) of multisets given as (row, hash, count)."""
    out = np.full(texts * size, np.inf)
    weight = np.bincount(rows, counts, texts)
    reach = np.where(weight > 0, size * (np.log(size) + 3) / np.maximum(weight, 1), 0)
    while len(rows):
        intervals = np.ceil(np.log2(counts)).astype(np.int64) + 1
        item = np.repeat(np.arange(len(rows)), intervals)
        level = np.arange(len(item)) - np.repeat(np.cumsum(intervals) - intervals, intervals)
        low = np.where(level > 0, 2.0 ** (level - 1), 0)
        span = np.maximum(low, 1)
        row, below = rows[item], counts[item]
        state = mix(hashes[item] + (level + 1).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        at = np.zeros(len(item))
        while len(at):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            at = at - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / span
            go = at < reach[row]
            at, state, row, low, span, below = at[go], state[go], row[go], low[go], span[go], below[go]
            draw = mix(state ^ np.uint64(0xA0761D6478BD642F))
            part = ((draw >> np.uint64(32)) * np.uint64(size)) >> np.uint64(32)
            ok = low + span * ((draw & np.uint64(0xFFFFFFFF)).astype(np.float64) / 2.0**32) < below
            np.minimum.at(out, row[ok] * size + part[ok].astype(np.int64), at[ok])
        unfilled = np.isinf(out.reshape(texts, size)).any(axis=1)
        again = unfilled[rows]
        rows, hashes, counts = rows[again], hashes[again], counts[again]
        reach = reach * 2
    return out.reshape(texts, size)


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per text and band; the last bits of each time are rounded off."""
    values = (np.ascontiguousarray(signatures).view(np.uint64) + np.uint64(128)) >> np.uint64(8)
    parts = values.reshape(len(signatures), bands, -1)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            rows, hashes, counts = counted(shingles(texts_of(part.column("text")), WIDTH))
            filled = np.bincount(rows, minlength=part.num_rows) > 0
            keys = band_keys(bag_signatures(rows, hashes, counts, part.num_rows, BANDS * BAND_ROWS), BANDS)
            offsets = np.concatenate([[0], np.cumsum(filled * BANDS)]).astype(np.int32)
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].ravel()))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("node"), bands], names=["id", "node", "bands"])


class Overlaps(NamedTuple):
    """Of pairs of multisets: the sizes of both and of their overlap, and the items that only the second has."""

    first: np.ndarray
    second: np.ndarray
    shared: np.ndarray
    rows: np.ndarray
    extras: np.ndarray


def bag_overlaps(left: pa.Array, right: pa.Array) -> Overlaps:
    """Compare the shingle multisets of two columns, text by text.

    Each occurrence of a shingle is an item; the extras are hashes of the occurrences of
    the right text beyond those of the left one, with the row of each.
    """
    one, two = (counted(shingles(texts_of(x), WIDTH)) for x in (left, right))
    rows, hashes = np.concatenate([one[0], two[0]]), np.concatenate([one[1], two[1]])
    signed = np.concatenate([one[2], -two[2]])
    order = np.lexsort((signed, hashes, rows))  # of a shared shingle, the right text's count comes first
    rows, hashes, signed = rows[order], hashes[order], signed[order]
    same = np.flatnonzero((rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1]))
    both = np.minimum(-signed[same], signed[same + 1])
    known = np.zeros(len(rows), np.int64)
    known[same] = signed[same + 1]
    more = np.where(signed < 0, np.maximum(-signed - known, 0), 0)
    at = np.repeat(np.arange(len(rows)), more)
    number = known[at] + np.arange(len(at)) - np.repeat(np.cumsum(more) - more, more)
    items = mix(hashes[at] + number.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    sizes = (np.bincount(x[0], x[2], len(left)).astype(np.int64) for x in (one, two))
    return Overlaps(*sizes, np.bincount(rows[same], both, len(left)).astype(np.int64), rows[at], items)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_b"):
            found = bag_overlaps(part.column("text_a"), part.column("text_b"))
            total = found.first + found.second - found.shared
            offsets = np.concatenate([[0], np.cumsum(np.bincount(found.rows, minlength=part.num_rows))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("a"), part.column("b"), pa.array(found.second), pa.array(found.shared),
                 pa.array(found.shared >= SIMILARITY * total), pa.ListArray.from_arrays(offsets, pa.array(found.extras.view(np.int64)))],
                names=["a", "b", "weight", "shared", "alike", "extras"])


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Compare the texts of distinct pairs (a, b); ``crowd`` bounds the pairs of each a, which go to tasks in parts."""
    parts = 1 + F.floor(F.col("crowd") / TOGETHER)
    first = pairs.select("a", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")).distinct().join(
        texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    second = pairs.withColumn("part", F.pmod(F.xxhash64("b"), parts)).join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return second.join(first, ["a", "part"]).select("a", "b", "text_a", "text_b").mapInArrow(
        _compare, "a binary, b binary, weight long, shared long, alike boolean, extras array<long>")


def _central_pairs(crowded: DataFrame, frequent: DataFrame) -> DataFrame:
    """(a, b, crowd): every text b with the centres a of its bands."""
    crowds = crowded.groupBy("node").agg(F.sum("n").alias("crowd"))
    rows = stored(crowded.join(crowds, "node").select("key", "node", "crowd"), "crowds")
    centres = rows.groupBy("key").agg(F.max(F.struct("crowd", "node")).alias("c")).select(
        "key", F.col("c.node").alias("a"), F.col("c.crowd").alias("crowd"))
    pairs = join_frequent(rows.select("key", F.col("node").alias("b")), centres, "key", frequent)
    return pairs.where("a <> b").select("a", "b", "crowd").distinct()


def _possible_pairs(found: DataFrame, labels: DataFrame) -> DataFrame:
    """(a, b, crowd): the pairs of different classes that had one centre and may still be alike.

    Of texts with sizes w and v, alike means an overlap of s = t / (1 + t) (w + v) or more, with the threshold t.
    If one shares o items with the centre, at least s - o must be among its n extras. So one of its rarest
    n - (s - o) + 1 extras is shared too, and the item of rank r matters for partners up to a certain size.
    """
    most = lambda overlap: (1 + SIMILARITY) / SIMILARITY * overlap - F.col("weight") + 1e-6
    rows = stored(found.join(labels.select(F.col("node").alias("b"), "component"), "b").select(
        F.col("a").alias("centre"), "b", "weight", "shared", "alike", "extras", F.col("component").alias("class")), "compared")
    partner = [F.col(c).alias(f"other_{c}") for c in ("b", "weight", "class")]
    items = rows.select("centre", "b", "weight", "shared", "alike", "class", F.size("extras").alias("n"), F.explode("extras").alias("item"))
    often = items.groupBy("centre", "item").agg(F.count("*").alias("often")).where("often > 1")
    items = stored(items.join(often, ["centre", "item"]), "shared-items")
    one = Window.partitionBy("centre", "b")
    rank = F.col("n") - F.count("*").over(one) + F.row_number().over(one.orderBy("often", "item"))
    asking = items.where("not alike").withColumn("most", most(F.col("shared") + F.col("n") + 1 - rank))
    by_item = asking.select("centre", "item", "b", "weight", "class", "most").join(
        items.select("centre", "item", *partner), ["centre", "item"])
    # Partners so small that the overlap with the centre alone may do; they are found by their size.
    step = lambda size: F.floor(F.log(F.greatest(size, F.lit(1.0))) / np.log(1.05))
    asking = rows.where("not alike").withColumn("most", most(F.col("shared"))).where(F.col("most") >= SIMILARITY * F.col("weight"))
    by_size = asking.select("centre", "b", "weight", "class", "most", F.explode(
        F.sequence(step(SIMILARITY * F.col("weight")), step(F.col("most")))).alias("size")).join(
        rows.where(most(F.col("shared")) >= SIMILARITY * F.col("weight")).select("centre", step(F.col("weight")).alias("size"), *partner),
        ["centre", "size"])
    possible = (F.col("other_weight") <= F.col("most")) & (F.col("class") != F.col("other_class")) & (
        F.least("weight", "other_weight") >= SIMILARITY * F.greatest("weight", "other_weight"))
    return by_item.drop("item").unionByName(by_size.drop("size")).where(possible).select(
        F.least("b", "other_b").alias("a"), F.greatest("b", "other_b").alias("b"), F.lit(0).alias("crowd")).distinct()


def _joined_classes(crowded: DataFrame, frequent: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, component) for all candidate texts."""
    found = stored(_compared(_central_pairs(crowded, frequent), texts), "central-pairs")
    labels = merged_components(texts.select("node", F.col("node").alias("component")), found.where("alike").select("a", "b"))
    more = _compared(_possible_pairs(found, labels), texts).where("alike").select("a", "b")
    return merged_components(labels, stored(more, "more-pairs"))


def _classes(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, node, class) for every row; node is the hash of its text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.unhex(F.md5(text)).alias("node"), text.alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("node", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType()))])
    signed = stored(rows.mapInArrow(_sign, schema), "signatures")
    distinct = stored(signed.groupBy("node").agg(F.first("bands").alias("bands")), "distinct-signatures")
    banded = distinct.select("node", F.explode("bands").alias("key"))
    shared = stored(banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared-bands")
    frequent = shared.where(F.col("n") > BANDS * distinct.count() / FREQUENT).select("key")
    crowded = stored(join_frequent(banded, shared, "key", frequent), "candidates")
    texts = rows.select("node", "text").join(crowded.select("node").distinct(), "node", "left_semi")
    texts = stored(texts.groupBy("node").agg(F.first("text").alias("text")), "candidate-texts")
    labels = _joined_classes(crowded, frequent, texts)
    return stored(signed.select("id", "node").join(labels, "node", "left").select(
        "id", "node", F.coalesce("component", "node").alias("class")), "classes")


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``class_id`` (the smallest id of its class) and ``class_size``.

    Two documents belong to one class if a chain of documents leads from one to
    the other in which neighbours have a weighted Jaccard similarity of at least
    0.8 over runs of five words. A text of one to four words is a single run.
    Equal texts always share a class; so do all texts without words that are equal,
    a null text counting as empty. Repeated rows and ids are kept; a null id stays
    null and is no class's id unless all of the class are null. Other columns are ignored.
    """
    classes = _classes(docs, id_column, text_column)
    named = classes.groupBy("class").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return classes.join(named, "class").select(F.col("id").alias(id_column), "class_id", "class_size")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: each class keeps its row of the smallest id.

    Among rows with one text and id, the smallest by the other columns stays, so
    all columns must be orderable. Columns, whatever their names, are returned as they came.
    """
    classes = _classes(docs, id_column, text_column)
    kept = classes.groupBy("class").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "node")).alias("k"))
    whole = F.struct(F.col(id_column).isNull().alias("last"), F.col(id_column).alias("id"), F.struct("*").alias("row"))
    rows = docs.select(F.unhex(F.md5(F.coalesce(F.col(text_column), F.lit("")))).alias("node"), whole.alias("doc"))
    return rows.join(kept.select("k.node"), "node", "left_semi").groupBy("node").agg(
        F.min("doc").alias("doc")).select("doc.row.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the whole ``documents`` table."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
