"""Joins of many rows with one row per key, when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is frequent if it has more than one in this many rows; so there are fewer frequent keys than this.
FREQUENT = 10_000


def join_frequent(rows: DataFrame, found: DataFrame, key: str, frequent: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``found``, which has at most one row per ``key``, given the fewer than FREQUENT frequent keys.

    The rows of these keys stay where they are and meet a broadcast; only the others are shuffled by key.
    """
    near = found.join(F.broadcast(frequent), key, "left_semi")
    often = rows.join(F.broadcast(frequent), key, "left_semi").join(F.broadcast(near), key, how)
    return often.unionByName(rows.join(F.broadcast(frequent), key, "left_anti").join(found, key, how))


def look_up(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``found``, which has at most one row per ``key``.

    Frequent keys are counted first, so ``rows`` is read several times and should be a
    stored table. Rows with a null key are kept and find nothing.
    """
    filled = rows.where(F.col(key).isNotNull())
    frequent = filled.groupBy(key).count().where(F.col("count") > rows.count() / FREQUENT).select(key)
    return join_frequent(filled, found, key, frequent, "left").unionByName(
        rows.where(F.col(key).isNull()), allowMissingColumns=True)
