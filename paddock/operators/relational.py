"""Reusable relational operators: optional filters, child counts, orphans,
first/last row per key, and one-row combinations of scalar results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def filter_in_optional(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``; an empty list keeps every row.

    A non-empty list drops NULLs, as ``IN`` does.
    """
    if not values:
        return df
    return df.where(F.col(column).isin(list(values)))


def child_counts(parent: DataFrame, child: DataFrame | None, keys: list[str],
                 name: str) -> DataFrame:
    """Attach to ``parent`` the number of ``child`` rows per key, 0 when there are none.

    The child side is aggregated before the join, so the join sees one row
    per key however many child rows there are.
    """
    if child is None:
        return parent.withColumn(name, F.lit(0).cast("bigint"))
    counts = child.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return (parent.join(counts, keys, "left")
            .withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint")))


def pick_per_key(df: DataFrame, keys: list[str], order_col: str, last: bool = False) -> DataFrame:
    """One row per key: the row with the lowest (or, with ``last``, highest) ``order_col``.

    A grouped ``min``/``max`` over a struct led by the order column, so it
    combines map-side and a hot key never gathers its rows in one place.
    Rows that tie on the order column are full copies in the sources this
    is used on; any one is kept.
    """
    others = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col), *[F.col(c) for c in others])
    agg = F.max(packed) if last else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in [order_col] + others])
            .select(*df.columns))


def one_row(spark: SparkSession, **columns: Column) -> DataFrame:
    """A single row holding scalar results (typically scalar subqueries)."""
    return spark.range(1).select(*[col.alias(name) for name, col in columns.items()])
