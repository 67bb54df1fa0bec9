"""Dense surrogate keys 1..N in natural-key order, without a single-task window.

A plain ``row_number() OVER (ORDER BY key)`` moves every row into one task.
Instead the key range is cut into buckets at approximate quantiles, rows are
numbered inside their bucket (one window partition per bucket), and each
bucket adds the number of rows in all lower buckets. Only the bucket
boundaries (one number per bucket) reach the driver, and the per-bucket
offsets are one array with an entry per bucket, computed once as a scalar
subquery.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket_of(value: Column, bounds: list[float]) -> Column:
    """Index of the range a value falls in, by binary search over sorted bounds.

    Bucket i holds bounds[i-1] < value <= bounds[i]; NULL values go to the last bucket.
    """
    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value <= F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))
    return build(0, len(bounds))


def dense_key(df: DataFrame, order_by: str, key_name: str, buckets: int | None = None,
              tiebreak: list[str] | None = None, relative_error: float | None = None) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..N by ascending ``order_by``.

    Rows with an equal ``order_by`` get consecutive numbers, ordered by
    ``tiebreak`` columns. ``buckets`` defaults to the shuffle partition count.
    One small job computes the bucket boundaries.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    buckets = max(1, buckets)
    probabilities = [i / buckets for i in range(1, buckets)]
    bounds: list[float] = []
    if probabilities:
        err = relative_error if relative_error is not None else 1.0 / (4 * buckets)
        bounds = sorted(set(df.approxQuantile(order_by, probabilities, err)))
    order_cols = [F.col(order_by).asc_nulls_last()] + [F.col(c).asc_nulls_last()
                                                        for c in (tiebreak or [])]
    tagged = df.withColumn("_bucket", _bucket_of(F.col(order_by), bounds))
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # offsets[i] = rows in buckets below i: a prefix sum over one array of
    # (bucket, size) pairs, one entry per bucket, evaluated once.
    last = len(bounds)
    offsets = sizes.agg(F.collect_list(F.struct("_bucket", "_size")).alias("_s")).select(
        F.transform(F.sequence(F.lit(0), F.lit(last)), lambda i: F.aggregate(
            F.filter(F.col("_s"), lambda x: x["_bucket"] < i),
            F.lit(0).cast("long"), lambda acc, x: acc + x["_size"])).alias("_o")).scalar()
    numbered = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_cols)))
    return (numbered
            .withColumn(key_name, (F.element_at(offsets, F.col("_bucket") + 1)
                                   + F.col("_local")).cast("int"))
            .drop("_bucket", "_local"))


def continued_key(stored: DataFrame) -> Callable[[DataFrame, str, str], DataFrame]:
    """A numbering that keeps the keys of ``stored`` rows and continues after the highest.

    Rows whose natural key is stored keep its surrogate key, whatever other ids arrive;
    the others are numbered by ascending natural key from the highest stored key on.
    """
    def numbering(df: DataFrame, order_by: str, key_name: str) -> DataFrame:
        known = stored.select(order_by, key_name)
        highest = known.agg(F.max(key_name)).first()[0] or 0
        new = dense_key(df.join(known, order_by, "left_anti"), order_by, key_name)
        return df.join(known, order_by).unionByName(
            new.withColumn(key_name, (F.col(key_name) + F.lit(highest)).cast("int")))
    return numbering
