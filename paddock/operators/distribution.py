"""Distribution operators: equal-width histograms and exact percentiles.

Histogram bounds are scalar subqueries over the values, so the whole
histogram is one lazy plan; Catalyst merges the min and max subqueries into
one aggregation. Exact percentiles first count each distinct value (a
map-side combined aggregation), then interpolate over the counts, so their
memory grows with the number of distinct values, not with rows. Quantiles of a
whole column are selected instead, by narrowing the range of values that holds
each wanted rank; no task then holds more than one count per bin.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width bins over [min, max] of a numeric column.

    Bin i covers [lo + i w, lo + (i + 1) w) with w = (hi - lo) / bins; the
    last bin also holds hi. When min = max the range is widened to
    [min - 0.5, max + 0.5]. Every bin is returned, empty ones with count 0;
    no values gives no rows. Columns: bin, lower, upper, count.
    """
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    lo_raw = v.agg(F.min("v")).scalar()
    hi_raw = v.agg(F.max("v")).scalar()
    lo = F.when(lo_raw == hi_raw, lo_raw - F.lit(0.5)).otherwise(lo_raw)
    hi = F.when(lo_raw == hi_raw, hi_raw + F.lit(0.5)).otherwise(hi_raw)
    width = (hi - lo) / F.lit(float(bins))
    counts = (v.select(bin_index(F.col("v"), lo, hi, bins).alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    spark = values.sparkSession
    frame = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (lo + F.col("bin") * width).alias("lower"),
                    (lo + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .where(lo.isNotNull()))


def bin_index(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """The equal-width bin of a value in [lo, hi], with the maximum folded into the last bin.

    Dividing last keeps whole numbers on a bin's lower edge in that bin.
    """
    return F.least(F.floor((value - lo) * F.lit(float(bins)) / (hi - lo)).cast("int"), F.lit(bins - 1))


def exact_percentiles(values: DataFrame, column: str, probabilities: Sequence[float],
                      group_by: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated percentiles (closest ranks), per group or overall.

    Returns the group columns and ``p`` (array<double>, in the order asked).
    """
    keys = list(group_by)
    counted = (values.where(F.col(column).isNotNull())
               .groupBy(*keys, column).agg(F.count(F.lit(1)).alias("_n")))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return counted.groupBy(*keys).agg(
        F.percentile(F.col(column), probs, F.col("_n")).alias("p"))


def exact_quantiles(values: DataFrame, column: str, probabilities: Sequence[float],
                    weight: str | None = None, bins: int = 4096) -> list[float | None]:
    """Linearly interpolated quantiles (closest ranks) of a numeric column, in the order asked.

    Every pass counts the values in equal bins of the ranges that still hold a wanted rank
    and keeps the smallest and largest value of each bin, so a range narrows to one value
    within a few passes, whatever the number of distinct values. A row counts ``weight``
    times. Without values all quantiles are None.
    """
    rows = values.select(F.col(column).cast("double").alias("v"),
                         (F.col(weight) if weight else F.lit(1)).cast("long").alias("n")).where(F.col("v").isNotNull())
    total, low, high = rows.agg(F.sum("n"), F.min("v"), F.max("v")).first()
    if not total:
        return [None] * len(probabilities)
    places = [(total - 1) * p for p in probabilities]
    # For each wanted rank the range of values that it lies in and the number of smaller values.
    wanted = {rank: (low, high, 0) for place in places for rank in (math.floor(place), math.ceil(place))}
    while open_ranges := sorted({r for r in wanted.values() if r[0] < r[1]}):
        part, place = F.lit(None).cast("int"), F.lit(None).cast("int")
        for i, (lo, hi, _) in enumerate(open_ranges):
            inside = F.col("v").between(lo, hi)
            part = F.when(inside, i).otherwise(part)
            place = F.when(inside, bin_index(F.col("v"), F.lit(lo), F.lit(hi), bins)).otherwise(place)
        found = rows.select(part.alias("part"), place.alias("bin"), "v", "n").where(F.col("part").isNotNull()).groupBy(
            "part", "bin").agg(F.sum("n").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("part", "bin").collect()
        for rank, (lo, hi, before) in wanted.items():
            if lo < hi:
                own = open_ranges.index((lo, hi, before))
                for row in (r for r in found if r.part == own):
                    if rank < before + row.n:
                        wanted[rank] = (row.lo, row.hi, before)
                        break
                    before += row.n
    below, above = ([wanted[f(place)][0] for place in places] for f in (math.floor, math.ceil))
    return [a if a == b else (math.ceil(place) - place) * a + (place - math.floor(place)) * b
            for place, a, b in zip(places, below, above)]
