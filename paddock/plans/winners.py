"""Age of race winners per season.

Ages are completed years at the race date (paddock.functions.numeric).
The change from the previous season is a window over the aggregated
season rows, which number one per season, after the per-season
aggregation has reduced the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import completed_years, round_ratio
from paddock.operators.relational import filter_in_optional
from paddock.plans.warehouse import Warehouse


def winner_age_by_season(wh: Warehouse, eras: Sequence[str] = ()) -> DataFrame:
    """Wins and mean / min / max / median winner age per (race era, season)."""
    winners = (wh.fact_result.where(F.col("finish") == 1).select("driver_sk", "race_sk", "season")
               .join(wh.dim_driver.where(F.col("birth_date").isNotNull())
                     .select("driver_sk", "birth_date"), "driver_sk")
               .join(wh.dim_race.where(F.col("race_date").isNotNull())
                     .select("race_sk", "race_date", "race_era"), "race_sk")
               .select("race_era", "season",
                       completed_years(F.col("birth_date"), F.col("race_date")).alias("age")))
    per_age = winners.groupBy("race_era", "season", "age").agg(F.count(F.lit(1)).alias("_n"))
    seasons = (per_age.groupBy("race_era", "season")
               .agg(F.sum("_n").alias("wins"),
                    F.sum(F.col("age") * F.col("_n")).alias("_age_sum"),
                    F.min("age").alias("min_age"), F.max("age").alias("max_age"),
                    F.percentile(F.col("age"), F.lit(0.5), F.col("_n")).alias("median_age"))
               .select("race_era", "season", F.col("wins").cast("bigint"),
                       round_ratio(F.col("_age_sum"), F.col("wins"), 1, 4).alias("avg_age"),
                       F.col("min_age").cast("int"), F.col("max_age").cast("int"),
                       F.col("median_age").cast("double")))
    # One row per season: the window runs over the aggregated rows.
    by_season = Window.orderBy("season", "race_era")
    with_change = seasons.withColumn(
        "change", (F.col("avg_age") - F.lag("avg_age").over(by_season)).cast("decimal(5,1)"))
    return (filter_in_optional(with_change, "race_era", eras)
            .orderBy("season", "race_era")
            .select("race_era", "season", "wins", "avg_age", "min_age", "max_age",
                    "median_age", "change"))


def winner_age_overall(wh: Warehouse, eras: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean of the per-season rounded mean ages, after the era filter."""
    seasons = winner_age_by_season(wh, eras)
    return seasons.agg(F.count(F.lit(1)).cast("bigint").alias("seasons"),
                       F.avg(F.col("avg_age").cast("double")).alias("mean_age"))
