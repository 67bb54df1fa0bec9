"""Headline numbers of the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.relational import one_row
from paddock.plans.warehouse import Warehouse

KEYS = [("drivers", "driver_sk"), ("teams", "team_sk"), ("races", "race_sk"),
        ("circuits", "circuit_sk")]


def warehouse_kpis(wh: Warehouse) -> DataFrame:
    """Distinct drivers, teams, races and circuits with results; first and last year.

    Each distinct count is its own scalar subquery over one fact column, so
    every scan reads a single column and deduplicates map-side.
    """
    spark = wh.fact_result.sparkSession
    counts = {name: wh.fact_result.select(key).distinct().agg(F.count(F.lit(1))).scalar()
              .cast("bigint") for name, key in KEYS}
    years = wh.dim_race.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    return one_row(spark, **counts,
                   first_year=years.select("first_year").scalar().cast("smallint"),
                   last_year=years.select("last_year").scalar().cast("smallint"))


SKETCH_BITS = 14  # relative error about 0.8%


def season_sketches(fact: DataFrame) -> DataFrame:
    """One row per season with a mergeable distinct-count sketch of each key.

    Sketches have a fixed size, so stored ones stand in for the season's rows.
    """
    return fact.groupBy("season").agg(*[F.hll_sketch_agg(key, F.lit(SKETCH_BITS)).alias(name) for name, key in KEYS])


def updated_sketches(stored: DataFrame, fact: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """``stored`` sketches with those of ``seasons`` taken anew; of a fact partitioned by season
    only these partitions are read."""
    listed = F.col("season").isin(list(seasons))
    return stored.where(~listed).unionByName(season_sketches(fact.where(listed)))


def warehouse_kpis_approx(sketches: DataFrame, dim_race: DataFrame) -> DataFrame:
    """The same headline numbers with distinct counts estimated from season sketches."""
    years = dim_race.agg(F.min("year").cast("smallint").alias("first_year"), F.max("year").cast("smallint").alias("last_year"))
    counts = sketches.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(name)), F.lit(0)).cast("bigint").alias(name)
                            for name, _ in KEYS])
    return one_row(sketches.sparkSession, **{name: counts.select(name).scalar() for name, _ in KEYS},
                   **{name: years.select(name).scalar() for name in years.columns})
