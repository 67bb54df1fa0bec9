"""Dominance of drivers and constructors per race era, across scoring systems.

Every race weighs 100: an entry's normalised points are its share of all points
awarded in the race, so a win counts alike whether it was worth 8 points or 25.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import round_quotient
from paddock.plans.warehouse import Warehouse


def race_shares(fact: DataFrame) -> DataFrame:
    """``fact`` with ``share``, 100 x points / all points of the race, exact to 6 places; 0 in a race without points."""
    race = F.sum("points").over(Window.partitionBy("race_sk"))
    share = round_quotient(F.col("points") * 100, F.col("_race"), 6, 9)
    return fact.withColumn("_race", race).withColumn(
        "share", F.coalesce(share, F.lit(0).cast("decimal(9,6)"))).drop("_race")


def era_dominance(wh: Warehouse) -> DataFrame:
    """Entries, wins, points and normalised points per era, for every driver and every
    constructor, with the share of the era's normalised points and the rank by them.

    Sums are taken by key before names are joined, and each era is ranked over one row
    per driver or constructor.
    """
    rows = race_shares(wh.fact_result.select("driver_sk", "team_sk", "race_sk", "finish", "points")).join(
        wh.dim_race.select("race_sk", "race_era"), "race_sk")

    def of_kind(kind: str, key: str, names: DataFrame) -> DataFrame:
        sums = rows.groupBy("race_era", key).agg(
            F.count(F.lit(1)).alias("entries"), F.count_if(F.col("finish") == 1).alias("wins"),
            F.sum("points").cast("decimal(15,2)").alias("points"),
            F.sum("share").cast("decimal(20,6)").alias("normalised"))
        return sums.join(names, key).select("race_era", F.lit(kind).alias("kind"), "id", "name", "entries", "wins",
                                            "points", "normalised")

    both = of_kind("driver", "driver_sk", wh.dim_driver.select(
        "driver_sk", F.col("driver_id").alias("id"), F.col("driver_name").alias("name"))).unionByName(
        of_kind("constructor", "team_sk", wh.dim_team.select(
            "team_sk", F.col("team_id").alias("id"), F.col("team_name").alias("name"))))
    era = Window.partitionBy("race_era", "kind")
    total = F.sum("normalised").over(era)
    return both.withColumn("_total", total).select(
        *both.columns, round_quotient(F.col("normalised") * 100, F.col("_total"), 2, 15).alias("era_pct"),
        F.rank().over(era.orderBy(F.desc("normalised"))).alias("rank"))
