"""When each season's drivers' title was decided."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.warehouse import Warehouse


def title_decided(wh: Warehouse) -> DataFrame:
    """Per season the round after which nobody could catch the leader any more, and the champion.

    A driver can still gain, in every later race, the most points that anyone took there.
    A driver's total holds until their next round, so each round is judged by its two
    highest totals. Seasons that end level at the top have neither round nor champion.
    """
    rows = wh.fact_result.select("season", "driver_sk", "race_sk", "points").join(
        wh.dim_race.select("race_sk", "round"), "race_sk")
    season = Window.partitionBy("season")
    races = rows.groupBy("season", "round", "race_sk").agg(F.max("points").alias("most"))
    later = season.orderBy(F.desc("round")).rowsBetween(Window.unboundedPreceding, -1)
    rounds = races.groupBy("season", "round").agg(F.sum("most").alias("most")).select(
        "season", "round", F.coalesce(F.sum("most").over(later), F.lit(0)).alias("open"),
        (F.row_number().over(season.orderBy(F.desc("round"))) - 1).alias("rounds_left"),
        F.count(F.lit(1)).over(season).cast("int").alias("rounds"), F.max("round").over(season).alias("last"))
    driver = Window.partitionBy("season", "driver_sk").orderBy("round")
    totals = rows.groupBy("season", "driver_sk", "round").agg(F.sum("points").alias("points")).select(
        "season", "driver_sk", "round", F.sum("points").over(driver).alias("total"), F.lead("round").over(driver).alias("next"))
    # One row per driver and round of the season, and so at most as many times the results as a calendar has rounds.
    standing = totals.withColumnRenamed("round", "since").join(rounds, "season").where(
        (F.col("round") >= F.col("since")) & (F.col("next").isNull() | (F.col("round") < F.col("next"))))
    place = F.row_number().over(Window.partitionBy("season", "round").orderBy(F.desc("total")))
    top = standing.withColumn("place", place).where("place <= 2").groupBy("season", "round").agg(
        F.first("open").alias("open"), F.first("rounds_left").alias("rounds_left"), F.first("rounds").alias("rounds"),
        F.first("last").alias("last"), F.max(F.when(F.col("place") == 1, F.struct("driver_sk", "total"))).alias("leader"),
        F.max(F.when(F.col("place") == 2, F.col("total"))).alias("second"))
    drivers = rows.groupBy("season").agg(F.count_distinct("driver_sk").alias("drivers"))
    # Drivers who have not started yet have no points.
    second = F.when(F.col("drivers") > 1, F.coalesce("second", F.lit(0)))
    judged = top.join(drivers, "season").withColumn("second", second).withColumn(
        "over", F.col("second").isNull() | (F.col("leader.total") > F.col("second") + F.col("open")))
    decided = judged.groupBy("season").agg(
        F.first("rounds").alias("rounds"), F.min(F.when(F.col("over"), F.struct("round", "rounds_left"))).alias("at"),
        F.max(F.when(F.col("round") == F.col("last"), F.struct("leader", "second"))).alias("end"))
    names = wh.dim_driver.select("driver_sk", "driver_id", F.col("driver_name").alias("driver"))
    champion = F.when(F.col("at").isNotNull(), F.col("end.leader.driver_sk")).alias("driver_sk")
    return decided.select("*", champion).join(names, "driver_sk", "left").select(
        "season", "rounds", F.col("at.round").alias("decided_round"), F.col("at.rounds_left").alias("rounds_left"), "driver_id", "driver",
        F.col("end.leader.total").cast("decimal(15,2)").alias("points"),
        (F.col("end.leader.total") - F.col("end.second")).cast("decimal(15,2)").alias("lead"))
