"""Each entry's chance of winning, from what is known at the start of the race.

The chance starts from the share of wins of its grid slot, is multiplied by how much more
often than their slots suggest the driver and then the team have won, and is scaled to
one winner per race. All of this is learned from seasons before the forecast ones. The
factors of drivers and teams with few races stay near 1.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

#: Wins as expected that every driver and team is credited with before their own count.
PRIOR_WINS = 5.0


def _scaled(weight: Column) -> Column:
    """Chances in proportion to ``weight`` that sum to 1 within a race; equal ones if all weights are 0."""
    race = Window.partitionBy("race_sk")
    total = F.sum(weight).over(race)
    return F.when(total > 0, weight / total).otherwise(1.0 / F.count(F.lit(1)).over(race))


def _factors(rows: DataFrame, key: str) -> DataFrame:
    """Wins against the sum of ``chance``, per driver or team, drawn towards 1."""
    return rows.groupBy(key).agg(((F.count_if("won") + PRIOR_WINS) / (F.sum("chance") + PRIOR_WINS)).alias("factor"))


def _with_factor(rows: DataFrame, factors: DataFrame, key: str) -> DataFrame:
    known = rows.join(factors, key, "left")
    return known.withColumn("chance", _scaled(F.col("chance") * F.coalesce("factor", F.lit(1.0)))).drop("factor")


def chances(fact: DataFrame, split: int) -> DataFrame:
    """The entries of seasons from ``split`` on with ``chance`` and ``plain``, the chance by grid slot alone."""
    rows = fact.select("season", "race_sk", "driver_sk", "team_sk", F.coalesce("grid", F.lit(-1)).alias("slot"),
                       F.coalesce(F.col("finish") == 1, F.lit(False)).alias("won"))
    past = rows.where(F.col("season") < split)
    slots = past.groupBy("slot").agg((F.count_if("won") / F.count(F.lit(1))).alias("share"))
    learned = past.join(slots, "slot").withColumn("chance", _scaled(F.col("share")))
    drivers = _factors(learned, "driver_sk")
    teams = _factors(_with_factor(learned, drivers, "driver_sk"), "team_sk")
    known = rows.where(F.col("season") >= split).join(slots, "slot", "left").withColumn(
        "plain", _scaled(F.coalesce("share", F.lit(0.0)))).withColumn("chance", F.col("plain"))
    return _with_factor(_with_factor(known, drivers, "driver_sk"), teams, "team_sk")


def forecast_errors(rows: DataFrame) -> tuple[float | None, float | None]:
    """Mean over races of the summed squared errors of ``chance`` and of ``plain``."""
    won = F.col("won").cast("double")
    return tuple(rows.groupBy("race_sk").agg(*[F.sum((F.col(c) - won) ** 2).alias(c) for c in ("chance", "plain")]).agg(
        F.avg("chance"), F.avg("plain")).first())


def win_forecast(wh: Warehouse, split: int = 2020) -> DataFrame:
    """Chance of winning of every entry from season ``split`` on; the errors of this forecast and of one by grid slot are logged."""
    rows = chances(wh.fact_result, split)
    log.info("mean squared error per race: forecast %s, by grid slot alone %s", *forecast_errors(rows))
    return rows.join(wh.dim_race.select("race_sk", "race_id"), "race_sk").join(
        wh.dim_driver.select("driver_sk", "driver_id"), "driver_sk").select(
        "season", "race_id", "driver_id", F.col("chance").alias("win_probability"), "won")
