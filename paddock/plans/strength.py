"""Strength of drivers apart from their cars, from results against teammates only.

Teammates who both finish fight a duel. A driver of strength a beats one of strength b
with probability a / (a + b). The most likely strengths are those of a logistic regression
without intercept in which a duel has +1 for one driver and -1 for the other: its weights
are their logarithms. One duel won and one lost against an imaginary driver of strength 1
keep them finite and place all drivers on one scale.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.warehouse import Warehouse
from paddock.session import checkpoint_root


def duels(fact: DataFrame) -> DataFrame:
    """(winner, loser, duels): who beat which teammate how often. A team has few cars in a race."""
    cars = fact.where(~F.col("is_dnf")).select("race_sk", "team_sk", "driver_sk", "finish")
    other = cars.select("race_sk", "team_sk", F.col("driver_sk").alias("loser"), F.col("finish").alias("behind"))
    return cars.join(other, ["race_sk", "team_sk"]).where(F.col("finish") < F.col("behind")).groupBy(
        F.col("driver_sk").alias("winner"), "loser").agg(F.count(F.lit(1)).alias("duels"))


def driver_strength(wh: Warehouse) -> DataFrame:
    """Duels, wins and strength of every driver who fought a duel.

    Duels are counted per pair of drivers first, and each step of the fit reads only these
    counts. The fit holds one number per driver in memory.
    """
    checkpoint_root(wh.fact_result.sparkSession)
    fought = duels(wh.fact_result).checkpoint()
    sides = fought.select(F.col("winner").alias("driver_sk"), "duels", F.col("duels").alias("wins")).unionByName(
        fought.select(F.col("loser").alias("driver_sk"), "duels", F.lit(0).cast("bigint").alias("wins")))
    drivers = sides.groupBy("driver_sk").agg(F.sum("duels").alias("duels"), F.sum("wins").alias("wins")).checkpoint()
    names = wh.dim_driver.select("driver_sk", "driver_id", F.col("driver_name").alias("driver"))
    size = (drivers.agg(F.max("driver_sk")).first()[0] or 0) + 1

    signs = F.udf(lambda one, other=None: Vectors.sparse(
        size, {one: 1.0} if other is None else {one: 1.0, other: -1.0}), VectorUDT())
    weights = np.zeros(size)
    if not drivers.isEmpty():
        rows = fought.select(signs("winner", "loser").alias("features"), F.lit(1.0).alias("label"), F.col("duels").cast("double").alias("weight"))
        imaginary = drivers.select(signs("driver_sk").alias("features"), F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label"), F.lit(1.0).alias("weight"))
        fit = LogisticRegression(weightCol="weight", fitIntercept=False, standardization=False, maxIter=1000, tol=1e-12)
        weights = fit.fit(rows.unionByName(imaginary)).coefficients.toArray()

    @F.pandas_udf("double")
    def strength(driver_sk: pd.Series) -> pd.Series:
        return pd.Series(np.exp(weights[driver_sk.to_numpy()]))

    return drivers.join(names, "driver_sk").select("driver_id", "driver", "duels", "wins", strength("driver_sk").alias("strength"))
