"""Where race winners start, per circuit.

Percentiles are exact: winners are counted per (circuit, grid slot) first,
so the percentile state of a circuit holds one entry per distinct slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.numeric import round_percent
from paddock.plans.warehouse import Warehouse

GRID_COLUMNS = ["circuit", "country", "winners", "median_grid", "p25_grid", "p75_grid",
                "pct_pole", "best_grid", "worst_grid"]


def _winning_slots(wh: Warehouse, by: list[str], min_winners: int) -> DataFrame:
    """Winners from a real grid slot per circuit, as told apart by the columns ``by``."""
    winners = (wh.fact_result.where((F.col("finish") == 1) & (F.col("grid") > 0))
               .select("circuit_sk", "grid")
               .join(F.broadcast(wh.dim_circuit.select(
                   "circuit_sk", F.col("circuit_name").alias("circuit"), "country", "latitude", "longitude")),
                   "circuit_sk"))
    per_slot = winners.groupBy(*by, "grid").agg(F.count(F.lit(1)).alias("_n"))
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    stats = (per_slot.groupBy(*by)
             .agg(F.sum("_n").alias("winners"),
                  F.percentile(F.col("grid"), probs, F.col("_n")).alias("_q"),
                  F.sum(F.when(F.col("grid") == 1, F.col("_n")).otherwise(0)).alias("_pole"),
                  F.min("grid").alias("best_grid"), F.max("grid").alias("worst_grid"))
             .where(F.col("winners") >= min_winners))
    return (stats.select(
        *by, F.col("winners").cast("bigint"),
        F.col("_q")[1].alias("median_grid"), F.col("_q")[0].alias("p25_grid"),
        F.col("_q")[2].alias("p75_grid"),
        round_percent(F.col("_pole"), F.col("winners")).alias("pct_pole"),
        F.col("best_grid").cast("smallint"), F.col("worst_grid").cast("smallint")))


def circuit_winner_grid(wh: Warehouse, min_winners: int = 5) -> DataFrame:
    """Per (circuit name, country) with at least ``min_winners`` winners from a real grid slot."""
    return _winning_slots(wh, ["circuit", "country"], min_winners).orderBy("median_grid", "circuit", "country")


def circuit_winner_map(wh: Warehouse, min_winners: int = 5) -> DataFrame:
    """The same figures with coordinates, for a map; circuits of one name at two places stay apart."""
    return _winning_slots(wh, ["circuit", "country", "latitude", "longitude"], min_winners).drop("best_grid")


def circuit_extremes(wh: Warehouse, n: int = 15, mode: str = "lowest") -> DataFrame:
    """The n circuits with the lowest or highest median winning grid, or both ends."""
    if not 5 <= n <= 30:
        raise ValueError("n must be between 5 and 30")
    if mode not in ("lowest", "highest", "both"):
        raise ValueError("mode must be 'lowest', 'highest' or 'both'")
    grid = circuit_winner_grid(wh)
    tiebreak = [F.col("circuit").asc_nulls_last(), F.col("country").asc_nulls_last()]
    lowest = grid.orderBy(F.col("median_grid").asc(), *tiebreak).limit(n)
    highest = grid.orderBy(F.col("median_grid").desc(), *tiebreak).limit(n)
    picked = {"lowest": lowest, "highest": highest,
              "both": lowest.unionByName(highest).distinct()}[mode]
    return picked.orderBy("median_grid", "circuit", "country").select(*GRID_COLUMNS)
