"""Pit-stop analysis over the fact.

Pit records start in a known season (``from_season``), so every query here
filters on it first; on a fact stored partitioned by season that filter
prunes whole partitions. The gain-by-stops and win-rate-by-grid figures are
rounded like the dashboard they come from: the mean as a double, then
``rint`` (ties to even) at one decimal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.labels import NO_STOP_DATA, stop_strategy
from paddock.functions.numeric import round_half_even, round_percent, round_ratio
from paddock.operators.relational import filter_in_optional
from paddock.plans.warehouse import Warehouse

PIT_DATA_FROM = 1994


def pit_stop_entries(wh: Warehouse, from_season: int = PIT_DATA_FROM,
                     eras: Sequence[str] = ()) -> DataFrame:
    """Entries with recorded stops and a real grid slot since pit records began."""
    fact = wh.fact_result.where((F.col("season") >= F.lit(from_season)) & (F.col("stops") > 0)
                                & (F.col("grid") > 0))
    rows = (fact.select("team_sk", "circuit_sk", "race_sk", "stops", "grid", "finish", "gain",
                        "points", "is_dnf", "season")
            .join(wh.dim_team.select("team_sk", F.col("team_name").alias("team")), "team_sk")
            .join(F.broadcast(wh.dim_circuit.select(
                "circuit_sk", F.col("circuit_name").alias("circuit"))), "circuit_sk")
            .join(wh.dim_race.select("race_sk", "race_era"), "race_sk"))
    rows = filter_in_optional(rows, "race_era", eras)
    return rows.select("stops", "grid", "finish", "gain", "points", "is_dnf", "team", "circuit",
                       "season", "race_era")


def gain_by_stop_count(wh: Warehouse, from_season: int = PIT_DATA_FROM,
                       eras: Sequence[str] = (), max_stops: int = 5,
                       min_entries: int = 50) -> DataFrame:
    """Mean places gained per number of stops, for stop counts with enough entries."""
    rows = pit_stop_entries(wh, from_season, eras).where(F.col("stops") <= max_stops)
    return (rows.groupBy("stops")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.avg(F.col("gain").cast("double")).alias("_gain"),
                 F.avg(F.col("finish").cast("double")).alias("mean_finish"))
            .where(F.col("entries") >= min_entries)
            .select("stops", "entries", round_half_even(F.col("_gain")).alias("avg_gain"),
                    "mean_finish")
            .orderBy("stops"))


def win_rate_by_grid_modern(wh: Warehouse, from_season: int = PIT_DATA_FROM,
                            eras: Sequence[str] = (), max_grid: int = 10,
                            min_entries: int = 30) -> DataFrame:
    """Share of wins from each of the first grid slots in the pit-stop era."""
    rows = pit_stop_entries(wh, from_season, eras).where(F.col("grid") <= max_grid)
    return (rows.groupBy("grid")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.count_if(F.col("finish") == 1).alias("_wins"))
            .where(F.col("entries") >= min_entries)
            .select("grid", "entries",
                    round_half_even(F.lit(100.0) * F.col("_wins") / F.col("entries")).alias("pct_win"))
            .orderBy("grid"))


def stop_strategy_by_era(wh: Warehouse, from_season: int = PIT_DATA_FROM,
                         eras: Sequence[str] = (), min_entries: int = 30) -> DataFrame:
    """Results by strategy (one, two, three, four or more stops) and race era; no grid filter."""
    fact = wh.fact_result.where((F.col("season") >= F.lit(from_season)) & (F.col("stops") > 0)
                                & F.col("finish").isNotNull())
    rows = (fact.select("race_sk", "stops", "finish", "gain", "is_dnf")
            .join(wh.dim_race.select("race_sk", "race_era"), "race_sk")
            .withColumn("strategy", stop_strategy(F.col("stops")))
            .where(F.col("strategy") != F.lit(NO_STOP_DATA)))
    grouped = (rows.groupBy("race_era", "strategy")
               .agg(F.count(F.lit(1)).alias("total"),
                    F.sum("finish").alias("_finish_sum"), F.count("finish").alias("_finish_n"),
                    F.sum("gain").alias("_gain_sum"), F.count("gain").alias("_gain_n"),
                    F.count_if(F.col("finish") == 1).alias("_wins"),
                    F.count_if(F.col("finish") <= 3).alias("_podiums"),
                    F.count_if(F.col("is_dnf")).alias("_dnfs"))
               .where(F.col("total") >= min_entries))
    out = grouped.select(
        "race_era", "strategy", "total",
        round_ratio(F.col("_finish_sum"), F.col("_finish_n"), 1, 4).alias("avg_finish"),
        round_ratio(F.col("_gain_sum"), F.col("_gain_n"), 1, 4).alias("avg_gain"),
        round_percent(F.col("_wins"), F.col("total")).alias("pct_win"),
        round_percent(F.col("_podiums"), F.col("total")).alias("pct_podium"),
        round_percent(F.col("_dnfs"), F.col("total")).alias("pct_dnf"))
    return filter_in_optional(out, "race_era", eras).orderBy("race_era", "strategy")


def first_stops(wh: Warehouse, pit_stops: DataFrame, from_season: int = PIT_DATA_FROM) -> DataFrame:
    """The entries of ``pit_stop_entries`` by their keys, with the lap of their first stop
    (``first_lap``) and the most laps that anyone completed in their race (``race_laps``)."""
    fact = wh.fact_result.where(F.col("season") >= F.lit(from_season))
    entries = fact.where((F.col("stops") > 0) & (F.col("grid") > 0)).select(
        "driver_sk", "team_sk", "circuit_sk", "race_sk", "grid", "stops", "finish", "gain")
    laps = pit_stops.groupBy("raceId", "driverId").agg(F.min("lap").alias("first_lap"))
    lengths = fact.groupBy("race_sk").agg(F.max("laps").alias("race_laps"))
    return (entries
            .join(wh.dim_race.select("race_sk", "race_era", F.col("race_id").alias("raceId")), "race_sk")
            .join(wh.dim_driver.select("driver_sk", F.col("driver_id").alias("driverId")), "driver_sk")
            .join(laps, ["raceId", "driverId"]).join(lengths, "race_sk"))


def pit_window_by_circuit(wh: Warehouse, pit_stops: DataFrame, from_season: int = PIT_DATA_FROM,
                          min_entries: int = 5) -> DataFrame:
    """Places gained at each circuit by the tenth of the race in which the first stop was made.

    ``best`` marks a circuit's windows with the highest rounded mean gain. The median lap
    comes from counts per lap, so its state is as small as a race is long.
    """
    laps = F.col("race_laps").cast("int")
    tenth = F.when(laps > 0, F.ceil(F.lit(10) * F.col("first_lap") / laps)).otherwise(10)
    by_lap = (first_stops(wh, pit_stops, from_season)
              .withColumn("window", F.greatest(F.lit(1), F.least(F.lit(10), tenth)).cast("int"))
              .groupBy("circuit_sk", "window", "first_lap")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("gain").alias("_gain"), F.count("gain").alias("_gains"),
                   F.sum("finish").alias("_finish"), F.count("finish").alias("_finishes")))
    windows = by_lap.groupBy("circuit_sk", "window").agg(
        F.sum("_n").alias("entries"), F.percentile("first_lap", F.lit(0.5), F.col("_n")).alias("median_lap"),
        *[F.sum(c).alias(c) for c in ("_gain", "_gains", "_finish", "_finishes")]).where(F.col("entries") >= min_entries)
    gain = round_ratio(F.col("_gain"), F.col("_gains"), 2, 6)
    circuits = F.broadcast(wh.dim_circuit.select("circuit_sk", "circuit_id", F.col("circuit_name").alias("circuit")))
    best = F.col("avg_gain") == F.max("avg_gain").over(Window.partitionBy("circuit_id"))
    return windows.withColumn("avg_gain", gain).join(circuits, "circuit_sk").select(
        "circuit_id", "circuit", "window", "entries", "median_lap", "avg_gain",
        round_ratio(F.col("_finish"), F.col("_finishes"), 1, 4).alias("avg_finish"),
        F.coalesce(best, F.lit(False)).alias("best"))
