"""Places won on the track and by pit stops, from lap positions.

A lap or stop that was delivered several times counts once. Laps are matched per race,
driver and lap, so no task gathers the laps of a whole race or driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.numeric import round_percent, round_ratio

ENTRY = ["raceId", "driverId"]


def _positions(lap_times: DataFrame) -> DataFrame:
    return lap_times.groupBy(*ENTRY, "lap").agg(F.min("position").alias("position"))


def _circuits(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """raceId -> circuit_id and circuit, null if the circuit is unknown."""
    names = circuits.select("circuitId", F.col("name").alias("circuit"))
    return races.select("raceId", "circuitId").join(F.broadcast(names), "circuitId", "left").withColumnRenamed("circuitId", "circuit_id")


def passes_by_race(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """(raceId, passes): how often a driver went from behind another to ahead of them within a lap,
    when neither stopped on that lap or the one before."""
    laps = _positions(lap_times)
    driver = Window.partitionBy(*ENTRY).orderBy("lap")
    moves = laps.withColumn("before", F.when(F.lag("lap").over(driver) == F.col("lap") - 1, F.lag("position").over(driver)))
    stopped = pit_stops.select(*ENTRY, F.explode(F.array("lap", F.col("lap") + 1)).alias("lap")).distinct()
    moves = moves.where(F.col("before").isNotNull()).join(stopped, [*ENTRY, "lap"], "left_anti")
    # One array per lap, as long as the field at most; pairs are counted inside it.
    cars = moves.groupBy("raceId", "lap").agg(F.collect_list(F.struct("before", F.col("position").alias("after"))).alias("cars"))
    passed = F.expr("aggregate(cars, 0L, (n, a) -> n + size(filter(cars, b -> b.before < a.before AND b.after > a.after)))")
    return cars.groupBy("raceId").agg(F.sum(passed).alias("passes"))


def overtakes_by_circuit(lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Passes on the track per race at each circuit, over the races with both laps and stops recorded."""
    recorded = _circuits(races, circuits).join(lap_times.select("raceId").distinct(), "raceId", "left_semi").join(
        pit_stops.select("raceId").distinct(), "raceId", "left_semi")
    counted = recorded.join(passes_by_race(lap_times, pit_stops), "raceId", "left").groupBy("circuit_id").agg(
        F.first("circuit").alias("circuit"), F.count(F.lit(1)).alias("races"), F.coalesce(F.sum("passes"), F.lit(0)).alias("passes"))
    return counted.withColumn("per_race", round_ratio(F.col("passes"), F.col("races"), 1, 10)).select(
        "*", F.rank().over(Window.orderBy(F.desc("per_race"))).alias("rank"))  # one row per circuit


def undercut_attempts(lap_times: DataFrame, pit_stops: DataFrame, window: int = 5) -> DataFrame:
    """(raceId, won) per attempt to win the place of the car directly ahead by stopping first.

    The car ahead stops within ``window`` laps; neither stops again until the lap after that,
    on which the order tells whether the attempt succeeded.
    """
    laps = _positions(lap_times)
    driver = Window.partitionBy(*ENTRY).orderBy("lap")
    stops = pit_stops.select(*ENTRY, "lap").distinct().select(
        *ENTRY, "lap", F.lag("lap").over(driver).alias("last"), F.lead("lap").over(driver).alias("next"))
    first = stops.select("raceId", F.col("driverId").alias("a"), F.col("lap").alias("stop_a"), F.col("next").alias("next_a"))
    second = stops.select("raceId", F.col("driverId").alias("b"), F.col("lap").alias("stop_b"), F.col("last").alias("last_b"), F.col("next").alias("next_b"))
    behind = first.join(laps.select("raceId", F.col("driverId").alias("a"), (F.col("lap") + 1).alias("stop_a"), "position"),
                        ["raceId", "a", "stop_a"])
    ahead = laps.select("raceId", F.col("driverId").alias("b"), (F.col("lap") + 1).alias("stop_a"), (F.col("position") + 1).alias("position"))
    pairs = behind.join(ahead, ["raceId", "stop_a", "position"]).join(second, ["raceId", "b"]).where(
        (F.col("stop_b") > F.col("stop_a")) & (F.col("stop_b") <= F.col("stop_a") + window)
        & (F.col("last_b").isNull() | (F.col("last_b") < F.col("stop_a")))
        & (F.col("next_b").isNull() | (F.col("next_b") > F.col("stop_b") + 1))
        & (F.col("next_a").isNull() | (F.col("next_a") > F.col("stop_b") + 1)))
    after = [laps.select("raceId", F.col("driverId").alias(c), (F.col("lap") - 1).alias("stop_b"), F.col("position").alias(f"end_{c}"))
             for c in ("a", "b")]
    return pairs.join(after[0], ["raceId", "a", "stop_b"]).join(after[1], ["raceId", "b", "stop_b"]).select(
        "raceId", (F.col("end_a") < F.col("end_b")).alias("won"))


def undercut_by_circuit(lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame, circuits: DataFrame,
                        window: int = 5) -> DataFrame:
    """Attempts to win a place by stopping first, and how many succeed, at each circuit."""
    counted = undercut_attempts(lap_times, pit_stops, window).join(_circuits(races, circuits), "raceId").groupBy("circuit_id").agg(
        F.first("circuit").alias("circuit"), F.count(F.lit(1)).alias("attempts"), F.count_if("won").alias("successes"))
    return counted.withColumn("pct_success", round_percent(F.col("successes"), F.col("attempts")))
