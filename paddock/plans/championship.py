"""Drivers' championship: running points per driver name, round by round.

Drivers who share a name form one series (their points add up), ordered by
round, then race id, then driver key so the running total is deterministic.

A driver who enters every race would put a whole season in one window
partition, so each series is cut into blocks of ``BLOCK_RACE_IDS``
consecutive race ids within a round. The fact holds one row per driver per
race, so a block holds at most that many rows per driver of the name. The
running total and the change are computed inside each block and completed
by a prefix sum over the block totals (one row per block). The rank among
all entries of the same season and round then uses ``rank <= top``, which
Spark applies per task before the shuffle (WindowGroupLimit), so a round's
partition receives at most ``top`` rows (plus ties) from each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.plans.warehouse import Warehouse

PROGRESSION_COLUMNS = ["round", "race_name", "driver", "team", "round_points",
                       "running_points", "rank", "change"]


def _season_entries(wh: Warehouse, season: int | None) -> DataFrame:
    fact = wh.fact_result
    if season is not None:
        fact = fact.where(F.col("season") == F.lit(season))
    return (fact.select("driver_sk", "team_sk", "race_sk", "season", "points")
            .join(wh.dim_driver.select("driver_sk", F.col("driver_name").alias("driver")),
                  "driver_sk")
            .join(wh.dim_race.select("race_sk", "race_id", "round"), "race_sk"))


def last_rounds(wh: Warehouse, season: int | None = None) -> DataFrame:
    """(season, round): the last round with results of one season or of every season."""
    fact = wh.fact_result if season is None else wh.fact_result.where(F.col("season") == F.lit(season))
    return (fact.select("season", "race_sk").distinct().join(wh.dim_race.select("race_sk", "round"), "race_sk")
            .groupBy("season").agg(F.max("round").alias("round")))


BLOCK_RACE_IDS = 1024
SERIES = ["season", "driver"]
BLOCK = ["season", "driver", "round", "_block"]


def running_points(entries: DataFrame, block_race_ids: int = BLOCK_RACE_IDS) -> DataFrame:
    """Running total and change along each (season, driver name) series, by blocks.

    Further columns of ``entries`` stay as they came.
    """
    rows = entries.withColumn("_block", F.floor(F.col("race_id") / F.lit(block_race_ids)))
    in_block = Window.partitionBy(*BLOCK).orderBy("race_id", "driver_sk")
    local = rows.select(
        "*",
        F.sum("points").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_local"),
        F.lag("points").over(in_block).alias("_prev_in_block"))
    blocks = rows.groupBy(*BLOCK).agg(
        F.sum("points").alias("_total"),
        F.max_by("points", F.struct("race_id", "driver_sk")).alias("_last"))
    along = Window.partitionBy(*SERIES).orderBy("round", "_block")
    offsets = blocks.select(
        *BLOCK,
        F.coalesce(F.sum("_total").over(along.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.lag("_last").over(along).alias("_prev_block_last"))
    previous = F.coalesce(F.col("_prev_in_block"), F.col("_prev_block_last"), F.lit(0))
    return local.join(offsets, BLOCK).select(
        *[c for c in entries.columns if c != "points"],
        F.col("points").alias("round_points"),
        (F.col("_offset") + F.col("_local")).cast("decimal(15,2)").alias("running_points"),
        (F.col("points") - previous).cast("decimal(6,2)").alias("change"))


def progression(wh: Warehouse, season: int | None = None, top: int = 5,
                rounds: DataFrame | None = None) -> DataFrame:
    """Progression rows with their season, for one season or (None) for all seasons.

    ``rounds`` (season, round) restricts the rows that are ranked. Race and team names are
    joined to the ranked rows that stay, not to all entries.
    """
    running = running_points(_season_entries(wh, season))
    if rounds is not None:
        running = running.join(rounds, ["season", "round"], "left_semi")
    in_round = Window.partitionBy("season", "round").orderBy(F.col("running_points").desc())
    ranked = running.withColumn("rank", F.rank().over(in_round)).where(F.col("rank") <= F.lit(top))
    return (ranked.join(wh.dim_team.select("team_sk", F.col("team_name").alias("team")), "team_sk")
            .join(wh.dim_race.select("race_sk", "race_name"), "race_sk"))


def championship_progression(wh: Warehouse, season: int = 2023, top: int = 5) -> DataFrame:
    """Round-by-round standings of one season, rank <= top."""
    return (progression(wh, season, top)
            .orderBy("round", "rank", "driver", "race_id")
            .select(*PROGRESSION_COLUMNS))


def championship_progression_all_seasons(wh: Warehouse, top: int = 5) -> DataFrame:
    """The progression of every season in one run; totals restart each season."""
    return (progression(wh, None, top)
            .orderBy("season", "round", "rank", "driver", "race_id")
            .select("season", *PROGRESSION_COLUMNS))


def leaders_trajectory(wh: Warehouse, season: int = 2023, n: int = 5) -> DataFrame:
    """All top-10 progression rows of the n drivers leading after the season's last round."""
    if not 3 <= n <= 10:
        raise ValueError("n must be between 3 and 10")
    final = progression(wh, season, 10, last_rounds(wh, season))
    leaders = final.orderBy("rank", "driver").limit(n).select("driver")
    return (progression(wh, season, top=10).join(leaders, "driver", "left_semi")
            .orderBy("round", "rank", "driver", "race_id")
            .select(*PROGRESSION_COLUMNS))


def final_standings(wh: Warehouse, season: int = 2023) -> DataFrame:
    """Top ten after the last round of a season: rank, driver, team, running points."""
    return (progression(wh, season, 10, last_rounds(wh, season))
            .orderBy("rank", "driver", "team")
            .limit(10)
            .select("rank", "driver", "team", "running_points"))


def final_standings_all_seasons(wh: Warehouse) -> DataFrame:
    """Top ten at the end of every season."""
    order = Window.partitionBy("season").orderBy("rank", "driver", "team")
    return (progression(wh, None, 10, last_rounds(wh))
            .withColumn("_pos", F.row_number().over(order))
            .where(F.col("_pos") <= 10)
            .orderBy("season", "_pos")
            .select("season", "rank", "driver", "team", "running_points"))


def season_points_with_sprints(wh: Warehouse, sprints: DataFrame) -> DataFrame:
    """Per (season, driver): points from grands prix and from sprints, their sum, and the
    rank by the sum and by grands prix alone.

    Of several deliveries of one sprint entry the first (lowest result id) counts, as in
    the fact; sprint entries of unknown drivers or races are left out.
    """
    drivers = wh.dim_driver.select("driver_sk", "driver_id", F.col("driver_name").alias("driver"))
    points = F.coalesce(F.col("points"), F.lit(0)).cast("decimal(5,2)")
    first = sprints.groupBy("raceId", "driverId").agg(F.min_by(points, "resultId").alias("sprint"))
    sprint = (first.join(wh.dim_race.select(F.col("race_id").alias("raceId"), "season"), "raceId")
              .join(drivers.select("driver_sk", F.col("driver_id").alias("driverId")), "driverId")
              .select("season", "driver_sk", F.lit(0).cast("decimal(5,2)").alias("prix"), "sprint"))
    prix = wh.fact_result.select("season", "driver_sk", F.col("points").alias("prix"),
                                 F.lit(0).cast("decimal(5,2)").alias("sprint"))
    sums = prix.unionByName(sprint).groupBy("season", "driver_sk").agg(
        F.sum("prix").cast("decimal(15,2)").alias("grand_prix_points"),
        F.sum("sprint").cast("decimal(15,2)").alias("sprint_points"))
    total = (F.col("grand_prix_points") + F.col("sprint_points")).cast("decimal(15,2)")
    season = Window.partitionBy("season")
    return (sums.withColumn("total_points", total).join(drivers, "driver_sk")
            .select("season", "driver_id", "driver", "grand_prix_points", "sprint_points", "total_points",
                    F.rank().over(season.orderBy(F.desc("total_points"))).alias("rank"),
                    F.rank().over(season.orderBy(F.desc("grand_prix_points"))).alias("grand_prix_rank")))
