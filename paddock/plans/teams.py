"""Team queries: reliability by era and the season summary.

Teams are grouped by name and team era as stored, so constructors that
share a name (and era) merge, as a reader of the table would see them.
Means and percentages are exact and rounded half away from zero
(paddock.functions.numeric).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.labels import MECHANICAL
from paddock.functions.numeric import round_percent, round_ratio
from paddock.operators.relational import filter_in_optional
from paddock.plans.warehouse import Warehouse

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = ["team", "team_era", "entries", "points", "wins", "podiums", "avg_finish",
                   "dnfs", "pct_dnf", "rank"]


def team_efficiency_by_era(wh: Warehouse, top: int = 3, eras: Sequence[str] = (),
                           min_entries: int = 20) -> DataFrame:
    """Most reliable teams per team era (entries with a real grid slot)."""
    rows = (wh.fact_result.where(F.col("grid") > 0)
            .select("team_sk", "status_sk", "gain", "is_dnf", "finish")
            .join(wh.dim_team.select("team_sk", F.col("team_name").alias("team"), "team_era"),
                  "team_sk")
            .join(F.broadcast(wh.dim_status.select("status_sk", "category")), "status_sk"))
    grouped = (rows.groupBy("team", "team_era")
               .agg(F.count(F.lit(1)).alias("entries"),
                    F.sum("gain").alias("_gain_sum"),
                    F.count("gain").alias("_gain_n"),
                    F.count_if(~F.col("is_dnf")).alias("_finished"),
                    F.count_if(F.col("category") == MECHANICAL).alias("_mechanical"),
                    F.count_if(F.col("finish") == 1).alias("wins"))
               .where(F.col("entries") >= min_entries)
               .select("team", "team_era", "entries",
                       round_ratio(F.col("_gain_sum"), F.col("_gain_n"), 2, 6).alias("avg_gain"),
                       round_percent(F.col("_finished"), F.col("entries")).alias("pct_finished"),
                       round_percent(F.col("_mechanical"), F.col("entries"))
                       .alias("pct_mechanical"),
                       F.col("wins").cast("bigint")))
    by_era = Window.partitionBy("team_era").orderBy(F.col("pct_finished").desc_nulls_last(),
                                                    F.col("avg_gain").desc_nulls_last())
    ranked = grouped.withColumn("rank", F.rank().over(by_era)).where(F.col("rank") <= top)
    return (filter_in_optional(ranked, "team_era", eras)
            .orderBy("team_era", "rank", "team")
            .select("team_era", "rank", "team", "entries", "avg_gain", "pct_finished",
                    "pct_mechanical", "wins"))


def _season_summary(wh: Warehouse, season: int | None) -> DataFrame:
    fact = wh.fact_result
    if season is not None:
        fact = fact.where(F.col("season") == F.lit(season))
    rows = (fact.select("season", "team_sk", "points", "finish", "is_dnf")
            .join(wh.dim_team.select("team_sk", F.col("team_name").alias("team"), "team_era"),
                  "team_sk"))
    return (rows.groupBy("season", "team", "team_era")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("points").cast("decimal(15,2)").alias("points"),
                 F.count_if(F.col("finish") == 1).alias("wins"),
                 F.count_if(F.col("finish") <= 3).alias("podiums"),
                 F.sum("finish").alias("_finish_sum"),
                 F.count("finish").alias("_finish_n"),
                 F.count_if(F.col("is_dnf")).alias("dnfs"))
            .select("season", "team", "team_era", "entries", "points",
                    F.col("wins").cast("bigint"), F.col("podiums").cast("bigint"),
                    round_ratio(F.col("_finish_sum"), F.col("_finish_n"), 1, 4)
                    .alias("avg_finish"),
                    F.col("dnfs").cast("bigint"),
                    round_percent(F.col("dnfs"), F.col("entries")).alias("pct_dnf"))
            .withColumn("rank", F.rank().over(
                Window.partitionBy("season").orderBy(F.col("points").desc_nulls_last()))))


def season_team_summary(wh: Warehouse, season: int = 2023) -> DataFrame:
    """One season's teams with points rank; a season without rows gives no rows."""
    return (_season_summary(wh, season).orderBy("rank", "team", "team_era")
            .select(*SUMMARY_COLUMNS))


def season_team_summary_all_seasons(wh: Warehouse) -> DataFrame:
    """The team summary of every season, ranks within the season."""
    return (_season_summary(wh, None).orderBy("season", "rank", "team", "team_era")
            .select("season", *SUMMARY_COLUMNS))


def season_top_teams(wh: Warehouse, season: int = 2023, n: int = 15) -> DataFrame:
    """The first n teams of the season summary by rank, then team, then era (nulls last)."""
    return (_season_summary(wh, season)
            .orderBy(F.col("rank"), F.col("team").asc_nulls_last(),
                     F.col("team_era").asc_nulls_last())
            .limit(n).select(*SUMMARY_COLUMNS))


SEASON_VIEW = "season_summary"


def season_summary_view(spark: SparkSession, wh: Warehouse, season: int,
                        view_name: str = SEASON_VIEW) -> DataFrame:
    """Publish one season's team summary (without rank and pct_dnf) as a session view.

    Fails, creating nothing, when the fact has no rows of that season.
    Returns the view's rows and logs their count.
    """
    if wh.fact_result.where(F.col("season") == F.lit(season)).isEmpty():
        raise ValueError(f"season {season} has no results")
    summary = (_season_summary(wh, season)
               .select("team", "team_era", "entries", "points", "wins", "podiums",
                       "avg_finish", "dnfs"))
    summary.createOrReplaceTempView(view_name)
    view = spark.table(view_name)
    log.info("view %s holds %d rows", view_name, view.count())
    return view
