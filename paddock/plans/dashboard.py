"""The dashboard's datasets: stored, replaced together, and compared with the last publication."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import championship, circuits, overview, pits, teams, winners
from paddock.plans.warehouse import Warehouse
from paddock.sources.store import TableStore

DATASETS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "warehouse_kpis": overview.warehouse_kpis,
    "championship_progression_all_seasons": lambda wh: championship.championship_progression_all_seasons(wh, top=10),
    "gain_by_stop_count": pits.gain_by_stop_count,
    "win_rate_by_grid_modern": pits.win_rate_by_grid_modern,
    "stop_strategy_by_era": pits.stop_strategy_by_era,
    "team_efficiency_by_era": teams.team_efficiency_by_era,
    "circuit_winner_map": circuits.circuit_winner_map,
    "winner_age_by_season": winners.winner_age_by_season,
    "season_team_summary_all_seasons": teams.season_team_summary_all_seasons,
}


def changes(new: DataFrame, old: DataFrame | None) -> DataFrame:
    """One row: the rows of ``new``, how many of them ``old`` lacks (added), and the reverse (removed).

    Rows are compared in all columns and as often as they occur; nulls are equal.
    """
    rows = new.select(F.struct("*").alias("row"), F.lit(1).alias("n"))
    if old is not None:
        rows = rows.unionByName(old.select(F.struct(*new.columns).alias("row"), F.lit(-1).alias("n")))
    more = rows.groupBy("row").agg(F.count_if(F.col("n") > 0).alias("rows"), F.sum("n").alias("n"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name)
    return more.agg(total(F.col("rows"), "rows"), total(F.greatest("n", F.lit(0)), "added"), total(F.greatest(-F.col("n"), F.lit(0)), "removed"))


def refresh(spark: SparkSession, wh: Warehouse, root: str) -> DataFrame:
    """Publish all datasets of ``wh`` in the store at ``root`` and report what changed in each.

    Readers resolve the tables through the store's newest manifest, so they see either the
    last publication or the new one.
    """
    store = TableStore(spark, root)
    before = store.current_manifest() or {}
    written = {name: store.write(name, build(wh)) for name, build in DATASETS.items()}
    store.publish(written)
    parts = [changes(spark.read.parquet(path), spark.read.parquet(before[name]) if name in before else None)
             .select(F.lit(name).alias("dataset"), "*") for name, path in written.items()]
    return reduce(DataFrame.unionByName, parts)
