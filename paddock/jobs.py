"""Runnable jobs: one function per query, taking (spark, source_dir).

Each job reads the raw sources it needs from ``source_dir``, plans the
warehouse where the query needs it, and returns the query's DataFrame
without collecting it. Parameters take their documented defaults; call the
functions in paddock.plans directly for other values.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import (
    battles, championship, circuits, dominance, fact, forecast, impact, laps, load, overview, pits, profiling, quality, qualifying,
    quarantine, sql, strength, teams, titles, winners,
)
from paddock.plans.load import loaded_warehouse
from paddock.plans.warehouse import Warehouse, dimension_builders, read_warehouse_sources
from paddock.schemas import SOURCE_NAMES, SPRINT_RESULTS, WAREHOUSE_SOURCES
from paddock.session import scratch_path
from paddock.sources import raw, store
from paddock.sources.store import TableStore
from paddock.streaming import jobs as streams

log = logging.getLogger(__name__)


def _warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The published warehouse of these sources, loaded on first use."""
    return loaded_warehouse(spark, source_dir)


def championship_progression(spark: SparkSession, source_dir: str) -> DataFrame:
    return championship.championship_progression(_warehouse(spark, source_dir))


def championship_progression_all_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return championship.championship_progression_all_seasons(_warehouse(spark, source_dir))


def leaders_trajectory(spark: SparkSession, source_dir: str) -> DataFrame:
    return championship.leaders_trajectory(_warehouse(spark, source_dir))


def final_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    return championship.final_standings(_warehouse(spark, source_dir))


def final_standings_all_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return championship.final_standings_all_seasons(_warehouse(spark, source_dir))


def team_efficiency_by_era(spark: SparkSession, source_dir: str) -> DataFrame:
    return teams.team_efficiency_by_era(_warehouse(spark, source_dir))


def season_team_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return teams.season_team_summary(_warehouse(spark, source_dir))


def season_team_summary_all_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    return teams.season_team_summary_all_seasons(_warehouse(spark, source_dir))


def season_top_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    return teams.season_top_teams(_warehouse(spark, source_dir))


def season_summary_view(spark: SparkSession, source_dir: str) -> DataFrame:
    return teams.season_summary_view(spark, _warehouse(spark, source_dir), season=2023)


def circuit_winner_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return circuits.circuit_winner_grid(_warehouse(spark, source_dir))


def circuit_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    return circuits.circuit_extremes(_warehouse(spark, source_dir))


def winner_age_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return winners.winner_age_by_season(_warehouse(spark, source_dir))


def winner_age_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    return winners.winner_age_overall(_warehouse(spark, source_dir))


def pit_stop_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    return pits.pit_stop_entries(_warehouse(spark, source_dir))


def gain_by_stop_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return pits.gain_by_stop_count(_warehouse(spark, source_dir))


def win_rate_by_grid_modern(spark: SparkSession, source_dir: str) -> DataFrame:
    return pits.win_rate_by_grid_modern(_warehouse(spark, source_dir))


def stop_strategy_by_era(spark: SparkSession, source_dir: str) -> DataFrame:
    return pits.stop_strategy_by_era(_warehouse(spark, source_dir))


def warehouse_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    return overview.warehouse_kpis(_warehouse(spark, source_dir))


def warehouse_kpis_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    path = TableStore(spark, scratch_path(spark, "sketches")).write(
        "season_sketches", overview.season_sketches(wh.fact_result))
    return overview.warehouse_kpis_approx(spark.read.parquet(path), wh.dim_race)


# Dimensions and fact ----------------------------------------------------------

def _dimension(spark: SparkSession, source_dir: str, name: str, sources: list[str]) -> DataFrame:
    """One dimension, built from its own sources only."""
    return dimension_builders(raw.read_sources(spark, source_dir, sources))[name]()


def build_dim_driver(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension(spark, source_dir, "dim_driver", ["drivers"])


def build_dim_team(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension(spark, source_dir, "dim_team", ["constructors", "constructor_results", "races"])


def build_dim_circuit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension(spark, source_dir, "dim_circuit", ["circuits"])


def build_dim_race(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension(spark, source_dir, "dim_race", ["races"])


def build_dim_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension(spark, source_dir, "dim_status", ["finish_status"])


def build_fact_result(spark: SparkSession, source_dir: str) -> DataFrame:
    for row in fact_reconciliation(spark, source_dir).collect():  # one row per outcome
        log.warning("result rows: %s", ", ".join(f"{name} {value}" for name, value in row.asDict().items()))
    return fact.fact_columns(_warehouse(spark, source_dir).fact_result)


def results_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.require_source(spark, source_dir, "results")


def pit_stop_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.pit_stop_counts(raw.require_source(spark, source_dir, "results"),
                                raw.read_source(spark, source_dir, "pit_stops"))


def duplicate_entry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact.duplicate_entry_report(raw.require_source(spark, source_dir, "results"))


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _warehouse(spark, source_dir)
    sources = read_warehouse_sources(spark, source_dir)
    dims = {name: wh.table(name) for name in
            ("dim_driver", "dim_team", "dim_circuit", "dim_race", "dim_status")}
    build = fact.plan_fact(sources["results"], sources["races"], sources["pit_stops"], dims)
    return fact.FactBuild(build.results, build.resolved, wh.fact_result).reconciliation()


# Sources and loads --------------------------------------------------------------

def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.extract_sources(spark, source_dir, SOURCE_NAMES)[1]


def source_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw.source_inventory(spark, source_dir)


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    result = load.warehouse_load(spark, source_dir, scratch_path(spark, "warehouse"))
    return result.summary()


def fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    root = scratch_path(spark, "upsert")
    load.warehouse_load(spark, source_dir, root, validate=False)
    return fact.fact_columns(load.fact_upsert(spark, source_dir, root))


# Profiling ----------------------------------------------------------------------

def _sources(spark: SparkSession, source_dir: str, names: list[str]) -> dict:
    return {name: raw.read_source(spark, source_dir, name) for name in names}


def table_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.table_coverage(_sources(spark, source_dir, SOURCE_NAMES))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.null_profile(raw.require_source(spark, source_dir, "results"))


def sentinel_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.sentinel_profile(raw.require_source(spark, source_dir, "results"))


def pit_coverage_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.pit_coverage_by_year(raw.require_source(spark, source_dir, "pit_stops"),
                                          raw.require_source(spark, source_dir, "races"))


def years_before_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.years_before_coverage(raw.require_source(spark, source_dir, "pit_stops"),
                                           raw.require_source(spark, source_dir, "races"))


def grid_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.grid_histogram(raw.require_source(spark, source_dir, "results"))


def grid_box_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.grid_box_stats(raw.require_source(spark, source_dir, "results"))


def gain_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.gain_distribution(raw.require_source(spark, source_dir, "results"))


def races_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.races_per_year(raw.require_source(spark, source_dir, "races"))


def points_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.points_distribution(raw.require_source(spark, source_dir, "results"))


def dnf_rate_by_era(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.dnf_rate_by_era(raw.require_source(spark, source_dir, "results"),
                                     raw.require_source(spark, source_dir, "races"),
                                     raw.require_source(spark, source_dir, "finish_status"))


def top_teams_by_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.top_teams_by_wins(raw.require_source(spark, source_dir, "results"),
                                       raw.require_source(spark, source_dir, "constructors"))


def status_category_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.status_category_counts(build_dim_status(spark, source_dir))


def win_rate_by_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.win_rate_by_grid(raw.require_source(spark, source_dir, "results"))


# Lap times ----------------------------------------------------------------------

def lap_time_trim(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.lap_time_trim(raw.require_source(spark, source_dir, "lap_times"))


def lap_time_trim_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.lap_time_trim_approx(raw.require_source(spark, source_dir, "lap_times"))


def lap_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.lap_time_histogram(raw.require_source(spark, source_dir, "lap_times"))


def lap_times_trimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, scratch_path(spark, "laps"))
    path = store.write("lap_times_trimmed",
                       laps.trimmed_laps(raw.require_source(spark, source_dir, "lap_times")))
    store.publish({"lap_times_trimmed": path})
    return spark.read.parquet(path)


# Checks -------------------------------------------------------------------------

def check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_row_counts(_sources(spark, source_dir, WAREHOUSE_SOURCES),
                                    _warehouse(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_warehouse(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_not_null(_warehouse(spark, source_dir))


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_unique(_warehouse(spark, source_dir))


def validate_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    report = quality.validate_warehouse(_sources(spark, source_dir, WAREHOUSE_SOURCES),
                                        _warehouse(spark, source_dir))
    quality.report_validation(report)
    return report


def source_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ["results", "drivers", "constructors", "races", "finish_status", "circuits"]
    return quality.source_orphans(_sources(spark, source_dir, names))


# Streams ------------------------------------------------------------------------

def _stream_of(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    found = raw.locate(spark, source_dir, name)
    if found is None or found[1] != "parquet":
        raise FileNotFoundError(f"source {name!r} is not a Parquet table in {source_dir}")
    return streams.source_stream(spark, found[0], name)


def lap_times_stream_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    out = scratch_path(spark, "lap-dedup")
    streams.lap_times_dedup(_stream_of(spark, source_dir, "lap_times"), f"{out}/table",
                            f"{out}/checkpoint").wait()
    return streams.read_lap_times_dedup(spark, f"{out}/table")


def pit_stop_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    out = scratch_path(spark, "pit-counts")
    streams.pit_stop_counts(_stream_of(spark, source_dir, "pit_stops"), f"{out}/table",
                            f"{out}/checkpoint").wait()
    return streams.read_pit_stop_counts(spark, f"{out}/table")


def results_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    out = scratch_path(spark, "results-upsert")
    wh = _warehouse(spark, source_dir)
    streams.results_upsert(_stream_of(spark, source_dir, "results"), wh,
                           raw.require_source(spark, source_dir, "races"),
                           raw.read_source(spark, source_dir, "pit_stops"),
                           f"{out}/table", f"{out}/checkpoint").wait()
    return streams.read_results_upsert(spark, f"{out}/table")


def standings_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    out = scratch_path(spark, "standings")
    wh = _warehouse(spark, source_dir)
    streams.standings(_stream_of(spark, source_dir, "results"), wh,
                      raw.require_source(spark, source_dir, "races"),
                      f"{out}/table", f"{out}/checkpoint").wait()
    return streams.read_standings(spark, f"{out}/table")


# Analyst SQL ----------------------------------------------------------------------

def parameterised_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    return sql.run_sql(spark, _warehouse(spark, source_dir), sql.TEAM_SEASON_SQL,
                       {"season": 2023, "min_points": 0})


def pit_stop_duration_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.pit_stop_duration_profile(
        raw.require_source(spark, source_dir, "pit_stops"),
        raw.require_source(spark, source_dir, "races"))


def qualifying_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    return qualifying.qualifying_pace(raw.require_source(spark, source_dir, "qualifying"))


def constructor_points_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.constructor_points_reconciliation(
        raw.require_source(spark, source_dir, "results"),
        raw.require_source(spark, source_dir, "constructor_results"))


def lap_time_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.lap_time_consistency(raw.require_source(spark, source_dir, "lap_times"),
                                     _warehouse(spark, source_dir))


def laps_led_by_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return laps.laps_led_by_season(*[raw.require_source(spark, source_dir, name)
                                     for name in ("lap_times", "races", "drivers")])


def circuit_winner_map(spark: SparkSession, source_dir: str) -> DataFrame:
    return circuits.circuit_winner_map(_warehouse(spark, source_dir))


def season_points_with_sprints(spark: SparkSession, source_dir: str) -> DataFrame:
    found = raw.locate(spark, source_dir, "sprint_results")
    if found is None:
        raise FileNotFoundError(f"source 'sprint_results' is absent from {source_dir}")
    sprints = raw.typed(raw.read_stored(spark, *found), "sprint_results", SPRINT_RESULTS)
    return championship.season_points_with_sprints(_warehouse(spark, source_dir), sprints)


def catalog_columns(spark: SparkSession, source_dir: str, namespace: str = "paddock") -> DataFrame:
    """Load the warehouse into ``namespace`` and list its tables' columns."""
    load.warehouse_load(spark, source_dir, scratch_path(spark, "warehouse"), namespace, validate=False)
    return store.catalog_columns(spark, namespace)


def era_dominance(spark: SparkSession, source_dir: str) -> DataFrame:
    return dominance.era_dominance(_warehouse(spark, source_dir))


def finish_factor_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return impact.finish_factor_impact(_warehouse(spark, source_dir),
                                       raw.require_source(spark, source_dir, "pit_stops"))


def pit_window_by_circuit(spark: SparkSession, source_dir: str) -> DataFrame:
    return pits.pit_window_by_circuit(_warehouse(spark, source_dir),
                                      raw.require_source(spark, source_dir, "pit_stops"))


def title_decided(spark: SparkSession, source_dir: str) -> DataFrame:
    return titles.title_decided(_warehouse(spark, source_dir))


def driver_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    return strength.driver_strength(_warehouse(spark, source_dir))


def source_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every source as delivered; accepted and quarantined rows are published as tables."""
    found = {name: raw.locate(spark, source_dir, name) for name in quarantine.KEYS}
    return quarantine.quarantine({name: raw.read_stored(spark, *place) for name, place in found.items() if place},
                                 TableStore(spark, scratch_path(spark, "quarantine")))


def _battle_sources(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [raw.require_source(spark, source_dir, name) for name in ("lap_times", "pit_stops", "races", "circuits")]


def overtakes_by_circuit(spark: SparkSession, source_dir: str) -> DataFrame:
    return battles.overtakes_by_circuit(*_battle_sources(spark, source_dir))


def undercut_by_circuit(spark: SparkSession, source_dir: str) -> DataFrame:
    return battles.undercut_by_circuit(*_battle_sources(spark, source_dir))


def win_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.win_forecast(_warehouse(spark, source_dir))


def refresh_warehouse(spark: SparkSession, source_dir: str) -> None:
    """Load the warehouse of these sources again, for all jobs that follow.

    Jobs notice changed files by size and time; this is for files that were rewritten
    with both unchanged.
    """
    loaded_warehouse(spark, source_dir, refresh=True)
