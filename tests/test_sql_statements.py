"""Every query that has a plain-SQL statement returns the same rows as DuckDB
running that statement over the same raw files."""

from __future__ import annotations

from importlib import resources

import pytest

from paddock import jobs
from paddock.plans import sql_statement

from conftest import assert_same_rows

QUERIES = sorted(
    p.name[: -len(".sql")]
    for p in resources.files("paddock.plans").iterdir()
    if p.name.endswith(".sql") and p.name != "warehouse.sql"
)


def test_every_sql_statement_has_a_job():
    missing = [name for name in QUERIES if not hasattr(jobs, name)]
    assert not missing


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_statement(spark, sf_mid, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_mid), sql_statement(name), sf_mid)


ODD_QUERIES = [
    "build_dim_driver", "build_dim_team", "build_dim_race", "build_dim_status", "build_fact_result",
    "results_typed", "duplicate_entry_report", "fact_reconciliation", "championship_progression",
    "team_efficiency_by_era", "era_dominance", "pit_window_by_circuit", "winner_age_by_season", "stop_strategy_by_era", "source_orphans",
    "lap_time_trim", "grid_box_stats", "dnf_rate_by_era", "validate_warehouse", "fact_upsert",
]
