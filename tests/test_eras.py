"""Era figures: factor impact against a dense solver, and normalised points by hand."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from paddock import jobs
from paddock.plans.dominance import era_dominance, race_shares
from paddock.plans.impact import FACTORS, finish_factor_impact
from paddock.plans.load import loaded_warehouse
from paddock.plans.pits import first_stops
from paddock.plans.warehouse import Warehouse
from paddock.sources.raw import require_source


def dense_r2(rows: list, without: str | None = None) -> float:
    """r2 of one least-squares fit with a column for every team and circuit."""
    finish = np.array([r.finish for r in rows], float)
    columns = [np.ones(len(rows))]
    for name in ("grid", "stops"):
        if name != without:
            columns.append(np.array([getattr(r, name) for r in rows], float))
    if without != "timing":
        columns.append(np.array([r.first_lap / r.race_laps if r.race_laps else 0 for r in rows]))
    for name in ("team", "circuit"):
        if name != without:
            keys = np.array([getattr(r, f"{name}_sk") for r in rows])
            columns += [(keys == k).astype(float) for k in np.unique(keys)]
    x = np.stack(columns, axis=1)
    rest = finish - x @ np.linalg.lstsq(x, finish, rcond=1e-10)[0]
    return 1 - (rest @ rest) / ((finish - finish.mean()) ** 2).sum()


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_factor_impact_equals_a_dense_solver(spark, folder, request):
    folder = request.getfixturevalue(folder)
    entries = first_stops(loaded_warehouse(spark, folder), require_source(spark, folder, "pit_stops")).collect()
    found = {(r.race_era, r.factor): r for r in jobs.finish_factor_impact(spark, folder).collect()}
    eras = {r.race_era for r in entries}
    eras = {e for e in eras if sum(r.race_era == e for r in entries) >= 30}
    assert set(found) == {(e, f) for e in eras for f in FACTORS} and eras
    for era in eras:
        rows = [r for r in entries if r.race_era == era]
        whole = dense_r2(rows)
        for factor in FACTORS:
            row = found[era, factor]
            assert row.entries == len(rows)
            assert float(row.r2) == pytest.approx(whole, abs=6e-5)
            assert float(row.impact) == pytest.approx(max(whole - dense_r2(rows, factor), 0), abs=6e-5)


def small_warehouse(spark, results, pit_stops=()):
    """Results are (race, driver, team, circuit, grid, finish, points, stops, laps), all of one season."""
    fact = spark.createDataFrame(
        [(r[1], r[2], r[3], r[0], r[4], r[5], Decimal(r[6]), r[7], r[8], r[4] - r[5], 2020) for r in results],
        "driver_sk int, team_sk int, circuit_sk int, race_sk int, grid int, finish int, points decimal(5,2), stops int, laps int,"
        " gain int, season int")

    def ids(name):
        return spark.range(0, 100).selectExpr(f"cast(id as int) {name}_sk", f"id {name}_id", f"concat('{name} ', id) {name}_name")
    return Warehouse(dim_driver=ids("driver"), dim_team=ids("team"), dim_circuit=ids("circuit"),
                     dim_race=ids("race").selectExpr("*", "'now' race_era"), dim_status=None, fact_result=fact)


def test_a_factor_that_others_determine_has_no_impact(spark):
    # Every team keeps to one circuit and starts from one slot; stops never vary.
    rows = [(race, team * 2 + k, team, team % 3, team + 1, 1 + (race * 7 + team * 3 + k) % 11, 0, 1, 50)
            for race in range(6) for team in range(4) for k in range(2)]
    stops = spark.createDataFrame([(r[0], r[1], 1, 10 + (r[0] * r[1]) % 17) for r in rows],
                                  "raceId long, driverId long, stop int, lap int")
    found = {r.factor: float(r.impact) for r in finish_factor_impact(small_warehouse(spark, rows), stops).collect()}
    assert found["grid"] == found["stops"] == found["circuit"] == 0 and found["timing"] > 0
    level = [(*r[:5], 4, *r[6:]) for r in rows]
    assert finish_factor_impact(small_warehouse(spark, level), stops).isEmpty()


def test_normalised_points_do_not_depend_on_the_scoring(spark):
    results = [(1, 1, 1, 1, 1, 1, "8", 0, 9), (1, 2, 1, 1, 1, 2, "4", 0, 9), (1, 3, 2, 1, 1, 3, "0", 0, 9),
               (2, 1, 1, 1, 1, 2, "3", 0, 9), (2, 3, 2, 1, 1, 1, "6", 0, 9), (3, 2, 1, 1, 1, 1, "0", 0, 9)]
    scaled = [(*r[:6], str(Decimal(r[6]) * (5 if r[0] == 1 else 1)), *r[7:]) for r in results]
    one, other = ({(r.kind, r.id): r for r in era_dominance(small_warehouse(spark, rows)).collect()} for rows in (results, scaled))
    assert {k: (str(r.normalised), str(r.era_pct), r["rank"]) for k, r in one.items()} == {
        ("driver", 1): ("100.000000", "50.00", 1), ("driver", 2): ("33.333333", "16.67", 3), ("driver", 3): ("66.666667", "33.33", 2),
        ("constructor", 1): ("133.333333", "66.67", 1), ("constructor", 2): ("66.666667", "33.33", 2)}
    assert {k: r.normalised for k, r in one.items()} == {k: r.normalised for k, r in other.items()}
    assert (one["driver", 1].wins, one["driver", 1].entries, one["driver", 1].points) == (1, 2, 11)


def test_shares_round_half_up_and_survive_races_without_points(spark):
    rows = spark.createDataFrame([(1, Decimal("0.01")), (1, Decimal("639.99")), (2, Decimal(0))], "race_sk int, points decimal(5,2)")
    assert sorted(str(r.share) for r in race_shares(rows).collect()) == ["0.000000", "0.001563", "99.998438"]
