"""Driver strengths against a dense maximum-likelihood fit, and titles by hand."""

from __future__ import annotations

import math

import numpy as np
import pytest

from paddock import jobs
from paddock.plans.load import loaded_warehouse
from paddock.plans.strength import driver_strength, duels
from paddock.plans.titles import title_decided

from test_eras import small_warehouse


def dense_strengths(fought: list[tuple[int, int, int]]) -> dict[int, float]:
    """Newton steps on the logarithms; every driver also beats and loses to strength 1 once."""
    ids = sorted({d for w, l, _ in fought for d in (w, l)})
    at, x = {d: i for i, d in enumerate(ids)}, np.zeros(len(ids))
    for _ in range(100):
        p = 1 / (1 + np.exp(-x))
        slope, curve = 1 - 2 * p, np.diag(2 * p * (1 - p))
        for winner, loser, n in fought:
            i, j = at[winner], at[loser]
            q = 1 / (1 + math.exp(x[j] - x[i]))
            slope[[i, j]] += n * (1 - q) * np.array([1, -1])
            curve[np.ix_([i, j], [i, j])] += n * q * (1 - q) * np.array([[1, -1], [-1, 1]])
        x += np.linalg.solve(curve, slope)
    return {d: math.exp(x[at[d]]) for d in ids}


def test_strengths_are_the_most_likely_ones(spark, sf_mid):
    wh = loaded_warehouse(spark, sf_mid)
    ids = {r.driver_sk: r.driver_id for r in wh.dim_driver.collect()}
    expected = dense_strengths([tuple(r) for r in duels(wh.fact_result).collect()])
    found = jobs.driver_strength(spark, sf_mid).collect()
    assert {r.driver_id: r.strength for r in found} == pytest.approx({ids[d]: s for d, s in expected.items()}, rel=0.005)


def test_three_teammates_fight_up_to_three_duels(spark):
    # (race, driver, team, circuit, grid, finish, points, stops, laps)
    rows = [(1, 1, 1, 1, 1, 1, "0", 0, 9), (1, 2, 1, 1, 1, 2, "0", 0, 9), (1, 3, 1, 1, 1, 3, "0", 0, 9), (2, 1, 1, 1, 1, 5, "0", 0, 9),
            (2, 4, 1, 1, 1, 5, "0", 0, 9)]
    wh = small_warehouse(spark, rows)
    wh.fact_result = wh.fact_result.selectExpr("*", "false is_dnf")
    found = {r.driver_id: (r.duels, r.wins, round(r.strength, 6)) for r in driver_strength(wh).collect()}
    assert found[1][:2] == (2, 2) and found[2] == (2, 1, 1.0) and found[3][:2] == (2, 0) and len(found) == 3
    assert found[1][2] * found[3][2] == pytest.approx(1, rel=1e-4)
    wh.fact_result = wh.fact_result.where("false")
    assert driver_strength(wh).isEmpty()


def test_a_title_is_decided_once_nobody_can_catch_up(spark):
    def season(points: list[tuple[int, int, str]]) -> tuple:
        wh = small_warehouse(spark, [(race, driver, 1, 1, 1, 1, p, 0, 9) for race, driver, p in points])
        wh.dim_race = wh.dim_race.selectExpr("*", "cast(race_sk as smallint) round")
        row = title_decided(wh).first()
        return row.rounds, row.decided_round, row.rounds_left, row.driver_id, float(row.points), row.lead if row.lead is None else float(row.lead)

    # After round 2 driver 1 leads by 12 with 10 points to come; driver 2 does not enter the last race.
    assert season([(1, 1, "10"), (1, 2, "6"), (2, 1, "8"), (3, 3, "10")]) == (3, 2, 1, 1, 18.0, 8.0)
    assert season([(1, 1, "5"), (2, 2, "5")]) == (2, None, None, None, 5.0, 0.0)
    assert season([(1, 1, "0"), (2, 1, "4")]) == (2, 1, 1, 1, 4.0, None)
