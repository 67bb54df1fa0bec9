"""How much of the finishing position each factor explains, by least squares per race era.

The fit has three linear factors (grid slot, stops, timing of the first stop) and one
effect for every team and every circuit. Least squares needs only sums of products.
Removing the team effects means subtracting, for every team, the products of its own
sums; Spark does this from one row per team and circuit, however many teams there are.
What is left has a row per circuit and linear factor, and circuits do not grow in
number, so a small matrix per era is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.pits import PIT_DATA_FROM, first_stops
from paddock.plans.warehouse import Warehouse

LINEAR = ["grid", "stops", "timing"]
FACTORS = LINEAR + ["team", "circuit"]
MIN_ENTRIES = 30
#: Directions that hold less than this part of the strongest one's variation are determined by others.
DETERMINED = 1e-9
SCHEMA = "race_era string, factor string, entries bigint, r2 decimal(5,4), impact decimal(5,4)"


def explained(products: np.ndarray, columns: list[int], scale: np.ndarray) -> float:
    """The part of the last column's sum of squares that the given columns explain.

    ``products`` are centred sums of products. Columns that others determine add nothing.
    """
    if not columns:
        return 0.0
    x = products[np.ix_(columns, columns)] / np.outer(scale[columns], scale[columns])
    values, vectors = np.linalg.eigh(x)
    kept = values > DETERMINED * max(values.max(), DETERMINED)
    along = vectors[:, kept].T @ (products[columns, -1] / scale[columns])
    return float((along ** 2 / values[kept]).sum())


def factor_shares(total: np.ndarray, sums: np.ndarray, count: int, teams: np.ndarray) -> tuple[float, dict[str, float]] | None:
    """r2 of the whole fit, and what it loses without each factor; None if the target does not vary.

    ``total`` has the sums of products of all columns (linear factors, circuits, target),
    ``sums`` their sums, and ``teams`` the products of the teams' own sums, each divided by the team's rows.
    """
    centred, within = total - np.outer(sums, sums) / count, total - teams
    variation = centred[-1, -1]
    if variation <= DETERMINED * total[-1, -1]:
        return None
    spread = np.sqrt(np.maximum(np.diag(centred), 0))
    scale = np.where(spread > 1e-6 * np.sqrt(np.diag(total)), spread, np.inf)
    linear, circuits = list(range(len(LINEAR))), list(range(len(LINEAR), len(total) - 1))

    def r2(products: np.ndarray, columns: list[int]) -> float:
        return 1 - max(products[-1, -1] - explained(products, columns, scale), 0) / variation

    whole = r2(within, linear + circuits)
    without = {LINEAR[k]: r2(within, [c for c in linear if c != k] + circuits) for k in linear}
    without |= {"team": r2(centred, linear + circuits), "circuit": r2(within, linear)}
    return whole, {factor: max(whole - without[factor], 0) for factor in FACTORS}


def _team_products(cells: DataFrame, circuits: list[int]) -> DataFrame:
    """Per era the products of each team's sums, divided by its rows and added up over teams (i, j, value)."""
    size = len(LINEAR) + len(circuits) + 1
    place = {sk: len(LINEAR) + k for k, sk in enumerate(circuits)}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                own, rows = np.zeros(size), 0
                for cell in row["cells"]:
                    own[place[cell["circuit_sk"]]] = cell["n"]
                    own[:len(LINEAR)] += [cell[c] for c in LINEAR]
                    own[-1] += cell["finish"]
                    rows += cell["n"]
                found.setdefault(row["race_era"], np.zeros((size, size)))
                found[row["race_era"]] += np.outer(own, own) / rows
        for era, products in found.items():
            i, j = np.nonzero(products)
            yield pa.RecordBatch.from_arrays([pa.array([era] * len(i), pa.string()), pa.array(i), pa.array(j), pa.array(products[i, j])],
                                             names=["race_era", "i", "j", "value"])

    teams = cells.groupBy("race_era", "team_sk").agg(  # a team has at most one cell per circuit
        F.collect_list(F.struct("circuit_sk", "n", *LINEAR, "finish")).alias("cells"))
    parts = teams.select("race_era", "cells").mapInArrow(add, "race_era string, i long, j long, value double")
    return parts.groupBy("race_era", "i", "j").agg(F.sum("value").alias("value"))


def finish_factor_impact(wh: Warehouse, pit_stops: DataFrame, from_season: int = PIT_DATA_FROM) -> DataFrame:
    """Per race era the share of the variation of finishing positions that all factors explain
    (``r2``), and how much of it is lost without each (``impact``).

    Eras with fewer than 30 entries, or in which all finish alike, are left out.
    """
    timing = F.when(F.col("race_laps") > 0, F.col("first_lap") / F.col("race_laps")).otherwise(0.0)
    entries = first_stops(wh, pit_stops, from_season).where(F.col("finish").isNotNull()).select(
        "race_era", "team_sk", "circuit_sk", *[F.col(c).cast("double").alias(c) for c in ("grid", "stops", "finish")],
        timing.alias("timing"))
    numbers = LINEAR + ["finish"]
    cells = entries.groupBy("race_era", "team_sk", "circuit_sk").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in numbers],
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a in numbers for b in numbers])
    cells = cells.persist()
    try:
        # At most one row per era and circuit, and one per era and pair of matrix places.
        by_circuit = cells.groupBy("race_era", "circuit_sk").agg(
            *[F.sum(c).alias(c) for c in cells.columns[3:]]).collect()
        circuits = sorted({row.circuit_sk for row in by_circuit})
        products = _team_products(cells, circuits).collect()
    finally:
        cells.unpersist()
    size, out = len(LINEAR) + len(circuits) + 1, []
    ends = [*range(len(LINEAR)), size - 1]
    for era in sorted({row.race_era for row in by_circuit}):
        total, sums, count, teams = np.zeros((size, size)), np.zeros(size), 0, np.zeros((size, size))
        for row in (r for r in by_circuit if r.race_era == era):
            at = len(LINEAR) + circuits.index(row.circuit_sk)
            own = [row[c] for c in numbers]
            total[np.ix_(ends, ends)] += [[row[f"{a}_{b}"] for b in numbers] for a in numbers]
            total[at, ends] = total[ends, at] = own
            total[at, at] = sums[at] = row.n
            sums[ends] += own
            count += row.n
        for row in (r for r in products if r.race_era == era):
            teams[row.i, row.j] = row.value
        shares = factor_shares(total, sums, count, teams) if count >= MIN_ENTRIES else None
        if shares:
            out += [(era, factor, count, _places(shares[0]), _places(shares[1][factor])) for factor in FACTORS]
    return wh.fact_result.sparkSession.createDataFrame(out, SCHEMA)


def _places(value: float) -> Decimal:
    return Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP)
