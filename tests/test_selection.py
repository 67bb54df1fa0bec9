"""Quantiles by selection, mergeable season sketches and orphan counts, on made-up values."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paddock.operators.distribution import exact_quantiles
from paddock.plans.overview import season_sketches, updated_sketches, warehouse_kpis_approx
from paddock.plans.quality import orphan_count

WANTED = [0.0, 0.01, 0.25, 0.5, 0.5001, 0.99, 1.0]


def test_selected_quantiles_equal_sorted_ones(spark):
    pick = random.Random(4)
    for values in ([3.0], [1.0, 2.0], [7.0] * 50, [pick.gauss(0, 1) for _ in range(997)],
                   [float(pick.randint(0, 9)) for _ in range(500)], [10.0 ** pick.uniform(-9, 9) for _ in range(300)]):
        rows = spark.createDataFrame([(v,) for v in values] + [(None,)], "v double")
        expected = rows.agg(F.percentile("v", F.array(*map(F.lit, WANTED)))).first()[0]
        assert exact_quantiles(rows, "v", WANTED, bins=8) == expected
        counts = rows.groupBy("v").agg(F.count("*").alias("n"))
        assert exact_quantiles(counts, "v", WANTED, "n") == expected
    assert exact_quantiles(rows.where("false"), "v", [0.5]) == [None]


def test_a_new_season_updates_the_estimates_without_the_old_rows(spark):
    fact = spark.range(6000).selectExpr(
        "cast(2000 + id % 3 as smallint) season", "cast(id % 1000 as int) driver_sk", "cast(id % 40 as int) team_sk",
        "cast(id as int) race_sk", "cast(id % 70 as int) circuit_sk")
    races = spark.createDataFrame([(2000,), (2002,)], "year smallint")
    old = season_sketches(fact.where("season < 2002"))
    # Only rows of the new season are given; those of the others must not be needed.
    merged = updated_sketches(old, fact.where("season = 2002"), [2002])
    assert merged.count() == 3
    row = warehouse_kpis_approx(merged, races).first()
    for name, exact in (("drivers", 1000), ("teams", 40), ("races", 6000), ("circuits", 70)):
        assert abs(row[name] - exact) <= 0.05 * exact
    assert (row.first_year, row.last_year) == (2000, 2002)


def test_orphans_are_counted_in_rows(spark):
    child = spark.createDataFrame([(1,)] * 5 + [(2,)] * 3 + [(None,)] * 2, "k int")
    parent = spark.createDataFrame([(1,), (1,)], "id int")
    assert orphan_count(child, "k", parent, "id", "x").first().actual == 5
    assert orphan_count(child.where("k = 1"), "k", parent, "id", "x").first().actual == 0
