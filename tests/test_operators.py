"""Reusable operators against brute-force answers on hand-built rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from paddock.operators.distribution import exact_percentiles, histogram
from paddock.operators.keys import dense_key
from paddock.operators.relational import child_counts, filter_in_optional, pick_per_key


def test_dense_key_numbers_rows_in_key_order(spark):
    rng = random.Random(7)
    ids = rng.sample(range(10, 10_000_000), 500)
    df = spark.createDataFrame([(i, f"n{i}") for i in ids], "id long, name string").repartition(7)
    for buckets in (1, 3, 16):
        got = sorted((r.id, r.sk) for r in dense_key(df, "id", "sk", buckets=buckets).collect())
        assert got == [(i, k + 1) for k, i in enumerate(sorted(ids))]


def test_dense_key_gives_repeated_ids_consecutive_keys(spark):
    df = spark.createDataFrame([(5, "b"), (5, "a"), (1, "z"), (9, "c")], "id long, t string")
    got = sorted((r.sk, r.id, r.t) for r in dense_key(df, "id", "sk", buckets=2,
                                                       tiebreak=["t"]).collect())
    assert got == [(1, 1, "z"), (2, 5, "a"), (3, 5, "b"), (4, 9, "c")]


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "v int")
    assert exact_percentiles(df, "v", [0.25, 0.5, 0.75]).first().p == [1.75, 3.0, 5.5]


def test_histogram_counts_sum_and_max_in_last_bin(spark):
    values = [0.0, 1.0, 2.5, 9.99, 10.0, 10.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = histogram(df, "v", 4).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 1, 0, 3]
    assert rows[0].lower == 0.0 and rows[-1].upper == 10.0


def test_histogram_of_a_constant_widens_the_range(spark):
    rows = histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 2).collect()
    assert [(r.lower, r.upper, r["count"]) for r in sorted(rows)] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_histogram_of_nothing_is_empty(spark):
    assert histogram(spark.createDataFrame([], "v double"), "v", 5).count() == 0


def test_pick_first_and_last_per_key(spark):
    df = spark.createDataFrame([(1, 1, 10, "a"), (1, 1, 12, "c"), (1, 1, 11, "b"), (2, 1, 5, "x")],
                               "k1 int, k2 int, rid long, v string")
    first = sorted(tuple(r) for r in pick_per_key(df, ["k1", "k2"], "rid").collect())
    last = sorted(tuple(r) for r in pick_per_key(df, ["k1", "k2"], "rid", last=True).collect())
    assert first == [(1, 1, 10, "a"), (2, 1, 5, "x")]
    assert last == [(1, 1, 12, "c"), (2, 1, 5, "x")]


def test_child_counts_zero_when_absent(spark):
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    child = spark.createDataFrame([(1,), (1,), (3,)], "k int")
    assert sorted(tuple(r) for r in child_counts(parent, child, ["k"], "n").collect()) == \
        [(1, 2), (2, 0)]
    assert sorted(tuple(r) for r in child_counts(parent, None, ["k"], "n").collect()) == \
        [(1, 0), (2, 0)]


def test_optional_filter(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "e string")
    assert filter_in_optional(df, "e", []).count() == 3
    assert [r.e for r in filter_in_optional(df, "e", ["a"]).collect()] == ["a"]


def test_no_python_udfs_in_query_plans(spark, sf_small):
    from paddock import jobs
    for name in ("championship_progression", "lap_time_trim", "build_fact_result",
                 "team_efficiency_by_era"):
        plan = getattr(jobs, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_count_columns_unchanged_by_partitioning(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"))
    a = sorted(tuple(r) for r in child_counts(df.distinct(), df, ["k"], "n").collect())
    b = sorted(tuple(r) for r in child_counts(df.distinct().repartition(3), df.repartition(5),
                                              ["k"], "n").collect())
    assert a == b
