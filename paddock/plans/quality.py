"""Data-quality checks on the warehouse and on the raw sources.

Every check returns rows of (check, subject, expected, actual, passed).
The counts of one report are a union of tagged single-row aggregates, so a
report is one job however many tables it covers; orphans are counted per key
before the anti join, so a key that most rows share is one row in it. A failed
check is reported, never raised.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.relational import pick_per_key
from paddock.plans.warehouse import Warehouse
from paddock.schemas import TABLE_SOURCE

log = logging.getLogger(__name__)

FOREIGN_KEYS = [
    ("driver_sk", "dim_driver"), ("team_sk", "dim_team"), ("circuit_sk", "dim_circuit"),
    ("race_sk", "dim_race"), ("status_sk", "dim_status"),
]
NOT_NULL_COLUMNS = ["driver_sk", "team_sk", "circuit_sk", "race_sk", "status_sk", "points"]
UNIQUE_KEYS = [
    ("fact_result", ["driver_sk", "race_sk"]), ("dim_driver", ["driver_id"]),
    ("dim_team", ["team_id"]), ("dim_circuit", ["circuit_id"]), ("dim_race", ["race_id"]),
    ("dim_status", ["status_id"]),
]


def tagged_count(df: DataFrame, subject: str, name: str = "actual") -> DataFrame:
    """One row (subject, <name>) with the row count of ``df``."""
    return df.groupBy().agg(F.count(F.lit(1)).cast("bigint").alias(name)) \
        .select(F.lit(subject).alias("subject"), name)


def orphan_count(child: DataFrame, key: str, parent: DataFrame, parent_key: str, subject: str,
                 name: str = "actual") -> DataFrame:
    """One row (subject, <name>): the rows of ``child`` whose key is NULL or that ``parent`` lacks."""
    per_key = child.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    keys = parent.select(F.col(parent_key).alias("_key"))
    return per_key.join(keys, "_key", "left_anti").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias(name)).select(F.lit(subject).alias("subject"), name)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _zero_expected(check: str, actual: DataFrame) -> DataFrame:
    """Rows of a check whose expected value is 0, from (subject, actual) rows."""
    return actual.select(F.lit(check).alias("check"), "subject",
                         F.lit(0).cast("bigint").alias("expected"), "actual",
                         (F.col("actual") == 0).alias("passed"))


def check_row_counts(sources: dict[str, DataFrame | None], wh: Warehouse) -> DataFrame:
    """Each warehouse table's rows against its source's rows; a missing source expects 0.

    All twelve counts are one job: a union of tagged single-row aggregates.
    """
    spark = wh.fact_result.sparkSession
    actual = _union([tagged_count(wh.table(t), t) for t in TABLE_SOURCE])
    present = [tagged_count(sources[s], t, "expected") for t, s in TABLE_SOURCE.items()
               if sources.get(s) is not None]
    absent = [(t, 0) for t, s in TABLE_SOURCE.items() if sources.get(s) is None]
    expected = _union(present + ([spark.createDataFrame(absent, "subject string, expected bigint")]
                                 if absent else []))
    order = spark.createDataFrame([(t, i) for i, t in enumerate(TABLE_SOURCE)],
                                  "subject string, _pos int")
    return (order.join(expected, "subject").join(actual, "subject").orderBy("_pos")
            .select(F.lit("row_count").alias("check"), "subject", "expected", "actual",
                    (F.col("expected") == F.col("actual")).alias("passed")))


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """Fact rows whose key is NULL or has no dimension row, per foreign key (one job)."""
    return _zero_expected("foreign_key", _union([
        orphan_count(wh.fact_result, key, wh.table(dim), key, key) for key, dim in FOREIGN_KEYS]))


def check_not_null(wh: Warehouse) -> DataFrame:
    """NULLs in the fact's five keys and points: one pass over the fact."""
    counts = wh.fact_result.agg(*[F.count_if(F.col(c).isNull()).alias(c)
                                  for c in NOT_NULL_COLUMNS])
    long = counts.unpivot([], NOT_NULL_COLUMNS, "subject", "actual")
    return long.select(F.lit("not_null").alias("check"), "subject",
                       F.lit(0).cast("bigint").alias("expected"),
                       F.col("actual").cast("bigint").alias("actual"),
                       (F.col("actual") == 0).alias("passed"))


def check_unique(wh: Warehouse) -> DataFrame:
    """Key values held by two or more rows (a key held three times counts once)."""
    counts = []
    for table, keys in UNIQUE_KEYS:
        repeated = (wh.table(table).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > 1))
        counts.append(tagged_count(repeated, f"{table}({','.join(keys)})"))
    return _zero_expected("unique", _union(counts))


def validate_warehouse(sources: dict[str, DataFrame | None], wh: Warehouse) -> DataFrame:
    """The 17 row-count, foreign-key and not-null checks plus a summary row."""
    checks = _union([check_row_counts(sources, wh), check_foreign_keys(wh), check_not_null(wh)])
    # The summary aggregates the same check plan inside one query, so the
    # counting stages run once and are reused.
    summary = checks.agg(F.count_if(~F.col("passed")).cast("bigint").alias("actual")).select(
        F.lit("all").alias("check"), F.lit("warehouse").alias("subject"),
        F.lit(0).cast("bigint").alias("expected"), "actual", (F.col("actual") == 0).alias("passed"))
    return checks.unionByName(summary)


def report_validation(report: DataFrame) -> bool:
    """Log every failed check (18 rows at most) and return whether all passed."""
    rows = report.collect()
    for row in rows:
        if not row.passed and row.check != "all":
            log.warning("check failed: %s %s expected %s, actual %s",
                        row.check, row.subject, row.expected, row.actual)
    summary = [r for r in rows if r.check == "all"]
    ok = bool(summary and summary[0].passed)
    log.info("warehouse validation %s", "passed" if ok else "failed")
    return ok


ORPHAN_LINKS = [
    ("results.driverId", "results", "driverId", "drivers", "driverId"),
    ("results.constructorId", "results", "constructorId", "constructors", "constructorId"),
    ("results.raceId", "results", "raceId", "races", "raceId"),
    ("results.statusId", "results", "statusId", "finish_status", "statusId"),
    ("races.circuitId", "races", "circuitId", "circuits", "circuitId"),
]


def source_orphans(sources: dict[str, DataFrame]) -> DataFrame:
    """Raw rows whose reference is NULL or points to no parent row, for five links."""
    return _union([orphan_count(sources[child], ccol, sources[parent], pcol, link, "orphans")
                   for link, child, ccol, parent, pcol in ORPHAN_LINKS]).select(F.col("subject").alias("link"), "orphans",
                                 (F.col("orphans") == 0).alias("ok"))


def constructor_points_reconciliation(results: DataFrame,
                                      constructor_results: DataFrame) -> DataFrame:
    """Per (race, constructor): points from the results (first delivery of each entry, as
    the load keeps it) against the constructor-results points.

    A pair present on one side only has NULL for the other side. ``disqualified`` is
    true when any constructor-results row of the pair has status ``D``. Both sides are
    aggregated on (raceId, constructorId) first, so the full outer join is co-partitioned.
    """
    first = pick_per_key(results.select("raceId", "driverId", "resultId", "constructorId",
                                        "points"), ["raceId", "driverId"], "resultId")
    from_results = (first.groupBy("raceId", "constructorId")
                    .agg(F.sum(F.coalesce(F.col("points"), F.lit(0.0)))
                         .cast("decimal(10,2)").alias("result_points")))
    from_constructors = (constructor_results.groupBy("raceId", "constructorId")
                         .agg(F.sum("points").cast("decimal(10,2)").alias("constructor_points"),
                              F.max(F.col("status") == F.lit("D")).alias("_disq")))
    both = from_results.join(from_constructors, ["raceId", "constructorId"], "full")
    return both.select(
        "raceId", "constructorId", "result_points", "constructor_points",
        (F.col("result_points") - F.col("constructor_points")).cast("decimal(11,2)")
        .alias("difference"),
        F.coalesce(F.col("_disq"), F.lit(False)).alias("disqualified"),
        F.coalesce(F.col("result_points") == F.col("constructor_points"), F.lit(False))
        .alias("agrees"))
