"""The five dimensions of the star schema, built from the typed raw sources.

Each dimension has one row per source row and a dense surrogate key 1..N in
ascending natural-id order (paddock.operators.keys.dense_key). Dimensions
are overwritten on every load (slowly changing dimension type 1). A merge
into a stored warehouse passes another way of ``numbering`` the rows, which
keeps the keys that are in use (paddock.operators.keys.continued_key).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.functions.labels import (
    DEFAULT_RULES, UNKNOWN_ERA, StatusRules, era_label, status_category,
)
from paddock.operators.keys import dense_key
from paddock.schemas import (
    DIM_CIRCUIT, DIM_DRIVER, DIM_RACE, DIM_STATUS, DIM_TEAM, column_names,
)

# Adds a surrogate key to rows: (rows, natural key column, surrogate key column) -> rows.
Numbering = Callable[[DataFrame, str, str], DataFrame]

# Leading or trailing white space of any kind, Unicode included.
EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def full_name(first, last):
    """First and last name joined by one space, a NULL part taken as empty,
    then stripped of surrounding white space; never NULL."""
    joined = F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
    return F.regexp_replace(joined, EDGE_SPACE, "")


def _finish(df: DataFrame, spec) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in spec])


def build_dim_driver(drivers: DataFrame, numbering: Numbering = dense_key) -> DataFrame:
    """One row per driver: key, reference, number, code, full name, birth date, nationality."""
    base = drivers.select(
        F.col("driverId").alias("driver_id"),
        F.col("driverRef").alias("driver_ref"),
        F.col("number").cast("int").alias("number"),
        F.col("code"),
        full_name(F.col("forename"), F.col("surname")).alias("driver_name"),
        F.col("dob").alias("birth_date"),
        F.col("nationality"),
    )
    return _finish(numbering(base, "driver_id", "driver_sk"), DIM_DRIVER)


def team_median_year(constructor_results: DataFrame, races: DataFrame) -> DataFrame:
    """Median race year of each team's constructor-result rows (repeated rows count).

    Rows whose race is missing carry no year; a team whose rows have no
    known year gets a NULL median. Years are counted per value first, so the
    median's state per team holds one entry per distinct year.
    """
    years = (constructor_results.select("constructorId", "raceId")
             .join(races.select("raceId", "year"), "raceId", "left"))
    per_year = years.groupBy("constructorId", "year").agg(F.count(F.lit(1)).alias("_n"))
    return per_year.groupBy("constructorId").agg(
        F.percentile(F.col("year"), F.lit(0.5), F.col("_n")).alias("median_year"))


def build_dim_team(constructors: DataFrame, constructor_results: DataFrame | None,
                   races: DataFrame | None, numbering: Numbering = dense_key) -> DataFrame:
    """One row per constructor, with the era of the median year of its result rows.

    A team with no constructor-result rows gets a NULL era; one whose rows
    have no known year gets the unknown era. Without constructor results or
    races, every team gets the unknown era.
    """
    base = constructors.select(
        F.col("constructorId").alias("team_id"),
        F.col("constructorRef").alias("team_ref"),
        F.col("name").alias("team_name"),
        F.col("nationality"),
    )
    if constructor_results is None or races is None:
        with_era = base.withColumn("team_era", F.lit(UNKNOWN_ERA))
    else:
        medians = team_median_year(constructor_results, races)
        has_rows = constructor_results.select(F.col("constructorId").alias("team_id")) \
            .distinct().withColumn("_has_rows", F.lit(True))
        with_era = (base
                    .join(medians.withColumnRenamed("constructorId", "team_id"), "team_id", "left")
                    .join(has_rows, "team_id", "left")
                    .withColumn("team_era",
                                F.when(F.col("_has_rows").isNull(), F.lit(None).cast("string"))
                                .otherwise(era_label(F.col("median_year")))))
    return _finish(numbering(with_era, "team_id", "team_sk"), DIM_TEAM)


def build_dim_circuit(circuits: DataFrame, numbering: Numbering = dense_key) -> DataFrame:
    """One row per circuit: names unchanged and coordinates as decimal(9,6)."""
    base = circuits.select(
        F.col("circuitId").alias("circuit_id"),
        F.col("circuitRef").alias("circuit_ref"),
        F.col("name").alias("circuit_name"),
        F.col("location").alias("locality"),
        F.col("country"),
        F.col("lat").try_cast("decimal(9,6)").alias("latitude"),
        F.col("lng").try_cast("decimal(9,6)").alias("longitude"),
    )
    return _finish(numbering(base, "circuit_id", "circuit_sk"), DIM_CIRCUIT)


def build_dim_race(races: DataFrame, numbering: Numbering = dense_key) -> DataFrame:
    """One row per race: date, season, round, name and era. Keys follow race id, not date."""
    base = races.select(
        F.col("raceId").alias("race_id"),
        F.col("date").alias("race_date"),
        F.col("year").cast("smallint").alias("year"),
        F.col("name").alias("race_name"),
        F.col("round").cast("smallint").alias("round"),
        F.col("year").cast("smallint").alias("season"),
        era_label(F.col("year")).alias("race_era"),
    )
    return _finish(numbering(base, "race_id", "race_sk"), DIM_RACE)


def build_dim_status(status: DataFrame, rules: StatusRules = DEFAULT_RULES,
                     numbering: Numbering = dense_key) -> DataFrame:
    """One row per finishing status with its category (first matching rule)."""
    base = status.select(
        F.col("statusId").alias("status_id"),
        F.col("status").alias("description"),
        status_category(F.col("status"), rules).alias("category"),
    )
    return _finish(numbering(base, "status_id", "status_sk"), DIM_STATUS)


DIMENSION_COLUMNS = {
    "dim_driver": column_names(DIM_DRIVER),
    "dim_team": column_names(DIM_TEAM),
    "dim_circuit": column_names(DIM_CIRCUIT),
    "dim_race": column_names(DIM_RACE),
    "dim_status": column_names(DIM_STATUS),
}
