"""The result fact: one row per driver per race.

Every raw result row has its five keys resolved through the dimensions
(inner joins: a row with any unknown driver, team, race, circuit of the race
or status is dropped). Of the resolved rows, the first delivery (lowest
resultId) of each (driver, race) is kept. Pit stops are counted per
(race, driver) before they are joined, so the join sees one row per entry.

Join strategy: the circuit and status dimensions never grow and are
broadcast explicitly. The driver, team and race dimensions grow with the
number of races, so the choice is left to adaptive execution, which
broadcasts them only when their measured size is under the threshold and
otherwise runs a sort-merge join (with skew splitting for hot keys such as
a team that enters most races). Deduplication and stop counting both
aggregate on (raceId, driverId), so their join needs no further shuffle.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from paddock.functions.labels import FINISHED
from paddock.operators.relational import child_counts, pick_per_key
from paddock.schemas import FACT_RESULT, column_names

log = logging.getLogger(__name__)

FACT_COLUMNS = column_names(FACT_RESULT)
ENTRY_KEYS = ["raceId", "driverId"]


def race_keys(races: DataFrame, dim_race: DataFrame, dim_circuit: DataFrame) -> DataFrame:
    """race_id -> race_sk, circuit_sk and season; races whose circuit is unknown drop out."""
    circuits = F.broadcast(dim_circuit.select(F.col("circuit_id").alias("circuitId"),
                                              "circuit_sk"))
    return (dim_race.select("race_id", "race_sk", "season")
            .join(races.select(F.col("raceId").alias("race_id"), "circuitId"), "race_id")
            .join(circuits, "circuitId")
            .select(F.col("race_id").alias("raceId"), "race_sk", "circuit_sk", "season"))


def resolve_results(results: DataFrame, races: DataFrame, dim_driver: DataFrame,
                    dim_team: DataFrame, dim_circuit: DataFrame, dim_race: DataFrame,
                    dim_status: DataFrame) -> DataFrame:
    """Raw result rows whose five keys all resolve, with keys and measures.

    Repeated rows and corrections are all still present.
    """
    drivers = dim_driver.select(F.col("driver_id").alias("driverId"), "driver_sk")
    teams = dim_team.select(F.col("team_id").alias("constructorId"), "team_sk")
    statuses = F.broadcast(dim_status.select(
        F.col("status_id").alias("statusId"), "status_sk",
        (F.col("category") != F.lit(FINISHED)).alias("is_dnf")))
    keyed = (results
             .join(drivers, "driverId")
             .join(teams, "constructorId")
             .join(race_keys(races, dim_race, dim_circuit), "raceId")
             .join(statuses, "statusId"))
    return keyed.select(
        "raceId", "driverId", "resultId", "driver_sk", "team_sk", "circuit_sk", "race_sk",
        "status_sk",
        F.col("grid").cast("smallint").alias("grid"),
        F.col("positionOrder").cast("smallint").alias("finish"),
        F.coalesce(F.col("points"), F.lit(0.0)).cast("decimal(5,2)").alias("points"),
        F.coalesce(F.col("laps"), F.lit(0)).cast("smallint").alias("laps"),
        F.col("milliseconds").cast("bigint").alias("total_ms"),
        (F.col("grid") - F.col("positionOrder")).cast("smallint").alias("gain"),
        "is_dnf", "season")


def finish_fact(entries: DataFrame, pit_stops: DataFrame | None,
                loaded_at: Column | None = None) -> DataFrame:
    """Attach stop counts and lineage to one-row-per-entry resolved results."""
    with_stops = child_counts(entries, pit_stops.select(*ENTRY_KEYS) if pit_stops is not None
                              else None, ENTRY_KEYS, "stops")
    return with_stops.select(
        *[F.col(c) if c != "stops" else F.col("stops").cast("smallint").alias("stops")
          for c in FACT_COLUMNS],
        F.col("resultId").alias("result_id"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"))


def build_fact_result(results: DataFrame, races: DataFrame, pit_stops: DataFrame | None,
                      dim_driver: DataFrame, dim_team: DataFrame, dim_circuit: DataFrame,
                      dim_race: DataFrame, dim_status: DataFrame,
                      loaded_at: Column | None = None) -> DataFrame:
    """The fact with lineage columns (result_id, loaded_at); first delivery wins."""
    resolved = resolve_results(results, races, dim_driver, dim_team, dim_circuit,
                               dim_race, dim_status)
    first = pick_per_key(resolved, ENTRY_KEYS, "resultId", last=False)
    return finish_fact(first, pit_stops, loaded_at)


def fact_columns(fact: DataFrame) -> DataFrame:
    """The fact's measured columns without lineage."""
    return fact.select(*FACT_COLUMNS)


@dataclass
class FactBuild:
    """The fact together with what it was built from, for reporting dropped rows."""
    results: DataFrame
    resolved: DataFrame
    fact: DataFrame

    def reconciliation(self) -> DataFrame:
        """One row: raw_rows = loaded + unresolved + duplicates."""
        parts = [df.groupBy().agg(F.count(F.lit(1)).alias("n")).select(F.lit(tag).alias("t"), "n")
                 for tag, df in (("raw", self.results), ("resolved", self.resolved),
                                 ("loaded", self.fact))]
        counts = parts[0].unionByName(parts[1]).unionByName(parts[2]).agg(
            *[F.max(F.when(F.col("t") == tag, F.col("n"))).alias(tag)
              for tag in ("raw", "resolved", "loaded")])
        return counts.select(
            F.col("raw").cast("bigint").alias("raw_rows"),
            F.col("loaded").cast("bigint").alias("loaded"),
            (F.col("raw") - F.col("resolved")).cast("bigint").alias("unresolved"),
            (F.col("resolved") - F.col("loaded")).cast("bigint").alias("duplicates"))

    def report(self) -> dict:
        """Log and return the counts of rows dropped as unresolved and as repeated."""
        row = self.reconciliation().first().asDict()
        log.info("fact_result: %(raw_rows)d raw rows, %(loaded)d loaded, "
                 "%(unresolved)d dropped for unresolved keys, "
                 "%(duplicates)d dropped as repeated (driver, race)", row)
        return row


def plan_fact(results: DataFrame, races: DataFrame, pit_stops: DataFrame | None,
              dims: dict[str, DataFrame], loaded_at: Column | None = None,
              observed: "FactCounts | None" = None) -> FactBuild:
    """Plan the fact; with ``observed``, the raw, resolved and loaded row counts are
    collected while the fact is computed, with no extra pass over the data."""
    if observed is not None:
        results = results.observe(observed.raw, F.count(F.lit(1)).alias("rows"))
    resolved = resolve_results(results, races, dims["dim_driver"], dims["dim_team"],
                               dims["dim_circuit"], dims["dim_race"], dims["dim_status"])
    if observed is not None:
        resolved = resolved.observe(observed.resolved, F.count(F.lit(1)).alias("rows"))
    first = pick_per_key(resolved, ENTRY_KEYS, "resultId", last=False)
    fact = finish_fact(first, pit_stops, loaded_at)
    if observed is not None:
        fact = fact.observe(observed.loaded, F.count(F.lit(1)).alias("rows"))
    return FactBuild(results, resolved, fact)


class FactCounts:
    """Row counts observed while the fact is written (paddock.plans.load)."""

    def __init__(self) -> None:
        self.raw = Observation("fact_raw_rows")
        self.resolved = Observation("fact_resolved_rows")
        self.loaded = Observation("fact_loaded_rows")

    @staticmethod
    def _rows(observed: Observation) -> int:
        """An input found empty at run time is planned away, and its observation with it."""
        try:
            return observed.get["rows"]
        except Py4JJavaError:
            return 0

    def report(self) -> dict:
        """After the write: log and return the reconciliation counts."""
        raw, resolved, loaded = (self._rows(o) for o in (self.raw, self.resolved, self.loaded))
        row = {"raw_rows": raw, "loaded": loaded, "unresolved": raw - resolved,
               "duplicates": resolved - loaded}
        log.info("fact_result: %(raw_rows)d raw rows, %(loaded)d loaded, "
                 "%(unresolved)d dropped for unresolved keys, "
                 "%(duplicates)d dropped as repeated (driver, race)", row)
        return row


def pit_stop_counts(results: DataFrame, pit_stops: DataFrame | None) -> DataFrame:
    """Every distinct (raceId, driverId) of the results with its number of pit-stop rows."""
    entries = results.select(*ENTRY_KEYS).distinct()
    return child_counts(entries, pit_stops.select(*ENTRY_KEYS) if pit_stops is not None
                        else None, ENTRY_KEYS, "stops")


def duplicate_entry_report(results: DataFrame) -> DataFrame:
    """Every (raceId, driverId) delivered in two or more rows, and which row each load keeps."""
    return (results.groupBy(*ENTRY_KEYS)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("resultId").alias("distinct_ids"),
                 F.min("resultId").alias("kept_result_id"),
                 F.max("resultId").alias("last_result_id"))
            .where(F.col("rows") > 1)
            .select(*ENTRY_KEYS, "rows", F.col("distinct_ids").cast("bigint"),
                    "kept_result_id", "last_result_id",
                    (F.col("rows") - 1).alias("removed")))
