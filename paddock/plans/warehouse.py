"""The warehouse: five dimensions and the result fact, as DataFrames.

A Warehouse is either planned from raw sources (``Warehouse.from_sources``)
or opened from tables a load has published (paddock.plans.load). The
analytic queries take a Warehouse, so they run unchanged on either.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from paddock.functions.labels import DEFAULT_RULES, StatusRules
from paddock.operators.keys import continued_key, dense_key
from paddock.plans.dimensions import (
    Numbering, build_dim_circuit, build_dim_driver, build_dim_race, build_dim_status,
    build_dim_team,
)
from paddock.plans.fact import FactBuild, FactCounts, plan_fact
from paddock.schemas import WAREHOUSE_SOURCES
from paddock.sources.raw import read_sources

DIMENSIONS = ["dim_driver", "dim_team", "dim_circuit", "dim_race", "dim_status"]
TABLES = DIMENSIONS + ["fact_result"]


@dataclass
class Warehouse:
    dim_driver: DataFrame
    dim_team: DataFrame
    dim_circuit: DataFrame
    dim_race: DataFrame
    dim_status: DataFrame
    fact_result: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    def register_views(self, prefix: str = "") -> None:
        """Expose every table as a session view (``<prefix><table>``) for SQL."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{name}")

    @staticmethod
    def from_sources(spark: SparkSession, folder: str, rules: StatusRules = DEFAULT_RULES,
                     loaded_at: Column | None = None) -> Warehouse:
        return plan_warehouse(spark, folder, rules, loaded_at)[0]


def dimension_builders(sources: dict[str, DataFrame | None], rules: StatusRules = DEFAULT_RULES,
                       stored: Warehouse | None = None) -> dict[str, Callable[[], DataFrame]]:
    """One planning function per dimension; each runs a small job for its key ranges,
    so independent dimensions can be planned (and written) concurrently.

    With a ``stored`` warehouse, rows that it knows keep their surrogate keys."""
    def numbering(table: str) -> Numbering:
        return continued_key(stored.table(table)) if stored else dense_key

    def need(name: str) -> DataFrame:
        if sources.get(name) is None:
            raise FileNotFoundError(f"source {name!r} is required to build the warehouse")
        return sources[name]
    return {
        "dim_driver": lambda: build_dim_driver(need("drivers"), numbering("dim_driver")),
        "dim_team": lambda: build_dim_team(need("constructors"),
                                           sources.get("constructor_results"),
                                           sources.get("races"), numbering("dim_team")),
        "dim_circuit": lambda: build_dim_circuit(need("circuits"), numbering("dim_circuit")),
        "dim_race": lambda: build_dim_race(need("races"), numbering("dim_race")),
        "dim_status": lambda: build_dim_status(need("finish_status"), rules, numbering("dim_status")),
    }


def dimensions_from(sources: dict[str, DataFrame | None],
                    rules: StatusRules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """Plan the five dimensions from typed sources (a missing helper table may be None)."""
    builders = dimension_builders(sources, rules)
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(build) for name, build in builders.items()}
        return {name: future.result() for name, future in futures.items()}


def read_warehouse_sources(spark: SparkSession, folder: str) -> dict[str, DataFrame | None]:
    return read_sources(spark, folder, WAREHOUSE_SOURCES)


def build_dimensions(spark: SparkSession, folder: str,
                     rules: StatusRules = DEFAULT_RULES) -> dict[str, DataFrame]:
    return dimensions_from(read_warehouse_sources(spark, folder), rules)


def plan_warehouse(spark: SparkSession, folder: str, rules: StatusRules = DEFAULT_RULES,
                   loaded_at: Column | None = None,
                   dims: dict[str, DataFrame] | None = None) -> tuple[Warehouse, FactBuild]:
    """Plan all six tables from the raw sources in ``folder``."""
    sources = read_warehouse_sources(spark, folder)
    dims = dims or dimensions_from(sources, rules)
    return warehouse_from(sources, dims, loaded_at)


def warehouse_from(sources: dict[str, DataFrame | None], dims: dict[str, DataFrame],
                   loaded_at: Column | None = None,
                   observed: FactCounts | None = None) -> tuple[Warehouse, FactBuild]:
    """Plan the fact over the given dimensions and wrap all six tables."""
    if sources.get("results") is None or sources.get("races") is None:
        raise FileNotFoundError("sources 'results' and 'races' are required to build the fact")
    build = plan_fact(sources["results"], sources["races"], sources.get("pit_stops"), dims,
                      loaded_at, observed)
    return Warehouse(fact_result=build.fact, **dims), build
