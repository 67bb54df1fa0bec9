"""Declared column types of the raw sources and of the warehouse tables.

Raw sources arrive shaped like comma-separated exports: many values are
text, and missing values are spelled with tokens such as ``\\N``. Each raw
column is declared here with the type the load reads it as; reading applies
the null tokens and turns text that does not parse into NULL.
"""

from __future__ import annotations

# Raw source tables, in file column order: (column, Spark SQL type).
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "circuits": [
        ("circuitId", "bigint"), ("circuitRef", "string"), ("name", "string"),
        ("location", "string"), ("country", "string"), ("lat", "double"), ("lng", "double"),
    ],
    "finish_status": [("statusId", "bigint"), ("status", "string")],
    "drivers": [
        ("driverId", "bigint"), ("driverRef", "string"), ("number", "int"), ("code", "string"),
        ("forename", "string"), ("surname", "string"), ("dob", "date"), ("nationality", "string"),
    ],
    "constructors": [
        ("constructorId", "bigint"), ("constructorRef", "string"), ("name", "string"),
        ("nationality", "string"),
    ],
    "races": [
        ("raceId", "bigint"), ("year", "int"), ("round", "int"), ("circuitId", "bigint"),
        ("name", "string"), ("date", "date"), ("time", "string"),
    ],
    "results": [
        ("resultId", "bigint"), ("raceId", "bigint"), ("driverId", "bigint"),
        ("constructorId", "bigint"), ("number", "int"), ("grid", "int"), ("position", "int"),
        ("positionText", "string"), ("positionOrder", "int"), ("points", "double"),
        ("laps", "int"), ("time", "string"), ("milliseconds", "bigint"),
        ("fastestLapTime", "string"), ("statusId", "bigint"),
    ],
    "pit_stops": [
        ("raceId", "bigint"), ("driverId", "bigint"), ("stop", "int"), ("lap", "int"),
        ("time", "string"), ("duration", "string"), ("milliseconds", "bigint"),
    ],
    "lap_times": [
        ("raceId", "bigint"), ("driverId", "bigint"), ("lap", "int"), ("position", "int"),
        ("time", "string"), ("milliseconds", "bigint"),
    ],
    "qualifying": [
        ("qualifyId", "bigint"), ("raceId", "bigint"), ("driverId", "bigint"),
        ("constructorId", "bigint"), ("number", "int"), ("position", "int"),
        ("q1", "string"), ("q2", "string"), ("q3", "string"),
    ],
    "constructor_results": [
        ("constructorResultsId", "bigint"), ("raceId", "bigint"), ("constructorId", "bigint"),
        ("points", "double"), ("status", "string"),
    ],
}

# Sprint entries, a source beside the warehouse's own.
SPRINT_RESULTS = [
    ("resultId", "bigint"), ("raceId", "bigint"), ("driverId", "bigint"), ("points", "double"),
]

# The ten sources the load and the profiling read, in load order.
SOURCE_NAMES: list[str] = list(RAW_SCHEMAS)

# Sources the warehouse is built from.
WAREHOUSE_SOURCES = [
    "circuits", "finish_status", "drivers", "constructors", "races",
    "results", "pit_stops", "constructor_results",
]

DIM_DRIVER = [
    ("driver_sk", "int"), ("driver_id", "bigint"), ("driver_ref", "string"), ("number", "int"),
    ("code", "string"), ("driver_name", "string"), ("birth_date", "date"),
    ("nationality", "string"),
]
DIM_TEAM = [
    ("team_sk", "int"), ("team_id", "bigint"), ("team_ref", "string"), ("team_name", "string"),
    ("nationality", "string"), ("team_era", "string"),
]
DIM_CIRCUIT = [
    ("circuit_sk", "int"), ("circuit_id", "bigint"), ("circuit_ref", "string"),
    ("circuit_name", "string"), ("locality", "string"), ("country", "string"),
    ("latitude", "decimal(9,6)"), ("longitude", "decimal(9,6)"),
]
DIM_RACE = [
    ("race_sk", "int"), ("race_id", "bigint"), ("race_date", "date"), ("year", "smallint"),
    ("race_name", "string"), ("round", "smallint"), ("season", "smallint"),
    ("race_era", "string"),
]
DIM_STATUS = [
    ("status_sk", "int"), ("status_id", "bigint"), ("description", "string"),
    ("category", "string"),
]
FACT_RESULT = [
    ("driver_sk", "int"), ("team_sk", "int"), ("circuit_sk", "int"), ("race_sk", "int"),
    ("status_sk", "int"), ("grid", "smallint"), ("finish", "smallint"),
    ("points", "decimal(5,2)"), ("laps", "smallint"), ("stops", "smallint"),
    ("total_ms", "bigint"), ("gain", "smallint"), ("is_dnf", "boolean"), ("season", "smallint"),
]

# Columns the stored fact carries besides the measures: the delivery a row
# comes from (for last-delivery-wins merges) and the load time.
FACT_LINEAGE = [("result_id", "bigint"), ("loaded_at", "timestamp")]

WAREHOUSE_TABLES: dict[str, list[tuple[str, str]]] = {
    "dim_driver": DIM_DRIVER,
    "dim_team": DIM_TEAM,
    "dim_circuit": DIM_CIRCUIT,
    "dim_race": DIM_RACE,
    "dim_status": DIM_STATUS,
    "fact_result": FACT_RESULT,
}

# What the catalog says about the tables, and about columns whose name does not say it all.
TABLE_COMMENTS = {
    "dim_driver": "One row per driver",
    "dim_team": "One row per constructor, with the era of the median year of its results",
    "dim_circuit": "One row per circuit",
    "dim_race": "One row per race of the calendar",
    "dim_status": "One row per finishing status, with its category",
    "fact_result": "One row per driver and race",
}
COLUMN_COMMENTS = {
    "driver_sk": "Surrogate key of the driver", "team_sk": "Surrogate key of the constructor",
    "circuit_sk": "Surrogate key of the circuit", "race_sk": "Surrogate key of the race",
    "status_sk": "Surrogate key of the finishing status",
    "grid": "Starting slot; 0 is the pit lane", "finish": "Place in the final classification, retirements included",
    "stops": "Recorded pit stops; 0 also where none were recorded", "total_ms": "Race time in milliseconds",
    "gain": "Places gained: grid less finish", "is_dnf": "Whether the driver did not finish",
    "team_era": "Era of the median year of the team results", "race_era": "Era of the season",
    "result_id": "Delivery that the row comes from", "loaded_at": "When the row was first loaded",
}

# Which raw source each warehouse table is loaded from.
TABLE_SOURCE = {
    "dim_driver": "drivers",
    "dim_team": "constructors",
    "dim_circuit": "circuits",
    "dim_race": "races",
    "dim_status": "finish_status",
    "fact_result": "results",
}


def stored_schema(table: str) -> str | None:
    """The declared columns of a stored warehouse table, as DDL; None for other tables."""
    spec = WAREHOUSE_TABLES.get(table)
    if spec is None:
        return None
    return ", ".join(f"{name} {kind}" for name, kind in spec + (FACT_LINEAGE if table == "fact_result" else []))


def column_names(spec: list[tuple[str, str]]) -> list[str]:
    return [name for name, _ in spec]
