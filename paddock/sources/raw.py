"""Reading the raw sources.

A source is a table file in a folder: ``<name>.parquet`` (file or folder) or
``<name>.csv`` with a header row. Either way it is read with its declared
column types (paddock.schemas.RAW_SCHEMAS): columns are selected by name,
extra columns are ignored, null tokens become NULL and text that does not
parse becomes NULL.
"""

from __future__ import annotations

import logging
import warnings
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.parsing import coerce
from paddock.schemas import RAW_SCHEMAS, SOURCE_NAMES
from paddock.sources import files

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv")

# Columns that hold a number which is truncated to an integer when read,
# such as a race time in milliseconds exported as '5490740.0'.
TRUNCATED_COLUMNS = {("results", "milliseconds")}


def locate(spark: SparkSession, folder: str, name: str) -> tuple[str, str] | None:
    """(path, format) of a source in ``folder``, or None when it is absent."""
    for fmt in FORMATS:
        path = f"{folder.rstrip('/')}/{name}.{fmt}"
        if files.exists(spark, path):
            return path, fmt
    return None


def read_stored(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    """A table file as stored: Parquet with its own types, CSV all as text."""
    if fmt == "csv":
        return (spark.read.option("header", True).option("escape", '"')
                .option("inferSchema", False).option("mode", "PERMISSIVE").csv(path))
    return spark.read.parquet(path)


def typed(df: DataFrame, name: str, schema: list[tuple[str, str]] | None = None) -> DataFrame:
    """Select the declared columns of a stored source and bring them to their types."""
    schema = schema or RAW_SCHEMAS[name]
    stored = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = []
    for column, dtype in schema:
        if column in stored:
            cols.append(coerce(F.col(f"`{column}`"), stored[column], dtype,
                               (name, column) in TRUNCATED_COLUMNS).alias(column))
        else:
            cols.append(F.lit(None).cast(dtype).alias(column))
    return df.select(*cols)


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """One source with its declared types, or None when the folder lacks it."""
    found = locate(spark, folder, name)
    if found is None:
        return None
    return typed(read_stored(spark, *found), name)


def read_sources(spark: SparkSession, folder: str,
                 names: list[str]) -> dict[str, DataFrame | None]:
    """Several sources at once; their schemas are read concurrently."""
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(names)))) as pool:
        return dict(zip(names, pool.map(lambda n: read_source(spark, folder, n), names)))


def require_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    df = read_source(spark, folder, name)
    if df is None:
        raise FileNotFoundError(f"source {name!r} not found in {folder}")
    return df


def extract_sources(spark: SparkSession, folder: str,
                    names: list[str] | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Read every requested source; absent ones are skipped with a warning.

    Returns the typed tables and a report with one row per requested name:
    source, present, rows (repeated rows count) and columns (of the stored
    source). The report's counts are one Spark job over all present sources.
    """
    names = list(names or SOURCE_NAMES)
    tables: dict[str, DataFrame] = {}
    parts = []
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(names)))) as pool:
        located = list(pool.map(lambda n: _located_stored(spark, folder, n), names))
    for name, (found, stored) in zip(names, located):
        if found is None:
            warnings.warn(f"source {name!r} is absent from {folder}; skipped", stacklevel=2)
            log.warning("source %s is absent from %s; skipped", name, folder)
            parts.append(spark.range(1).select(
                F.lit(name).alias("source"), F.lit(False).alias("present"),
                F.lit(0).cast("bigint").alias("rows"), F.lit(0).alias("columns")))
            continue
        tables[name] = typed(stored, name) if name in RAW_SCHEMAS else stored
        parts.append(stored.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"), F.lit(True).alias("present"),
            F.col("rows").cast("bigint"), F.lit(len(stored.columns)).alias("columns")))
    report = reduce(DataFrame.unionByName, parts)
    return tables, report


def _located_stored(spark: SparkSession, folder: str, name: str):
    found = locate(spark, folder, name)
    return found, (read_stored(spark, *found) if found else None)


def table_files(spark: SparkSession, folder: str) -> list[tuple[str, str, str]]:
    """(table name, path, format) of every table file directly in ``folder``."""
    found = []
    for entry, _is_dir in sorted(files.list_children(spark, folder)):
        for fmt in FORMATS:
            suffix = f".{fmt}"
            if entry.endswith(suffix) and not entry.startswith(("_", ".")):
                found.append((entry[: -len(suffix)], f"{folder.rstrip('/')}/{entry}", fmt))
    return found


INVENTORY_SCHEMA = "source string, column_names array<string>, rows bigint, columns int"


def source_inventory(spark: SparkSession, folder: str, preview_rows: int = 0) -> DataFrame:
    """One row per table file in a folder: name, column names in file order,
    row count (repeated rows included) and column count.

    Column names come from file metadata on the driver; the row counts are a
    single Spark job. ``preview_rows`` > 0 logs the first rows of each file.
    """
    parts = []
    found = table_files(spark, folder)
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(found)))) as pool:
        stored_all = list(pool.map(lambda f: read_stored(spark, f[1], f[2]), found))
    for (name, _path, _fmt), stored in zip(found, stored_all):
        if preview_rows:
            for row in stored.limit(preview_rows).collect():
                log.info("%s: %s", name, row)
        cols = stored.columns
        parts.append(stored.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("source"),
            F.array(*[F.lit(c) for c in cols]).cast("array<string>").alias("column_names"),
            F.col("rows").cast("bigint"), F.lit(len(cols)).alias("columns")))
    if not parts:
        return spark.createDataFrame([], INVENTORY_SCHEMA)
    return reduce(DataFrame.unionByName, parts)
