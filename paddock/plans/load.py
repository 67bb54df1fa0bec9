"""Loading the warehouse: sources to published, validated tables.

``warehouse_load`` reads the sources with their declared types, writes the
five dimensions, reads them back (so surrogate keys are computed once),
builds and writes the fact partitioned by season, publishes all six tables
in one manifest (paddock.sources.store) and validates the result. A second
run over the same sources publishes identical contents.

``reload_after_stop`` reruns the load over a store a stopped run left
behind: partial snapshots are detected and superseded, and readers keep
seeing the previous complete load until the new manifest is committed.

``fact_upsert`` merges a batch of deliveries into the fact, the last
delivery of each (driver, race) winning, and publishes a new fact snapshot.

``merge_delivery`` merges a later delivery of any sources into all six stored
tables: known dimension rows keep their surrogate keys, so the stored fact
stays valid, and new ones continue after the highest.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.labels import DEFAULT_RULES, StatusRules
from paddock.operators.relational import pick_per_key
from paddock.plans.fact import FactCounts, finish_fact, resolve_results
from paddock.plans.quality import report_validation, validate_warehouse
from paddock.plans.warehouse import (
    DIMENSIONS, TABLES, Warehouse, dimension_builders, warehouse_from,
)
from paddock.schemas import WAREHOUSE_SOURCES
from paddock.session import checkpoint_root
from paddock.sources.raw import extract_sources, locate
from paddock.sources.store import TableStore, current_timestamp_literal, register_catalog

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "table_name string, rows bigint"


@dataclass
class LoadResult:
    store: TableStore
    manifest: dict[str, str]
    warehouse: Warehouse
    validation: DataFrame
    passed: bool

    def summary(self) -> DataFrame:
        """One row per warehouse table with its row count after the load."""
        spark = self.store.spark
        parts = [self.warehouse.table(t).groupBy().agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit(t).alias("table_name"), F.col("rows").cast("bigint"))
                 for t in TABLES]
        return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame(
            [], SUMMARY_SCHEMA)


def open_warehouse(spark: SparkSession, root: str,
                   manifest: dict[str, str] | None = None) -> Warehouse:
    """The tables of the newest committed load under ``root``."""
    store = TableStore(spark, root)
    manifest = manifest or store.current_manifest()
    if not manifest:
        raise FileNotFoundError(f"no committed load under {root}")
    return Warehouse(**{t: store.read(t, manifest) for t in TABLES})


def warehouse_load(spark: SparkSession, source_dir: str, root: str,
                   namespace: str | None = None, rules: StatusRules = DEFAULT_RULES,
                   validate: bool = True) -> LoadResult:
    """Load the warehouse from ``source_dir`` into the store at ``root``."""
    sources, _report = extract_sources(spark, source_dir, WAREHOUSE_SOURCES)
    return load_sources(spark, sources, root, namespace, rules, validate)


def load_sources(spark: SparkSession, sources: dict[str, DataFrame | None], root: str,
                 namespace: str | None = None, rules: StatusRules = DEFAULT_RULES,
                 validate: bool = True) -> LoadResult:
    """Load the warehouse from typed source tables into the store at ``root``."""
    store, sources = TableStore(spark, root), dict(sources)
    for name in WAREHOUSE_SOURCES:
        sources.setdefault(name, None)
    builders = dimension_builders(sources, rules)
    written = _write_dimensions(store, builders)
    stored_dims = {name: spark.read.parquet(written[name]) for name in DIMENSIONS}
    counts = FactCounts()
    _, build = warehouse_from(sources, stored_dims, current_timestamp_literal(), counts)
    written["fact_result"] = store.write("fact_result", build.fact, partition_by=["season"])
    counts.report()
    store.publish(written)
    if namespace:
        register_catalog(spark, namespace, written)
    wh = open_warehouse(spark, root, written)
    validation = validate_warehouse(sources, wh)
    passed = report_validation(validation) if validate else True
    return LoadResult(store, written, wh, validation, passed)


def _write_dimensions(store: TableStore,
                      builders: dict[str, Callable[[], DataFrame]]) -> dict[str, str]:
    with ThreadPoolExecutor(max_workers=len(builders)) as pool:
        futures = {name: pool.submit(lambda n=name, b=build: store.write(n, b()))
                   for name, build in builders.items()}
        return {name: f.result() for name, f in futures.items()}


def reload_after_stop(spark: SparkSession, source_dir: str, root: str,
                      namespace: str | None = None,
                      rules: StatusRules = DEFAULT_RULES) -> LoadResult:
    """Rerun a load over a store a stopped run may have left part-written.

    Snapshots without a commit marker and committed snapshots no manifest
    names are reported and superseded; the rerun publishes a fresh,
    complete set of six tables.
    """
    store = TableStore(spark, root)
    current = store.current_manifest() or {}
    for table in TABLES:
        for snap in store.snapshots(table):
            if not snap.committed:
                log.warning("partial output of a stopped run: %s (superseded)", snap.path)
            elif snap.path not in current.values():
                log.warning("unpublished snapshot of a stopped run: %s (superseded)", snap.path)
    return warehouse_load(spark, source_dir, root, namespace, rules)


def source_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Identity of the sources' current files, in nested folders too: paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [source_dir.rstrip("/")]
    for name in WAREHOUSE_SOURCES:
        found = locate(spark, source_dir, name)
        if found is None:
            parts.append(f"{name}:absent")
            continue
        path = jvm.org.apache.hadoop.fs.Path(found[0])
        listing = path.getFileSystem(conf).listFiles(path, True)
        while listing.hasNext():
            status = listing.next()
            parts.append(f"{name}:{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()[:16]


_OPENED: dict[tuple[str, str], Warehouse] = {}


def loaded_warehouse(spark: SparkSession, source_dir: str, refresh: bool = False) -> Warehouse:
    """The warehouse of ``source_dir``, loading it once per set of source files.

    The load is published under the application's checkpoint folder, keyed by
    the sources' fingerprint, and reused by its later queries; changed sources
    get a fresh load. A source rewritten with its size and time unchanged looks
    the same: pass ``refresh`` to load it again.
    """
    key = (spark.sparkContext.applicationId, source_fingerprint(spark, source_dir))
    if key in _OPENED and not refresh:
        return _OPENED[key]
    root = f"{checkpoint_root(spark)}/paddock-warehouse/{key[1]}"
    store = TableStore(spark, root)
    manifest = None if refresh else store.current_manifest()
    if manifest is None:
        manifest = warehouse_load(spark, source_dir, root, validate=False).manifest
    wh = open_warehouse(spark, root, manifest)
    _OPENED[key] = wh
    return wh


def resolved_deliveries(spark: SparkSession, sources: dict[str, DataFrame | None],
                        wh: Warehouse, results: DataFrame | None = None) -> DataFrame:
    """Result rows turned into fact rows (keys resolved, measures derived, stops
    counted) before duplicate removal, with ``result_id``."""
    results = results if results is not None else sources["results"]
    resolved = resolve_results(results, sources["races"], wh.dim_driver, wh.dim_team,
                               wh.dim_circuit, wh.dim_race, wh.dim_status)
    return finish_fact(resolved, sources.get("pit_stops"), F.lit(None).cast("timestamp"))


def merge_last_delivery(current: DataFrame, batch: DataFrame,
                        loaded_at: Column | None = None) -> DataFrame:
    """Upsert ``batch`` into ``current`` by (driver_sk, race_sk).

    Keys absent from the batch keep their rows. For keys in the batch, the
    row with the highest result_id among the current row and the batch wins,
    and of one result's rows the batch's, so applying a batch twice changes
    nothing. An updated key keeps its loaded_at; a new key gets ``loaded_at``.
    """
    keys = ["driver_sk", "race_sk"]
    loaded_at = loaded_at if loaded_at is not None else F.current_timestamp()
    touched = batch.select(*keys).distinct()
    untouched = current.join(touched, keys, "left_anti")
    contenders = current.join(touched, keys, "left_semi").withColumn("_new", F.lit(False)).unionByName(
        batch.withColumn("loaded_at", F.lit(None).cast("timestamp")).withColumn("_new", F.lit(True)))
    first_loaded = contenders.groupBy(*keys).agg(F.min("loaded_at").alias("_first_loaded"))
    versions = contenders.withColumn("_version", F.struct("result_id", "_new")).drop("loaded_at", "_new")
    winners = pick_per_key(versions, keys, "_version", last=True)
    merged = (winners.join(first_loaded, keys)
              .withColumn("loaded_at", F.coalesce(F.col("_first_loaded"), loaded_at))
              .drop("_first_loaded"))
    return untouched.unionByName(merged.select(*current.columns))


def fact_upsert(spark: SparkSession, source_dir: str, root: str,
                batch_results: DataFrame | None = None) -> DataFrame:
    """Merge result deliveries into the published fact and publish the new snapshot.

    ``batch_results`` are raw typed result rows (default: the whole results
    source, applied in one batch). Returns the new fact as published.
    """
    store = TableStore(spark, root)
    manifest = store.current_manifest()
    if manifest is None:
        raise FileNotFoundError(f"no committed load under {root}; run warehouse_load first")
    wh = open_warehouse(spark, root, manifest)
    sources, _ = extract_sources(spark, source_dir, WAREHOUSE_SOURCES)
    batch = resolved_deliveries(spark, sources, wh, batch_results)
    merged = merge_last_delivery(wh.fact_result, batch, current_timestamp_literal())
    path = store.write("fact_result", merged, partition_by=["season"])
    new_manifest = dict(manifest, fact_result=path)
    store.publish(new_manifest)
    return store.read("fact_result", new_manifest)


NATURAL_KEYS = {"dim_driver": "driver_id", "dim_team": "team_id", "dim_circuit": "circuit_id",
                "dim_race": "race_id", "dim_status": "status_id"}


def merge_delivery(spark: SparkSession, sources: dict[str, DataFrame | None], root: str,
                   rules: StatusRules = DEFAULT_RULES) -> tuple[LoadResult, DataFrame]:
    """Merge a later delivery into the warehouse stored at ``root`` and publish all six tables.

    A dimension row whose natural id is stored keeps its surrogate key and takes the
    delivery's attributes; new ids get the keys after the highest stored one, by ascending
    id; stored rows that the delivery lacks stay. The fact is merged by (driver, race), the
    last delivery winning; ``races`` must hold the races of all delivered results. Merging
    the same delivery again changes nothing. Returns the validated load and a report:
    table_name, natural_id, sk and whether this delivery ``added`` the row.
    """
    store = TableStore(spark, root)
    before = open_warehouse(spark, root)

    def merged(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        rows = build()
        return rows.unionByName(before.table(name).join(
            rows.select(NATURAL_KEYS[name]), NATURAL_KEYS[name], "left_anti"))

    builders = dimension_builders(sources, rules, before)
    written = _write_dimensions(
        store, {name: lambda n=name, b=build: merged(n, b) for name, build in builders.items()})
    dims = {name: spark.read.parquet(path) for name, path in written.items()}
    batch = resolved_deliveries(spark, sources, Warehouse(fact_result=before.fact_result, **dims))
    fact = merge_last_delivery(before.fact_result, batch, current_timestamp_literal())
    written["fact_result"] = store.write("fact_result", fact, partition_by=["season"])
    store.publish(written)
    wh = open_warehouse(spark, root, written)
    validation = validate_warehouse(sources, wh)
    result = LoadResult(store, written, wh, validation, report_validation(validation))
    return result, reduce(DataFrame.unionByName, [
        _key_report(name, before.table(name), wh.table(name)) for name in DIMENSIONS])


def _key_report(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    natural, sk = NATURAL_KEYS[name], f"{name.removeprefix('dim_')}_sk"
    known = before.select(natural, F.lit(False).alias("_added"))
    return after.join(known, natural, "left").select(
        F.lit(name).alias("table_name"), F.col(natural).alias("natural_id"), F.col(sk).alias("sk"),
        F.coalesce("_added", F.lit(True)).alias("added"))
