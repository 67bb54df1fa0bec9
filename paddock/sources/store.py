"""Snapshot table store: publish whole tables atomically on plain Parquet.

Parquet folders cannot be updated in place, and overwriting a table that
the same plan reads fails. Every write therefore goes to a new snapshot
folder ``<root>/<table>/v-<stamp>-<run>``; Spark's commit protocol writes
``_SUCCESS`` only after every task has committed, so a snapshot without it
is the partial output of a stopped run and is never read.

A load publishes a *manifest*, a tiny Spark-written table listing one
snapshot per table, after all of its tables are committed. Readers resolve
tables through the newest committed manifest, so they see either the whole
previous load or the whole new one, never a mix or a partly written table.
Snapshots are never rewritten, so a rerun of a stopped load simply writes
fresh snapshots and a new manifest.
"""

from __future__ import annotations

import datetime as _dt
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.schemas import COLUMN_COMMENTS, TABLE_COMMENTS, WAREHOUSE_TABLES, stored_schema
from paddock.sources import files

log = logging.getLogger(__name__)

MANIFESTS = "_manifests"


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


@dataclass
class Snapshot:
    table: str
    path: str
    committed: bool


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    run_id: str = field(default_factory=new_run_id)

    def __post_init__(self) -> None:
        self.root = self.root.rstrip("/")

    # writing -------------------------------------------------------------
    def snapshot_path(self, table: str) -> str:
        return f"{self.root}/{table}/v-{self.run_id}"

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as this run's snapshot of ``table``; returns its folder.

        A rerun within the same run id replaces the snapshot it wrote before,
        so a retried write is idempotent.
        """
        path = self.snapshot_path(table)
        # A fresh folder is written whole; static mode keeps the commit marker
        # whatever partition-overwrite mode the session uses.
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, tables: dict[str, str]) -> str:
        """Commit a manifest naming one snapshot per table; the tables become current."""
        for table, path in tables.items():
            if not files.is_committed(self.spark, path):
                raise RuntimeError(f"snapshot of {table} at {path} is not committed")
        manifest = f"{self.root}/{MANIFESTS}/m-{self.run_id}"
        rows = [(t, p) for t, p in sorted(tables.items())]
        (self.spark.createDataFrame(rows, "table_name string, path string")
         .coalesce(1).write.mode("overwrite").json(manifest))
        return manifest

    # reading -------------------------------------------------------------
    def snapshots(self, table: str) -> list[Snapshot]:
        out = []
        for name, is_dir in sorted(files.list_children(self.spark, f"{self.root}/{table}")):
            if is_dir and name.startswith("v-"):
                path = f"{self.root}/{table}/{name}"
                out.append(Snapshot(table, path, files.is_committed(self.spark, path)))
        return out

    def partial_snapshots(self, table: str) -> list[Snapshot]:
        """Snapshots a stopped run left without a commit marker."""
        return [s for s in self.snapshots(table) if not s.committed]

    def current_manifest(self) -> dict[str, str] | None:
        folder = f"{self.root}/{MANIFESTS}"
        committed = [name for name, is_dir in sorted(files.list_children(self.spark, folder))
                     if is_dir and files.is_committed(self.spark, f"{folder}/{name}")]
        if not committed:
            return None
        rows = self.spark.read.schema("table_name string, path string") \
            .json(f"{folder}/{committed[-1]}").collect()
        return {r.table_name: r.path for r in rows}

    def read(self, table: str, manifest: dict[str, str] | None = None) -> DataFrame:
        manifest = manifest if manifest is not None else self.current_manifest()
        if not manifest or table not in manifest:
            raise FileNotFoundError(f"no published snapshot of {table} under {self.root}")
        declared = stored_schema(table)
        reader = self.spark.read.schema(declared) if declared else self.spark.read
        return reader.parquet(manifest[table])


def register_catalog(spark: SparkSession, namespace: str, tables: dict[str, str]) -> None:
    """Expose published snapshots for SQL as ``<namespace>.<table>``, all of them in one step.

    Each name is a view of its table's snapshots, which are partitions of
    ``<table>_loads``, restricted to the newest row of ``<namespace>.loads``. The new
    snapshots are added first, unseen; one insert into ``loads`` then switches every
    table. A registration that stops at any point leaves readers with one whole load.
    Views of dimensions also have the load time, as ``loaded_at``.
    """
    load = new_run_id()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.loads (load STRING, loaded_at TIMESTAMP) USING parquet "
              "COMMENT 'Published loads; the tables show the newest'")
    for table, path in tables.items():
        declared = stored_schema(table) or spark.read.parquet(path).schema.toDDL()
        parts = [name for name, is_dir in files.list_children(spark, path) if is_dir and "=" in name]
        keys = sorted({name.split("=")[0] for name in parts})
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}_loads` ({declared}, load STRING) USING parquet "
                  f"PARTITIONED BY ({', '.join(['load', *keys])})")
        places = [(f", {name}", f"{path}/{name}") for name in parts] if keys else [("", path)]
        if places:
            spark.sql(f"ALTER TABLE `{namespace}`.`{table}_loads` ADD " + " ".join(
                f"PARTITION (load='{load}'{part}) LOCATION '{place}'" for part, place in places))
    spark.sql(f"INSERT INTO `{namespace}`.loads VALUES ('{load}', current_timestamp())")
    for table in tables:
        columns = [name for name in spark.table(f"`{namespace}`.`{table}_loads`").columns if name != "load"]
        declared = [name for name, _ in WAREHOUSE_TABLES.get(table, [])]
        columns.sort(key=lambda name: declared.index(name) if name in declared else len(declared))
        comments = [f"`{name}` COMMENT '{COLUMN_COMMENTS.get(name, name.replace('_', ' '))}'" for name in columns]
        time = "" if "loaded_at" in columns else f", (SELECT max(loaded_at) FROM `{namespace}`.loads) AS loaded_at"
        if time:
            comments.append(f"loaded_at COMMENT '{COLUMN_COMMENTS['loaded_at']}'")
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{namespace}`.`{table}` ({', '.join(comments)}) "
                  f"COMMENT '{TABLE_COMMENTS.get(table, table)}' AS SELECT {', '.join(f'`{c}`' for c in columns)}{time} "
                  f"FROM `{namespace}`.`{table}_loads` WHERE load = (SELECT max(load) FROM `{namespace}`.loads)")


def catalog_columns(spark: SparkSession, namespace: str) -> DataFrame:
    """Columns and stored types of the warehouse tables in ``namespace``, in declared order.

    What a load keeps for itself (delivery ids, load times) is not listed. A missing or
    empty namespace gives no rows and a warning.
    """
    rows = []
    for table, declared in WAREHOUSE_TABLES.items():
        if spark.catalog.tableExists(f"`{namespace}`.`{table}`"):
            kinds = {f.name: f.dataType.simpleString() for f in spark.table(f"`{namespace}`.`{table}`").schema}
            listed = [name for name, _ in declared if name in kinds]
            rows += [(table, i, name, kinds[name]) for i, name in enumerate(listed, 1)]
    if not rows:
        log.warning("namespace %s is missing or holds no warehouse tables", namespace)
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def current_timestamp_literal() -> F.Column:
    """The load time as a literal, so every row of one load carries the same value."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return F.lit(now).cast("timestamp")
