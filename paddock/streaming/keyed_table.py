"""A keyed table fed by micro-batches, for Structured Streaming upsert sinks.

Each micro-batch writes its changed rows into its own folder
``<root>/batch=<id>``; a replayed batch (after a restart) rewrites the same
folder, so the sink is idempotent and, with the query's checkpoint,
exactly-once. Folders without Spark's commit marker are ignored. Reading
merges the batch folders: per key, the row with the highest ``version``
column wins (a delivery id, or the batch id itself).

Every ``compact_every`` batches the merged rows are written once more as
``compacted=<batch>``; reads then start from the newest committed compaction
and add only the batch folders after it, so a read touches at most
``compact_every`` batch folders however long the stream runs. A compaction
that stops part-way has no commit marker and is ignored; a complete one is never
written again, so a replayed batch cannot overwrite what it reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.relational import pick_per_key
from paddock.sources import files

BATCH_PREFIX = "batch="
COMPACTED_PREFIX = "compacted="


@dataclass
class KeyedTable:
    spark: SparkSession
    root: str
    keys: list[str]
    version: str = "_batch"
    compact_every: int = 0

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's rows (``_batch`` is added as a column), and
        compact when the batch id is a multiple of ``compact_every``."""
        (rows.withColumn("_batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{self.root}/{BATCH_PREFIX}{batch_id:012d}"))
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _committed(self, prefix: str) -> list[tuple[int, str]]:
        out = []
        for name, is_dir in sorted(files.list_children(self.spark, self.root)):
            path = f"{self.root}/{name}"
            if is_dir and name.startswith(prefix) and files.is_committed(self.spark, path):
                out.append((int(name[len(prefix):]), path))
        return out

    def batch_folders(self) -> list[str]:
        """The newest committed compaction and the committed batches after it."""
        compactions = self._committed(COMPACTED_PREFIX)
        start, base = compactions[-1] if compactions else (-1, None)
        later = [path for batch, path in self._committed(BATCH_PREFIX) if batch > start]
        return ([base] if base else []) + later

    def read(self, schema: str | None = None) -> DataFrame:
        """The current rows: per key, the row with the highest version."""
        folders = self.batch_folders()
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"no committed batches under {self.root}")
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.parquet(*folders)
        return pick_per_key(rows, self.keys, self.version, last=True)

    def compact(self, batch_id: int) -> str:
        """Write the merged rows up to ``batch_id`` as the folder later reads start from."""
        path = f"{self.root}/{COMPACTED_PREFIX}{batch_id:012d}"
        if files.is_committed(self.spark, path):
            return path
        self.read().write.mode("overwrite").parquet(path)
        return path
