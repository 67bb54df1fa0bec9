"""Incremental jobs on Structured Streaming.

Sources are read as file streams; every query keeps its progress (offsets,
commits and state) in a checkpoint folder, so a restart neither loses nor
repeats input. Outputs do not depend on micro-batch boundaries:

* lap_times_dedup: ``dropDuplicates`` on (race, driver, lap) with no
  watermark, because late laps must never be dropped; the state holds one
  entry per key, on the executors' disks rather than in their memory, and the
  file sink commits each batch exactly once.
* pit_stop_counts: a streaming aggregation in update mode; each batch
  writes the new running totals of the keys it touched (KeyedTable, which
  compacts every ``compact_every`` batches).
* results_upsert: each batch resolves its deliveries against the static
  dimensions and writes its last delivery per (driver, race); reads keep the
  highest resultId per key, so identical repeats and replays change nothing.
* standings: a streaming aggregation keeps the first delivery of every entry;
  each batch writes the entries it touched, and reading adds up and ranks their points.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paddock.operators.relational import pick_per_key
from paddock.plans.championship import running_points
from paddock.plans.fact import ENTRY_KEYS, FACT_COLUMNS, finish_fact, resolve_results
from paddock.plans.warehouse import Warehouse
from paddock.sources import files
from paddock.sources.raw import typed
from paddock.streaming.keyed_table import KeyedTable

LAP_KEYS = ["raceId", "driverId", "lap"]
FACT_KEYS = ["driver_sk", "race_sk"]


def source_stream(spark: SparkSession, path: str, name: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw source folder (or single file) read as a stream with declared types.

    A folder is watched for new files. A single file is streamed by watching
    its parent folder for that file name only. The stored schema is taken
    from the files present now; new files must share it.
    """
    stored = spark.read.parquet(path).schema
    reader = spark.readStream.schema(stored)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not files.is_directory(spark, path):
        parent, _, file_name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", file_name)
        path = parent
    return typed(reader.parquet(path), name)


@dataclass
class StreamRun:
    query: StreamingQuery
    output: str

    def wait(self) -> StreamingQuery:
        self.query.awaitTermination()
        if self.query.exception() is not None:
            raise RuntimeError(str(self.query.exception()))
        return self.query


def _writer(df: DataFrame, checkpoint: str, available_now: bool):
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so it is not bounded by executor memory."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def lap_times_dedup(laps: DataFrame, output: str, checkpoint: str,
                    available_now: bool = True) -> StreamRun:
    """Keep one row per (raceId, driverId, lap), late rows included."""
    distinct = laps.dropDuplicates(LAP_KEYS)
    with _state_on_disk(laps.sparkSession):
        query = (_writer(distinct, checkpoint, available_now).format("parquet")
                 .outputMode("append").start(output))
    return StreamRun(query, output)


def read_lap_times_dedup(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select("raceId", "driverId", "lap", "position", "time",
                                             "milliseconds")


COMPACT_EVERY = 100


def pit_stop_counts(pit_stops: DataFrame, output: str, checkpoint: str,
                    available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamRun:
    """Running count of pit-stop rows and last stop lap per (raceId, driverId)."""
    table = KeyedTable(pit_stops.sparkSession, output, ENTRY_KEYS, compact_every=compact_every)
    totals = (pit_stops.groupBy(*ENTRY_KEYS)
              .agg(F.count(F.lit(1)).alias("stops"), F.max("lap").alias("last_lap")))
    with _state_on_disk(pit_stops.sparkSession):
        query = (_writer(totals, checkpoint, available_now).outputMode("update")
                 .foreachBatch(lambda batch, batch_id: table.write_batch(batch, batch_id)).start())
    return StreamRun(query, output)


def read_pit_stop_counts(spark: SparkSession, output: str) -> DataFrame:
    return KeyedTable(spark, output, ENTRY_KEYS).read(
        "raceId bigint, driverId bigint, stops bigint, last_lap int, _batch bigint") \
        .select(*ENTRY_KEYS, "stops", "last_lap")


def _resolved(batch: DataFrame, wh: Warehouse, races: DataFrame) -> DataFrame:
    return resolve_results(batch, races, wh.dim_driver, wh.dim_team, wh.dim_circuit,
                           wh.dim_race, wh.dim_status)


def results_upsert(results: DataFrame, wh: Warehouse, races: DataFrame,
                   pit_stops: DataFrame | None, output: str, checkpoint: str,
                   available_now: bool = True, compact_every: int = COMPACT_EVERY) -> StreamRun:
    """Keep the fact current as deliveries arrive: the last delivery of a key wins."""
    table = KeyedTable(results.sparkSession, output, FACT_KEYS, version="result_id",
                       compact_every=compact_every)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        last = pick_per_key(_resolved(batch, wh, races), ENTRY_KEYS, "resultId", last=True).persist()
        try:
            # Only the stops of the batch's entries are counted.
            stops = pit_stops.join(last.select(*ENTRY_KEYS), ENTRY_KEYS, "left_semi") if pit_stops is not None else None
            table.write_batch(finish_fact(last, stops, F.current_timestamp()), batch_id)
        finally:
            last.unpersist()

    query = _writer(results, checkpoint, available_now).foreachBatch(upsert).start()
    return StreamRun(query, output)


def read_results_upsert(spark: SparkSession, output: str) -> DataFrame:
    return KeyedTable(spark, output, FACT_KEYS, version="result_id").read().select(*FACT_COLUMNS)


STANDING_KEYS = ["season", "driver", "round", "race_id", "driver_sk"]
STANDING_ENTRIES = "season smallint, driver string, round smallint, race_id bigint, driver_sk int, team string, points decimal(5,2)"


def standings(results: DataFrame, wh: Warehouse, races: DataFrame, output: str,
              checkpoint: str, available_now: bool = True,
              compact_every: int = COMPACT_EVERY) -> StreamRun:
    """Final top ten per season, kept current as deliveries arrive (first delivery counts).

    Work per batch follows the batch: only the entries that it holds are updated and written.
    """
    table = KeyedTable(results.sparkSession, output, STANDING_KEYS, compact_every=compact_every)
    entries = (_resolved(results, wh, races)
               .join(wh.dim_driver.select("driver_sk", F.col("driver_name").alias("driver")), "driver_sk")
               .join(wh.dim_team.select("team_sk", F.col("team_name").alias("team")), "team_sk")
               .join(wh.dim_race.select("race_sk", "race_id", "round"), "race_sk")
               .select(*STANDING_KEYS, "resultId", "team", "points"))
    first = pick_per_key(entries, STANDING_KEYS, "resultId").drop("resultId")
    with _state_on_disk(results.sparkSession):
        query = (_writer(first, checkpoint, available_now).outputMode("update")
                 .foreachBatch(lambda batch, batch_id: table.write_batch(batch, batch_id)).start())
    return StreamRun(query, output)


def read_standings(spark: SparkSession, output: str, top: int = 10) -> DataFrame:
    """The drivers of each season's last round, ranked by their points; at most ``top`` rows a season."""
    rows = KeyedTable(spark, output, STANDING_KEYS).read(f"{STANDING_ENTRIES}, _batch bigint")
    season = Window.partitionBy("season")
    last = rows.groupBy("season").agg(F.max("round").alias("round"))
    entries = running_points(rows).join(last, ["season", "round"], "left_semi")
    ranked = entries.withColumn("rank", F.rank().over(season.orderBy(F.desc("running_points")))).where(F.col("rank") <= top)
    place = F.row_number().over(season.orderBy("rank", "driver", "team"))
    return (ranked.withColumn("_place", place).where(F.col("_place") <= top).orderBy("season", "_place")
            .select("season", "rank", "driver", "team", "running_points"))
