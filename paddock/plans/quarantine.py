"""Checking a delivery before it is loaded: accepted rows go on, the others are set aside with the reason.

Sources are checked in the order of their references, so the rows of a rejected race
are rejected too. Accepted rows keep their columns unchanged; checking them again
accepts them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.sources.store import TableStore

UNRESOLVED, REPEATED = "unresolved", "repeated"
#: The source that each reference column points to; in that source it is the key.
REFERENCES = {"circuitId": "circuits", "statusId": "finish_status", "driverId": "drivers",
              "constructorId": "constructors", "raceId": "races"}
#: Keys of the sources, in the order in which they are checked.
KEYS = {"circuits": ["circuitId"], "finish_status": ["statusId"], "drivers": ["driverId"],
        "constructors": ["constructorId"], "races": ["raceId"], "results": ["raceId", "driverId"],
        "sprint_results": ["raceId", "driverId"], "pit_stops": ["raceId", "driverId", "stop"],
        "lap_times": ["raceId", "driverId", "lap"], "qualifying": ["qualifyId"],
        "constructor_results": ["constructorResultsId"]}


def judged(rows: DataFrame, source: str, accepted: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with ``reason``: null if accepted, else why not.

    References are looked up once per combination, not per row: a driver with very many
    laps is as many rows in the joins as they have races. Of the resolved rows of a key the
    one with the lowest result id is accepted.
    """
    key = KEYS[source]
    links = [c for c in rows.columns if REFERENCES.get(c, source) != source]
    if links:
        known = rows.select(*links).distinct()
        for link in links:
            known = known.join(accepted[REFERENCES[link]].select(link), link, "left_semi")
        rows = rows.join(known.withColumn("_known", F.lit(True)), links, "left")
    else:
        rows = rows.withColumn("_known", F.lit(True))
    order = F.col("resultId").cast("bigint") if "resultId" in rows.columns else F.lit(0)
    place = F.row_number().over(Window.partitionBy("_known", *key).orderBy(order))
    reason = F.when(F.col("_known").isNull(), UNRESOLVED).when(place > 1, REPEATED)
    return rows.withColumn("reason", reason).drop("_known")


def quarantine(sources: dict[str, DataFrame], store: TableStore) -> DataFrame:
    """Check all sources, publish ``<source>`` and ``<source>_quarantined`` tables, and count the rows of each kind.

    ``sources`` are the tables as delivered. The report has a row per source: rows,
    unresolved, repeated and accepted.
    """
    spark, accepted, written, counts = store.spark, {}, {}, []
    for source in (s for s in KEYS if s in sources):
        columns = sources[source].columns
        checked = spark.read.parquet(store.write(f"{source}_checked", judged(sources[source], source, accepted).select(*columns, "reason")))
        written[source] = store.write(source, checked.where("reason is null").drop("reason"))
        written[f"{source}_quarantined"] = store.write(f"{source}_quarantined", checked.where("reason is not null"))
        accepted[source] = spark.read.parquet(written[source])
        counts.append(checked.select(F.lit(source).alias("source"), "reason"))
    store.publish(written)
    report = counts[0]
    for part in counts[1:]:
        report = report.unionByName(part)
    number = lambda condition, name: F.count_if(condition).cast("bigint").alias(name)
    return report.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), number(F.col("reason") == UNRESOLVED, UNRESOLVED),
        number(F.col("reason") == REPEATED, REPEATED), number(F.col("reason").isNull(), "accepted"))
