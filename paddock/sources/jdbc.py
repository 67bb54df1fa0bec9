"""Copying the warehouse into a relational database over JDBC.

Each target table is emptied and refilled (overwrite with ``truncate``, so
the target's definition and grants survive) in batched inserts; every
executor writes its own partitions over its own connection. Reading back
uses the same connection options. Audit timestamps stay behind: they
describe the warehouse load, not the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.plans.warehouse import TABLES, Warehouse

AUDIT_COLUMNS = ("loaded_at", "created_at")


def export_table(df: DataFrame, url: str, table: str, options: dict[str, str],
                 batch_size: int = 1000) -> None:
    (df.write.format("jdbc").mode("overwrite")
     .option("url", url).option("dbtable", table)
     .option("truncate", "true").option("batchsize", str(batch_size))
     .options(**options).save())


def read_table(df_spark, url: str, table: str, options: dict[str, str]) -> DataFrame:
    return (df_spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**options).load())


def relational_export(wh: Warehouse, url: str, options: dict[str, str] | None = None,
                      batch_size: int = 1000, table_prefix: str = "") -> DataFrame:
    """Replace the content of the six target tables and read them back.

    Returns one row per table: table_name, rows_written, rows_read_back.
    """
    options = options or {}
    spark = wh.fact_result.sparkSession
    rows = []
    for name in TABLES:
        df = wh.table(name)
        df = df.drop(*[c for c in AUDIT_COLUMNS if c in df.columns])
        target = f"{table_prefix}{name}"
        written = df.count()
        export_table(df, url, target, options, batch_size)
        back = read_table(spark, url, target, options).count()
        rows.append((name, written, back))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, "
                                       "rows_read_back bigint")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same multiset of rows (columns matched by name)."""
    cols = sorted(a.columns)
    left = a.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    right = b.select(*[F.col(c).cast(a.schema[c].dataType).alias(c) for c in cols]) \
        .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    diff = reduce(DataFrame.unionByName, [left.exceptAll(right), right.exceptAll(left)])
    return diff.isEmpty()
