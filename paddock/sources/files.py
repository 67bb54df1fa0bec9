"""File-system access through the session's Hadoop configuration, so the same
calls work for local folders and for distributed or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under ``folder``; [] if absent."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(hpath)]


def is_committed(spark: SparkSession, folder: str) -> bool:
    """A folder written by a Spark job is complete once its ``_SUCCESS`` marker exists."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
