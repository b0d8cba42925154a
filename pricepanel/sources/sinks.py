"""Writers: versioned table snapshots, partitioned appends, JSON-lines exports.

A snapshot never overwrites the folder it may have been read from: each write
goes to a new ``version=...`` folder under the table root, and readers take the
newest complete one (a folder holding ``_SUCCESS``).  That makes
read-modify-write jobs (such as a registry refresh) safe under lazy evaluation
and under retried tasks.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def versions(spark: SparkSession, table_root: str) -> list[str]:
    """Complete versions of a table, oldest first."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(name)
    return sorted(found)


def subfolders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """What follows ``prefix`` in the names of the folders under ``root`` that begin with it."""
    fs, hpath = _fs(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()] if fs.exists(hpath) else []
    return [name[len(prefix):] for name in names if name.startswith(prefix)]


def latest_version_path(spark: SparkSession, table_root: str) -> str | None:
    found = versions(spark, table_root)
    return f"{table_root.rstrip('/')}/{found[-1]}" if found else None


def write_snapshot(df: DataFrame, table_root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table at ``table_root``; return its path."""
    version = f"{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{table_root.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, table_root: str, schema=None) -> DataFrame:
    """The newest complete version of a table."""
    path = latest_version_path(spark, table_root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table_root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def append_partitioned(df: DataFrame, path: str, partition_by: str = "date") -> None:
    """Append rows to a Parquet table partitioned by ``partition_by`` (created when absent)."""
    df.write.mode("append").partitionBy(partition_by).parquet(path)


def append_new(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append ``rows`` to the Parquet table at ``path`` and return all that it holds.

    The rows are checkpointed first: what they were computed from may include
    the table itself.
    """
    rows = rows.checkpoint()
    if not rows.isEmpty():
        rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path) if path_exists(spark, path) else rows


def read_appended(spark: SparkSession, path: str, schema) -> DataFrame:
    """What ``append_new`` has stored at ``path`` so far."""
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write JSON lines keeping NULL fields as explicit nulls."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
