"""Append-only tables on Parquet, resolved on read.

A keyed store over files cannot update rows in place, and rewriting whole
partitions on every write would touch the whole table.  Writers here only
ever append: each write adds files (plus the arrival order of its rows), and
readers keep the latest row per key.  A retried write appends an identical
copy, which resolves to the same table, so retries and replays are harmless
and no job ever deletes data it did not just create.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def new_commit_id() -> str:
    """A sortable id for one write: UTC time in microseconds, then a random tail."""
    return f"{time.time_ns() // 1000:020d}-{uuid.uuid4().hex[:8]}"


def append(
    df: DataFrame, path: str, partition_by: list[str] | None = None, commit: str | None = None,
    task_commit: bool = False,
) -> str:
    """Append rows to a log table, tagged with the write's commit id; returns it.

    ``task_commit`` lets each task publish its own files instead of the job
    moving them all at the end.  Use it only for tables whose readers resolve
    keys, where files of a failed attempt hold the same rows its retry writes.
    """
    commit = commit or new_commit_id()
    writer = df.withColumn("commit", F.lit(commit)).write.mode("append")
    if task_commit:
        writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return commit


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every row ever appended (with its commit), or an empty frame of that schema."""
    full = f"{schema}, commit STRING"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", path).parquet(path)
