"""Reading one table from a folder of Parquet tables, as a batch or a stream.

A streaming file source must watch a folder, so a table stored as a single
file is streamed by watching its folder with a glob filter on its name.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path, in whatever file system Spark finds it, is a single file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Batch read of a Parquet table (file or folder) with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def stream_table(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a Parquet table from its first file on.

    ``path`` may be a folder of Parquet files or one file; new files that land
    in the folder are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = posixpath.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
