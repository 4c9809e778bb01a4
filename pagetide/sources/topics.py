"""Topics: keyed byte logs, recorded as Parquet or served by Kafka.

Records keep their position (topic_partition, topic_offset) and append time;
later arrival means larger (log_time, topic_partition, topic_offset).  The
Kafka reader maps the connector's columns onto the same shape; it needs the
Kafka connector on the classpath, which is not bundled here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.keys import valid_text
from pagetide.schemas import TOPIC_SCHEMA
from pagetide.sources import logtables
from pagetide.sources.files import read_table, stream_table


def read_topic(
    spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A recorded topic from its first record, as a batch or as a stream."""
    if streaming:
        return stream_table(spark, path, TOPIC_SCHEMA, max_files_per_trigger)
    return read_table(spark, path, TOPIC_SCHEMA)


def read_kafka_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    streaming: bool = True,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A Kafka topic in the recorded-topic shape (requires the Kafka connector).

    ``min_partitions`` splits the offset ranges of a topic with few partitions
    over more tasks, so parsing is spread without a shuffle.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load().select(
        "key",
        "value",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("log_time"),
    )


SETTLED = 3_600_000_000  # microseconds after which no file with that time can still appear


def files_at_first_start(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """The file topic's newest files (file, written in microseconds) as of the subscription's first start.

    They are saved beside the checkpoint, so a restart still delivers what was
    appended while the subscription was down.  Files are told apart by name, since
    one appended later can carry the same time, or an earlier one where a store
    dates files by the start of their upload.  Only files an hour older than the
    newest need no name.  A topic that was empty gives one row of nulls.
    """
    saved, schema = f"{checkpoint.rstrip('/')}-start", "file STRING, written BIGINT"
    if logtables.read_log(spark, saved, schema).isEmpty():
        files = read_topic(spark, path).select(
            F.col("_metadata.file_path").alias("file"), F.unix_micros("_metadata.file_modification_time").alias("written")).distinct()
        newest = files.agg(F.max("written").alias("newest"))
        recent = newest.join(files, F.col("written") > F.col("newest") - SETTLED, "left")
        logtables.append(recent.select("file", "written"), saved)
    return logtables.read_log(spark, saved, schema).drop("commit")


def topic_stream(
    spark: SparkSession, location: str, kafka_servers: str | None = None, starting: str = "earliest",
    max_files_per_trigger: int | None = None, checkpoint: str | None = None,
) -> DataFrame:
    """A topic as a stream in the recorded-topic shape: a Kafka topic named
    ``location`` when ``kafka_servers`` is given, else the file topic at ``location``.

    ``starting`` is 'earliest' (every record) or 'latest' (records appended after
    the subscription's first start, which a file topic remembers beside ``checkpoint``).
    """
    if starting not in ("earliest", "latest"):
        raise ValueError(f"starting must be 'earliest' or 'latest', not {starting!r}")
    if kafka_servers:
        cores = spark.sparkContext.defaultParallelism
        return read_kafka_topic(spark, kafka_servers, location, streaming=True, starting=starting, min_partitions=cores)
    records = read_topic(spark, location, streaming=True, max_files_per_trigger=max_files_per_trigger)
    if starting == "latest":
        if not checkpoint:
            raise ValueError("a file topic read from 'latest' needs the subscription's checkpoint")
        old = files_at_first_start(spark, location, checkpoint)
        newest = old.agg(F.max("written")).first()[0]
        if newest is not None:
            recent = records.where(F.unix_micros("_metadata.file_modification_time") > newest - SETTLED)
            files = old.select(F.col("file").alias("_file"))
            records = recent.withColumn("_file", F.col("_metadata.file_path")).join(files, "_file", "left_anti").drop("_file")
    return records


def decode_topic(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text (invalid bytes become U+FFFD), position kept."""
    return records.select(
        valid_text(F.col("key")).alias("key"),
        valid_text(F.col("value")).alias("value"),
        "topic_partition",
        "topic_offset",
        "log_time",
    )
