"""Triggers and file-backed topic sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

TOPIC_PARTITIONS = 5


def with_trigger(writer: DataStreamWriter, available_now: bool, interval: str | None) -> DataStreamWriter:
    """Drain available input and stop, run on an interval, or run back to back."""
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


def as_topic_records(records: DataFrame, position: Column, arrived: Column) -> DataFrame:
    """(key, value) text as a file topic's records: bytes, partition, position, arrival time.

    The partition is a hash of the key, so one key's records stay in one
    partition as a keyed log would keep them; ``position`` orders records.
    A record that doesn't say when it ``arrived`` takes the time of its micro-batch.
    """
    key = F.col("key").cast("binary")
    return records.select(
        key.alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.pmod(F.xxhash64(key), F.lit(TOPIC_PARTITIONS)).cast("int").alias("topic_partition"),
        position.cast("bigint").alias("topic_offset"),
        F.coalesce(arrived, F.current_timestamp()).alias("log_time"),
    )


def start_topic_sink(
    records: DataFrame, topic_dir: str, checkpoint: str, available_now: bool = True,
    interval: str | None = None, kafka_servers: str | None = None, kafka_topic: str | None = None,
) -> StreamingQuery:
    """Append records to a file topic (exactly once, via the sink's log), or to Kafka."""
    if kafka_servers:
        writer = (
            records.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers).option("topic", kafka_topic)
        )
    else:
        writer = records.writeStream.format("parquet").option("path", topic_dir)
    writer = writer.option("checkpointLocation", checkpoint).outputMode("append")
    return with_trigger(writer, available_now, interval).start()
