"""Subscribing to a topic as a stream, key and value exposed as text.

From 'earliest' every record is delivered; from 'latest' only records
appended after the subscription first starts.  The checkpoint makes a restart
continue after the last record read, whatever was appended in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetide import session
from pagetide.sources import logtables
from pagetide.sources.topics import decode_topic, topic_stream
from pagetide.streaming.common import with_trigger

TEXT_TOPIC_SCHEMA = "key STRING, value STRING, topic_partition INT, topic_offset BIGINT, log_time TIMESTAMP"


def subscribe(
    spark: SparkSession, topic_path: str, starting: str = "earliest", checkpoint: str | None = None
) -> DataFrame:
    """A streaming view of a file-backed topic with key and value as text."""
    session.configure(spark)
    return decode_topic(topic_stream(spark, topic_path, starting=starting, checkpoint=checkpoint))


def start_subscription(
    spark: SparkSession, topic_path: str, out_dir: str, checkpoint: str, starting: str = "earliest",
    available_now: bool = True, interval: str | None = None,
) -> StreamingQuery:
    """Copy what the subscription delivers into a Parquet folder, exactly once."""
    writer = (
        subscribe(spark, topic_path, starting, checkpoint).writeStream.format("parquet")
        .option("path", out_dir).option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, available_now, interval).start()


def input_topic_stream_read(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Everything a subscription from the earliest raw-topic record delivers."""
    target = run_dir or session.new_run_dir(spark, "input_topic_stream_read")
    query = start_subscription(spark, session.table_path(tables_dir, "input_topic"), f"{target}/records", f"{target}/checkpoint")
    query.awaitTermination()
    if not logtables.path_exists(spark, f"{target}/records"):
        return spark.createDataFrame([], TEXT_TOPIC_SCHEMA)
    return spark.read.schema(TEXT_TOPIC_SCHEMA).parquet(f"{target}/records")
