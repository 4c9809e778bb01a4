"""Producer job: recorded feed frames to the raw topic.

Frames are read as a stream with the declared frame schema; message frames
whose payload is admitted are published unchanged under their routing key.
The checkpoint records which frames are published, so a restart does not
publish them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide import session
from pagetide.operators import ingest
from pagetide.sources.frames import read_feed_frames
from pagetide.sources.topics import read_topic
from pagetide.streaming.common import as_topic_records, start_topic_sink


def start_producer(
    spark: SparkSession, frames_path: str, topic_dir: str, checkpoint: str,
    available_now: bool = True, interval: str | None = None,
    kafka_servers: str | None = None, kafka_topic: str = "input",
) -> StreamingQuery:
    """Publish admitted events of the frames at ``frames_path`` to the raw topic."""
    session.configure(spark)
    frames = read_feed_frames(spark, frames_path, streaming=True)
    published = ingest.raw_topic_records(frames)
    records = as_topic_records(published, position=F.col("seq"), arrived=F.col("received_at"))
    return start_topic_sink(records, topic_dir, checkpoint, available_now, interval, kafka_servers, kafka_topic)


def published_records(spark: SparkSession, topic_dir: str) -> DataFrame:
    """What the producer has published: (seq, key, value) as text."""
    records = read_topic(spark, topic_dir)
    return records.select(
        F.col("topic_offset").alias("seq"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def feed_to_input_topic(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the producer over all recorded frames and return what it published."""
    target = run_dir or session.new_run_dir(spark, "feed_to_input_topic")
    query = start_producer(
        spark, session.table_path(tables_dir, "feed_frames"), f"{target}/input_topic", f"{target}/checkpoint"
    )
    query.awaitTermination()
    return published_records(spark, f"{target}/input_topic")
