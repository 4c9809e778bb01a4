"""Cleaner job: the raw topic to the clean topic, with a console preview.

Records are parsed with the event schema, incomplete ones are dropped, and
each clean record gets its hour bucket and user hash before it is published
as flat JSON.  The clean topic keeps the raw record's position and arrival time,
so each clean record can be traced to its source and later steps settle repeated
keys by arrival.  The preview prints up to 20 untruncated
rows per micro-batch and keeps what it printed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide import session
from pagetide.operators import clean
from pagetide.sources import logtables
from pagetide.sources.topics import read_topic, topic_stream
from pagetide.streaming.common import start_topic_sink, with_trigger

LOG = logging.getLogger("pagetide.cleaner")
PREVIEW_ROWS = 20
SOURCE = [*clean.POSITION, "log_time"]

CLEAN_RECORD_SCHEMA = (
    "page_id BIGINT, page_title STRING, user_name STRING, user_id BIGINT, is_bot BOOLEAN, "
    "domain STRING, created_at STRING, date_hour STRING, key STRING"
)


def cleaned_stream(
    spark: SparkSession, topic_path: str, max_files_per_trigger: int | None = None, kafka_servers: str | None = None,
    starting: str = "earliest", checkpoint: str | None = None,
) -> DataFrame:
    """The raw topic (a file topic, or a Kafka topic of that name) as a stream of
    clean records with their source position and arrival time."""
    session.configure(spark)
    source = topic_stream(spark, topic_path, kafka_servers, starting, max_files_per_trigger, checkpoint)
    return clean.clean_events(source, keep=SOURCE)


def start_cleaner(
    spark: SparkSession, topic_path: str, out_topic_dir: str, checkpoint: str,
    available_now: bool = True, interval: str | None = None,
    kafka_servers: str | None = None, kafka_topic: str = "processed", max_files_per_trigger: int | None = None,
    starting: str = "earliest",
) -> StreamingQuery:
    """Publish clean records of the raw topic to the clean topic.

    With ``kafka_servers`` both topics are Kafka topics: ``topic_path`` names the
    raw one and ``kafka_topic`` the clean one.  ``starting`` 'latest' leaves out
    what the raw topic holds when the cleaner first starts.
    """
    cleaned = cleaned_stream(spark, topic_path, max_files_per_trigger, kafka_servers, starting, checkpoint)
    encoded = clean.encode_clean_records(cleaned, keep=SOURCE)
    records = encoded.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        *SOURCE,
    )
    return start_topic_sink(records, out_topic_dir, checkpoint, available_now, interval, kafka_servers, kafka_topic)


def start_preview(
    spark: SparkSession, topic_path: str, preview_dir: str, checkpoint: str,
    available_now: bool = True, interval: str | None = None, rows: int = PREVIEW_ROWS,
    starting: str = "earliest",
) -> StreamingQuery:
    """Print up to ``rows`` untruncated clean rows per micro-batch, and keep them."""

    def show(batch: DataFrame, batch_id: int) -> None:
        sample = batch.sparkSession.createDataFrame(batch.take(rows), batch.schema)  # taken once, so what is kept was printed
        sample.show(rows, truncate=False)
        logtables.append(sample.withColumn("batch_id", F.lit(batch_id).cast("bigint")), preview_dir)

    cleaned = cleaned_stream(spark, topic_path, starting=starting, checkpoint=checkpoint).drop("log_time")
    writer = cleaned.writeStream.foreachBatch(show).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def clean_topic_records(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The clean topic's records decoded back into typed columns, with their position."""
    records = read_topic(spark, topic_dir)
    parsed = records.select(
        "topic_partition", "topic_offset",
        F.from_json(F.col("value").cast("string"), CLEAN_RECORD_SCHEMA).alias("r"),
    )
    return parsed.select("topic_partition", "topic_offset", "r.*")


def clean_input_topic(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the cleaner, with its printed preview, over the whole raw topic; returns the published clean records."""
    target = run_dir or session.new_run_dir(spark, "clean_input_topic")
    source = session.table_path(tables_dir, "input_topic")
    query = start_cleaner(spark, source, f"{target}/processed_topic", f"{target}/checkpoint")
    preview = start_preview(spark, source, f"{target}/preview", f"{target}/preview-checkpoint")
    query.awaitTermination()
    preview.awaitTermination()
    return clean_topic_records(spark, f"{target}/processed_topic")


def clean_preview(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the preview over the whole raw topic; returns the rows it printed, by batch."""
    target = run_dir or session.new_run_dir(spark, "clean_preview")
    source = session.table_path(tables_dir, "input_topic")
    query = start_preview(spark, source, f"{target}/preview", f"{target}/checkpoint")
    query.awaitTermination()
    schema = (
        "topic_partition INT, topic_offset BIGINT, page_id BIGINT, page_title STRING, user_name STRING, "
        "user_id BIGINT, is_bot BOOLEAN, domain STRING, created_at STRING, date_hour STRING, key STRING, batch_id BIGINT"
    )
    return logtables.read_log(spark, f"{target}/preview", schema).drop("commit")
