"""Batch jobs over the recorded raw and clean topics.

The raw topic carries admitted events as published; the clean topic carries
the cleaner's flat records.  These jobs replay a topic from its first record,
run one cleaning or decoding step over all of it, or audit its deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import session
from pagetide.operators import audits, clean
from pagetide.schemas import TOPIC_ARRIVAL
from pagetide.sources import logtables, page_tables
from pagetide.plans.inputs import topic as read_topic_table
from pagetide.sources.topics import decode_topic

from pagetide.plans.inputs import TOPIC_TABLES
POSITION = clean.POSITION


def topic_replay(spark: SparkSession, tables_dir: str, topic: str = "input") -> DataFrame:
    """A whole topic from its first record, key and value as text."""
    return decode_topic(read_topic_table(spark, tables_dir, topic))


def parse_page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-topic records as typed, flat events; nothing filtered."""
    return clean.parse_page_events(read_topic_table(spark, tables_dir, "input"))


def drop_incomplete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed events carrying all six required fields."""
    return clean.drop_incomplete(parse_page_events(spark, tables_dir))


def hour_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The UTC hour bucket of each complete record (null when its time is not a time)."""
    return clean.with_hour_bucket(drop_incomplete_records(spark, tables_dir)).select(
        *POSITION, "created_at", "date_hour"
    )


def user_hash_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean topic's message key of each complete record."""
    return clean.with_user_hash(drop_incomplete_records(spark, tables_dir)).select(*POSITION, "user_id", "key")


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaner over the whole raw topic: complete records with hour bucket and key."""
    return clean.clean_events(read_topic_table(spark, tables_dir, "input"))


def encode_clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete records as the clean topic carries them: (key, flat JSON value)."""
    return clean.encode_clean_records(clean_records(spark, tables_dir))


def decode_clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean-topic records as eight columns, ids as text; nothing filtered."""
    return clean.decode_clean_records(read_topic_table(spark, tables_dir, "processed"))


def parse_created_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time text of clean records as UTC timestamps, never failing."""
    return clean.parse_created_at(decode_clean_records(spark, tables_dir)).select(
        *POSITION, "created_text", "created_at"
    )


def raw_topic_to_page_tables(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Raw-topic events cleaned and upserted straight into the four page tables.

    Complete records whose time is not a time are counted as rejected and the
    count is logged next to the tables.  The topic is parsed once: the timed
    records are kept for both the count and the four writes.
    """
    target = store_dir or session.new_run_dir(spark, "raw_topic_to_page_tables")
    records = read_topic_table(spark, tables_dir, "input")
    timed = clean.timed_events(clean.parse_page_events(records, keep=TOPIC_ARRIVAL)).persist()
    try:
        rejected = timed.where(F.col("created_at").isNull()).agg(F.count(F.lit(1)).alias("rows"))
        logtables.append(rejected.select(F.lit("bad_time").alias("reason"), "rows"), f"{target}/rejections")
        pages = clean.stored_page_rows(timed).select(
            "page_id", "user_id", "user_name", "domain", "page_title", "created_at", "date_hour", "is_bot",
            page_tables.arrival(1, F.col("log_time"), F.col("topic_partition"), F.col("topic_offset")).alias("arrival"),
        )
        page_tables.write_page_tables(pages, target)
    finally:
        timed.unpersist()
    return page_tables.read_page_tables_long(spark, target)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once on either topic, with copies and first/last times."""
    return audits.duplicate_deliveries(
        {name: read_topic_table(spark, tables_dir, name) for name in TOPIC_TABLES}
    )


def late_records_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records per hour bucket and those appended too late for its first report."""
    records = read_topic_table(spark, tables_dir, "processed").withColumn("value_sha256", F.sha2(F.col("value"), 256))
    decoded = clean.decode_clean_records(records, keep=["log_time", "value_sha256"])
    return audits.late_records_by_hour(decoded)
