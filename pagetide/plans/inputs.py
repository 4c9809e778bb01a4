"""The input tables of a folder, read with their declared schemas.

Every reader first applies the session settings the pipeline relies on (UTC,
last-wins duplicate JSON keys), so jobs can be called on any session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide import session
from pagetide.schemas import REPORT_RUNS_SCHEMA
from pagetide.sources.files import read_table
from pagetide.sources.frames import read_feed_frames
from pagetide.sources.store import read_page_store, stored_pages, stored_pages_since
from pagetide.sources.topics import read_topic

TOPIC_TABLES = {"input": "input_topic", "processed": "processed_topic"}


def feed_frames(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """Recorded feed frames."""
    session.configure(spark)
    return read_feed_frames(spark, session.table_path(tables_dir, "feed_frames"), streaming)


def topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A recorded topic, 'input' (raw events) or 'processed' (clean records)."""
    session.configure(spark)
    return read_topic(spark, session.table_path(tables_dir, TOPIC_TABLES[name]))


def store_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The write log of the hour-keyed page table."""
    session.configure(spark)
    return read_page_store(spark, session.table_path(tables_dir, "page_store"))


def stored(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Stored pages: the latest write per (date_hour, user_id, created_at, page_id).

    With ``snapshot_dir`` (a folder written by ``page_store_compaction``), only
    the writes made after the snapshot are resolved.
    """
    writes = store_writes(spark, tables_dir)
    if snapshot_dir is None:
        return stored_pages(writes)
    snapshot = read_page_store(spark, session.table_path(snapshot_dir, "page_store"))
    return stored_pages_since(snapshot, writes)


def report_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the report job ran."""
    session.configure(spark)
    return read_table(spark, session.table_path(tables_dir, "report_runs"), REPORT_RUNS_SCHEMA)
