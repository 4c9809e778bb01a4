"""The page store and key resolution.

A keyed store keeps one row per primary key: a later write with the same key
replaces the earlier row.  On files this is a log of writes resolved on read:
per key, the row with the highest write order wins.  Filters on key columns
commute with that resolution, so Catalyst pushes them below it and into the
Parquet scan; filters on other columns must come after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.schemas import PAGE_COLUMNS, PAGE_STORE_SCHEMA, PAGE_TABLE_KEYS, PAGE_TIME_KEY, STORED_PAGE_COLUMNS
from pagetide.sources.files import read_table


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the one that sorts first under ``order`` (put the latest first)."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def read_page_store(spark: SparkSession, path: str) -> DataFrame:
    """The raw write log of the hour-keyed page table."""
    return read_table(spark, path, PAGE_STORE_SCHEMA)


def resolve_store(writes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Rows of the write log as a table keyed on ``keys`` returns them (write_seq kept)."""
    return latest_per_key(writes, keys or PAGE_TIME_KEY, [F.col("write_seq").desc()])


def stored_pages(writes: DataFrame) -> DataFrame:
    """One row per (date_hour, user_id, created_at, page_id): its latest write."""
    return resolve_store(writes).select(*STORED_PAGE_COLUMNS)


def stored_pages_since(snapshot: DataFrame, writes: DataFrame) -> DataFrame:
    """Stored pages from a compacted snapshot plus the writes made after it.

    ``snapshot`` holds one row per key with its write_seq (the output of a
    compaction); ``writes`` is the write log, of which only rows newer than the
    snapshot's last write are resolved.  Snapshot rows whose key was written
    again are dropped by an anti-join on the key, which adaptive execution
    turns into a broadcast when the new writes are few, so the snapshot itself
    is read without a shuffle.
    """
    last = snapshot.agg(F.max("write_seq")).first()[0]
    tail = writes if last is None else writes.where(F.col("write_seq") > F.lit(last))
    rewritten = resolve_store(tail)
    kept = snapshot.join(rewritten.select(*PAGE_TIME_KEY), PAGE_TIME_KEY, "left_anti")
    return kept.select(*STORED_PAGE_COLUMNS).unionByName(rewritten.select(*STORED_PAGE_COLUMNS))


def page_table_from_store(writes: DataFrame, table: str) -> DataFrame:
    """One of the four page tables as the store's writes leave it.

    pages_by_time holds all stored columns; the other three hold the six page
    columns.
    """
    resolved = resolve_store(writes, PAGE_TABLE_KEYS[table])
    if table == "pages_by_time":
        return resolved.select(*PAGE_COLUMNS, "date_hour", "is_bot")
    return resolved.select(*PAGE_COLUMNS)
