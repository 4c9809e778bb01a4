"""The four page tables: one access path each, keyed as the store keys them.

pages_by_id (page_id), pages_by_user (user_id, created_at, page_id),
pages_by_domain (domain, created_at, page_id) and pages_by_time (date_hour,
user_id, created_at, page_id).  A repeat of a key replaces the earlier row, so
each table holds the latest arrival per key.  Each table hashes rows on its
whole key, so a dominant domain or user does not pile up in one task.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.schemas import PAGE_COLUMNS, PAGE_TABLE_KEYS, PAGE_TABLES_LONG_COLUMNS
from pagetide.sources.store import latest_per_key


def page_table(pages: DataFrame, table: str, latest_first: list[Column]) -> DataFrame:
    """One page table from stored-page rows; ``latest_first`` orders arrivals newest first."""
    resolved = latest_per_key(pages, PAGE_TABLE_KEYS[table], latest_first)
    if table == "pages_by_time":
        return resolved.select(*PAGE_COLUMNS, "date_hour", "is_bot")
    return resolved.select(*PAGE_COLUMNS)


def as_long_rows(table: str, rows: DataFrame) -> DataFrame:
    """A page table's rows in the combined shape, tagged with the table's name."""
    if table == "pages_by_time":
        extra = [F.col("date_hour"), F.col("is_bot")]
    else:
        extra = [F.lit(None).cast("string").alias("date_hour"), F.lit(None).cast("boolean").alias("is_bot")]
    return rows.select(F.lit(table).alias("table_name"), *PAGE_COLUMNS, *extra).select(*PAGE_TABLES_LONG_COLUMNS)
