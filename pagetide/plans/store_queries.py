"""Queries and reports over the stored hour-keyed page table.

The store is read as its write log; every query resolves keys on read (latest
write_seq per key) after pushing its key-column filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.plans import inputs
from pagetide.plans.inputs import store_writes
from pagetide.operators import baseline, identities, lookups, reports, retention, spread, versions
from pagetide.sources.store import page_table_from_store, stored_pages


def page_store_scan(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The hour-keyed table as the store returns it: one row per key, its latest write.

    ``snapshot_dir``, a compaction's output, limits key resolution to newer writes.
    """
    return inputs.stored(spark, tables_dir, snapshot_dir)


def report_window_pages(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Stored pages in the report window of as_of."""
    return stored_pages(reports.window_filter(store_writes(spark, tables_dir), as_of))


def window_stored_pages(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    return report_window_pages(spark, tables_dir, as_of)


def bot_pages(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Bot-created stored pages in the report window."""
    return reports.bot_pages(window_stored_pages(spark, tables_dir, as_of))


def hour_range_pages(spark: SparkSession, tables_dir: str, from_hour: str, to_hour: str) -> DataFrame:
    """Stored pages whose hour bucket lies in an inclusive range."""
    return stored_pages(lookups.hour_range(store_writes(spark, tables_dir), from_hour, to_hour))


def domain_hour_counts(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Stored pages per hour and domain over the report window."""
    return reports.domain_hour_counts(window_stored_pages(spark, tables_dir, as_of))


def domain_hour_bot_counts(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """All and bot-created stored pages per hour and domain over the report window."""
    return reports.domain_hour_bot_counts(window_stored_pages(spark, tables_dir, as_of))


def bot_domain_counts(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Bot-created pages per domain over the report window, with its bounds."""
    return reports.bot_domain_counts(window_stored_pages(spark, tables_dir, as_of), as_of)


def user_page_titles(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Titles and counts per (user_id, user_name) over the report window."""
    return reports.user_page_titles(window_stored_pages(spark, tables_dir, as_of))


def top_users(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """The 20 busiest (user_id, user_name) groups of the report window."""
    return reports.top_users(window_stored_pages(spark, tables_dir, as_of), as_of)


def domains_by_hour_report(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Hourly report document over every stored hour."""
    return reports.domains_by_hour_report(page_store_scan(spark, tables_dir, snapshot_dir))


def bots_report(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Bot report document of one window."""
    return reports.bots_report(window_stored_pages(spark, tables_dir, as_of), as_of)


def top_users_report(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Top-users report document of one window."""
    return reports.top_users_report(window_stored_pages(spark, tables_dir, as_of), as_of)


def page_by_id(spark: SparkSession, tables_dir: str, page_id: str) -> DataFrame:
    """The page the id-keyed table holds for this id (its latest write), if any."""
    writes = store_writes(spark, tables_dir).where(F.col("page_id") == F.lit(page_id))
    return lookups.page_by_id(page_table_from_store(writes, "pages_by_id"), page_id)


def pages_by_user(spark: SparkSession, tables_dir: str, user_id: str) -> DataFrame:
    """All stored pages of one user, newest first."""
    writes = store_writes(spark, tables_dir).where(F.col("user_id") == F.lit(user_id))
    return lookups.pages_of_user(page_table_from_store(writes, "pages_by_user"), user_id)


def pages_in_hour(spark: SparkSession, tables_dir: str, date_hour: str) -> DataFrame:
    """All stored pages of one hour bucket, in the store's order."""
    writes = store_writes(spark, tables_dir).where(F.col("date_hour") == F.lit(date_hour))
    return lookups.pages_in_hour(stored_pages(writes), date_hour)


def distinct_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every domain with a stored page."""
    writes = store_writes(spark, tables_dir).select("domain", "created_at", "page_id", "write_seq")
    return lookups.distinct_domains(writes)


def domain_page_count(spark: SparkSession, tables_dir: str, domain: str) -> DataFrame:
    """Stored pages of one domain over all time; always one row."""
    writes = store_writes(spark, tables_dir).where(F.col("domain") == F.lit(domain))
    return lookups.domain_page_count(page_table_from_store(writes, "pages_by_domain"), domain)


def domain_pages(spark: SparkSession, tables_dir: str, domain: str) -> DataFrame:
    """Every stored page of one domain, newest first, from the domain-keyed table."""
    writes = store_writes(spark, tables_dir).where(F.col("domain") == F.lit(domain))
    return lookups.pages_of_domain(page_table_from_store(writes, "pages_by_domain"), domain)


def user_activity(spark: SparkSession, tables_dir: str, from_hour: str, to_hour: str) -> DataFrame:
    """Pages per user over an inclusive hour range, echoing the range."""
    writes = lookups.hour_range(store_writes(spark, tables_dir), from_hour, to_hour)
    return lookups.user_activity(stored_pages(writes), from_hour, to_hour)


def table_preview(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """First ten rows of one page table in key order."""
    rows = page_table_from_store(store_writes(spark, tables_dir), table)
    if table != "pages_by_time":
        rows = rows.withColumns({"date_hour": F.lit(None).cast("string"), "is_bot": F.lit(None).cast("boolean")})
    return lookups.table_preview(rows, table).select(
        "page_id", "user_id", "user_name", "domain", "page_title", "created_at", "date_hour", "is_bot"
    )



def creator_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users still create pages in the weeks after their first."""
    return retention.creator_retention(inputs.stored(spark, tables_dir))


def page_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stored page looked like, from which write to which."""
    return versions.page_versions(store_writes(spark, tables_dir))


def user_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed and split accounts as one creator each."""
    return identities.user_identities(inputs.stored(spark, tables_dir))


def domain_hour_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each domain's pages per hour next to its usual number, to spot floods and outages."""
    return baseline.domain_hour_baseline(inputs.stored(spark, tables_dir), store_writes(spark, tables_dir))


def title_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which domains take up titles that started on another, and how much later."""
    return spread.title_spread(inputs.stored(spark, tables_dir))
