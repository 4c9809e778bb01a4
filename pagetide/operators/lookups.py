"""Ad-hoc queries over stored pages: lookups, hour ranges, domains, user activity.

Text compares exactly (case, spaces and leading zeros matter), and ids order
as text.  Each lookup filters on the leading key column of the table it reads,
so the filter is applied before key resolution and reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import normalize_hour
from pagetide.schemas import PAGE_TABLE_KEYS

PREVIEW_ROWS = 10


def hour_range(pages: DataFrame, from_hour: str, to_hour: str) -> DataFrame:
    """Pages whose date_hour lies in [from_hour, to_hour], both ends included.

    Bounds may omit zero padding ('2026-3-1-5'); an unparsable bound raises
    ValueError, and an inverted range selects nothing.
    """
    low, high = normalize_hour(from_hour), normalize_hour(to_hour)
    return pages.where((F.col("date_hour") >= F.lit(low)) & (F.col("date_hour") <= F.lit(high)))


def page_by_id(pages_by_id: DataFrame, page_id: str) -> DataFrame:
    """The page stored under this id, or no rows."""
    return pages_by_id.where(F.col("page_id") == F.lit(page_id))


def pages_of_user(pages_by_user: DataFrame, user_id: str) -> DataFrame:
    """Every page of one user, newest first, then by page_id as text."""
    return pages_by_user.where(F.col("user_id") == F.lit(user_id)).orderBy(
        F.col("created_at").desc(), F.col("page_id").asc()
    )


def pages_of_domain(pages_by_domain: DataFrame, domain: str) -> DataFrame:
    """Every page of one domain (exact text), newest first, then by page_id as text."""
    return pages_by_domain.where(F.col("domain") == F.lit(domain)).orderBy(
        F.col("created_at").desc(), F.col("page_id").asc()
    )


def pages_in_hour(pages_by_time: DataFrame, date_hour: str) -> DataFrame:
    """Pages of one hour in the store's order: user_id as text, newest first, page_id."""
    return pages_by_time.where(F.col("date_hour") == F.lit(date_hour)).orderBy(
        F.col("user_id").asc(), F.col("created_at").desc(), F.col("page_id").asc()
    )


def distinct_domains(pages: DataFrame) -> DataFrame:
    """Every domain with at least one page, as exact text."""
    return pages.select("domain").distinct()


def domain_page_count(pages_by_domain: DataFrame, domain: str) -> DataFrame:
    """Always one row: the domain as given and its page count (0 if unknown)."""
    matching = pages_by_domain.where(F.col("domain") == F.lit(domain))
    return matching.agg(F.count(F.lit(1)).alias("count")).select(F.lit(domain).alias("domain"), "count")


def user_activity(pages: DataFrame, from_hour: str, to_hour: str) -> DataFrame:
    """Pages per user_id over an inclusive hour range, echoing the bounds as given.

    The user name shown is that of the user's page with the earliest hour, then
    the latest created_at, then the smallest page_id.
    """
    in_range = hour_range(pages, from_hour, to_hour)
    order = F.struct(
        F.col("date_hour"), (-F.unix_micros(F.col("created_at"))).alias("newest"), F.col("page_id")
    )
    grouped = in_range.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("count"), F.min_by("user_name", order).alias("user_name")
    )
    return grouped.select(
        F.lit(from_hour).alias("from_"), F.lit(to_hour).alias("to"), "user_id", "user_name", "count"
    )


def table_preview(table_rows: DataFrame, table: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n rows of a page table in key order (a bounded top-n)."""
    keys = PAGE_TABLE_KEYS[table]
    return table_rows.orderBy(*[F.col(k).asc() for k in keys]).limit(n)
