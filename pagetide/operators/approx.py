"""Approximate activity measures over stored pages.

Distinct users per hour and domain are counted exactly, in two steps that both
combine map-side: most groups hold few users, where a sketch is larger than the
users themselves and one hash collision is a large error.  Heavy page
creators are found from per-user counts, which also combine map-side; a user
holding a third of all pages costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAVY_SHARE = 0.01


def approx_distinct_users(stored: DataFrame) -> DataFrame:
    """Distinct user ids per (date_hour, domain)."""
    users = stored.select("date_hour", "domain", "user_id").distinct()
    return users.groupBy("date_hour", "domain").agg(F.count("user_id").cast("double").alias("approx_users"))


def user_page_counts(stored: DataFrame) -> DataFrame:
    """Stored pages per user id (one row per user)."""
    return stored.groupBy("user_id").agg(F.count(F.lit(1)).alias("pages"))


def heavy_users(counts: DataFrame, total_pages: int, share: float = HEAVY_SHARE) -> DataFrame:
    """User ids creating at least ``share`` of ``total_pages``, from per-user counts."""
    threshold = share * total_pages
    return counts.where(F.col("pages") >= F.lit(threshold)).select(
        "user_id", F.col("pages").cast("double").alias("approx_pages")
    )
