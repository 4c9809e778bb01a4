"""How long page creators stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def creator_retention(pages: DataFrame) -> DataFrame:
    """Per week of users' first page and later week: users of the cohort, those still active, and their pages.

    Weeks start on Monday, UTC.  Pages are counted per user and week first, so a
    user with very many pages is a few rows in what follows.
    """
    weeks = pages.groupBy("user_id", F.date_trunc("week", "created_at").cast("date").alias("week")).agg(F.count("*").alias("pages"))
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy("cohort_week", "week").agg(F.count("*").alias("active_users"), F.sum("pages").alias("pages"))
    users = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "week", users.alias("cohort_users"), "active_users", "pages")
