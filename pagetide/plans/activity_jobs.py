"""Activity estimates and flag imputation over the page store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import session
from pagetide.operators import approx, imputation
from pagetide.plans import inputs


def approx_distinct_users_by_domain_hour(
    spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None,
) -> DataFrame:
    """Estimated distinct users per hour bucket and domain, over all stored hours."""
    return approx.approx_distinct_users(inputs.stored(spark, tables_dir, snapshot_dir))


def approx_top_users(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """User ids creating at least 1% of all stored pages, with their page counts."""
    counts = session.checkpointed(approx.user_page_counts(inputs.stored(spark, tables_dir, snapshot_dir)))
    total = counts.agg(F.sum("pages")).first()[0] or 0
    return approx.heavy_users(counts, total)


def bot_flag_imputation(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Stored pages lacking a bot flag, with a predicted flag and its probability."""
    return imputation.impute_bot_flags(inputs.stored(spark, tables_dir, snapshot_dir))
