"""Sessions of page creation: runs of a user's pages with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _joined(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Spans (session_start, session_end, pages) joined where one starts at most the gap after the one before."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    pause = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_order))
    new = F.coalesce(pause > gap_seconds * 1_000_000, F.lit(True)).cast("int")
    numbered = spans.withColumn("_new", new).withColumn("_session", F.sum("_new").over(in_order))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("pages").alias("pages"),
    ).drop("_session")


def user_sessions(pages: DataFrame, gap_seconds: int) -> DataFrame:
    """One row per user and session: first and last created_at and number of pages.

    Pages are first joined per user and hour, then the few spans that are left
    per user, so one user with very many pages is spread over tasks.
    """
    spans = pages.groupBy("user_id", F.col("created_at").alias("session_start")).agg(F.count("*").alias("pages")).withColumns(
        {"session_end": F.col("session_start"), "hour": F.date_trunc("hour", "session_start")})
    return _joined(_joined(spans, ["user_id", "hour"], gap_seconds), ["user_id"], gap_seconds).select(
        "user_id", "session_start", "session_end", "pages")
