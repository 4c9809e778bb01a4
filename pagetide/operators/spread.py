"""How page titles spread from one domain to others."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SECONDS = 3600  # width of the bins in which medians are sought


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Canonically equivalent texts in one form (NFC), for which Spark has no function."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Number of rows and exact median of ``value`` (microseconds) per group, in seconds.

    Equal values are counted first.  Counts per hour-wide bin then tell which bins
    hold the middle, and only those are sorted, so a group of any size is never
    sorted in one task.
    """
    width = SECONDS * 1_000_000
    counted = rows.groupBy(*keys, value).agg(F.count("*").alias("n")).withColumn("bin", F.floor(F.col(value) / width))
    bins = counted.groupBy(*keys, "bin").agg(F.sum("n").alias("held"))
    group = Window.partitionBy(*keys)
    bins = bins.select(
        *keys, "bin", F.sum("held").over(group).alias("rows"),
        (F.sum("held").over(group.orderBy("bin")) - F.col("held")).alias("below"), "held")
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    middle = bins.where((F.col("below") < high) & (F.col("below") + F.col("held") >= low)).drop("held")
    upto = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "bin").orderBy(value))
    placed = counted.join(middle, [*keys, "bin"]).withColumn("upto", upto)

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("upto") >= place, F.col(value)))

    return placed.groupBy(*keys, "rows").agg(((at(low) + at(high)) / 2e6).alias("median"))


def title_spread(pages: DataFrame) -> DataFrame:
    """Per domain where titles started and domain they reached: how many, and the median delay in seconds.

    Titles are equal up to canonical equivalence and runs of spaces and
    underscores; empty ones don't count.  A title starts with its earliest page,
    ties going to the smallest domain.
    """
    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("title", "domain").agg(F.min("created_at").alias("created_at"))

    # reduced before Python sees the titles, and again once equal ones have one form
    raw = earliest(pages.select(F.col("page_title").alias("title"), "domain", "created_at"))
    title = F.trim(F.regexp_replace(composed("title"), "[ _]+", " "))
    reached = earliest(raw.withColumn("title", title).where(F.col("title") != ""))
    start = F.min(F.struct("created_at", "domain")).over(Window.partitionBy("title"))
    delays = reached.withColumn("start", start).select(
        F.col("start.domain").alias("first_domain"), "domain",
        (F.unix_micros("created_at") - F.unix_micros("start.created_at")).alias("delay"))
    return medians(delays, ["first_domain", "domain"], "delay").select(
        "first_domain", "domain", F.col("rows").alias("titles"), F.col("median").alias("median_delay"))
