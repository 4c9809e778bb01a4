"""Comparing two tables in one aggregate, nulls being equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def copies_in_each(one: DataFrame, other: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Each distinct row of two tables with equal columns, and how often each table holds it, under ``names``."""
    both = one.withColumn("_first", F.lit(True)).unionByName(other.withColumn("_first", F.lit(False)))
    return both.groupBy(*one.columns).agg(
        F.count_if(F.col("_first")).alias(names[0]), F.count_if(~F.col("_first")).alias(names[1]))


def matched_by_key(one: DataFrame, other: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``one``'s row of every key that either table holds, and under ``name`` whether both hold equal rows.

    Each table has at most one row a key.  A key that only ``other`` holds shows nulls beside it.
    """
    values = F.struct(*(c for c in one.columns if c not in keys))
    both = one.select(*keys, values.alias("_one")).unionByName(other.select(*keys, values.alias("_other")), allowMissingColumns=True)
    rows = both.groupBy(*keys).agg(F.first("_one", True).alias("_one"), F.first("_other", True).alias("_other"))
    return rows.select(*(F.col(c) if c in keys else F.col("_one")[c].alias(c) for c in one.columns),
                       F.col("_one").eqNullSafe(F.col("_other")).alias(name))
