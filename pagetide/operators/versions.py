"""The history of stored pages, from the store's write log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.schemas import PAGE_TIME_KEY

PAGE_VALUES = ["user_name", "domain", "page_title", "is_bot"]


def page_versions(writes: DataFrame) -> DataFrame:
    """One row per run of consecutive equal writes of a page: its values, from_seq, to_seq and number of writes.

    ``to_seq`` is where the page's next version starts, null for the current one,
    so a filter on the two gives the table as of any write.  All steps share one
    shuffle on the page's key.
    """
    in_order = Window.partitionBy(*PAGE_TIME_KEY).orderBy("write_seq")
    values = F.struct(*PAGE_VALUES)
    changed = writes.withColumn("_new", (~values.eqNullSafe(F.lag(values).over(in_order))).cast("int"))
    numbered = changed.withColumn("_version", F.sum("_new").over(in_order))
    versions = numbered.groupBy(*PAGE_TIME_KEY, "_version").agg(
        *(F.first(c).alias(c) for c in PAGE_VALUES), F.min("write_seq").alias("from_seq"), F.count("*").alias("writes"))
    following = F.lead("from_seq").over(Window.partitionBy(*PAGE_TIME_KEY).orderBy("from_seq"))
    return versions.select(*PAGE_TIME_KEY, *PAGE_VALUES, "from_seq", following.alias("to_seq"), "writes")
