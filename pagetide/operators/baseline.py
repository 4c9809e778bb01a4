"""Pages per domain and hour against what is usual at that hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import hour_bucket

USUAL_DAYS = 7


def domain_hour_baseline(pages: DataFrame, times: DataFrame) -> DataFrame:
    """Per domain and hour: pages, and their mean at that hour on the seven days before.

    Hours without pages count as 0.  Rows start seven days after the earliest
    hour and end with the latest; an hour without pages has one if the domain is
    usually busy then.  ``times`` holds every created_at of ``pages``, repeats
    allowed, so the first and last hour need no resolved keys.

    Each hourly count is sent to its own hour and to the seven later ones that it
    is usual for, so one aggregate of hourly counts replaces a join over hours.
    """
    hour = F.date_trunc("hour", "created_at")
    counts = pages.groupBy("domain", hour.alias("hour")).agg(F.count("*").alias("pages"))
    days = F.explode(F.sequence(F.lit(0), F.lit(USUAL_DAYS))).alias("days")
    spread = counts.select("domain", "hour", "pages", days).select(
        "domain", (F.col("hour") + F.make_dt_interval(F.col("days"))).alias("hour"),
        F.when(F.col("days") == 0, F.col("pages")).otherwise(0).alias("now"),
        F.when(F.col("days") > 0, F.col("pages")).otherwise(0).alias("before"),
    )
    first, last = (times.select(f(hour)).scalar() for f in (F.min, F.max))
    covered = F.col("hour").between(first + F.make_dt_interval(F.lit(USUAL_DAYS)), last)
    return spread.where(covered).groupBy("hour", "domain").agg(
        F.sum("now").alias("count_pages"), (F.sum("before") / F.lit(float(USUAL_DAYS))).alias("usual_pages"),
    ).select(hour_bucket(F.col("hour")).alias("date_hour"), "domain", "count_pages", "usual_pages")
