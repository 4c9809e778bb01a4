"""Judges each capture of a URL by the host lists in force when it was fetched.

A list is a log of dated entries: a domain was added to or removed from a named
list.  Consecutive entries of one domain become validity intervals.  A domain's
entry covers its subdomains, so hosts, not captures, are matched with domains;
every capture then looks up its host once and keeps the intervals that contain
its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, without user, port and closing dot; null if there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (list, domain, valid_from, valid_to) during which a domain was listed; open ends are null.

    ``entries`` has list, domain, action (``add`` or ``remove``) and entry_date.
    Of entries with the same date the removal counts.  Rows that lack any of
    the four values, and repeated ones, change nothing.
    """
    entries = entries.select("list", F.lower("domain").alias("domain"), "action", "entry_date").dropna()
    daily = entries.groupBy("list", "domain", "entry_date").agg(F.max("action").alias("action"))
    order = Window.partitionBy("list", "domain").orderBy("entry_date")
    changes = daily.withColumn("before", F.lag("action").over(order)).filter("before is null or before != action")
    return (
        changes.withColumn("valid_to", F.lead("entry_date").over(order)).filter("action = 'add'")
        .select("list", "domain", F.col("entry_date").alias("valid_from"), "valid_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with host, ``listed_by`` (the entries in force at fetch time) and ``blocked``.

    An interval includes its first moment and excludes its last.  Captures
    without a host or a time, and all captures if the lists are empty, are not
    blocked.  Every row is answered, repeated ones alike.  Columns of
    ``captures`` named like an added one are replaced.
    """
    hosts = captures.select(host_of(F.col(url_col)).alias("_host")).filter("_host is not null").distinct()
    matches = (
        hosts.select("_host", F.explode(domains_of(F.col("_host"))).alias("domain"))
        .join(validity_intervals(entries), "domain")
        .groupBy("_host").agg(F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", "list", "domain"))).alias("_known"))
    )
    at = F.col(time_col)
    active = F.filter("_known", lambda k: (k.valid_from <= at) & (k.valid_to.isNull() | (at < k.valid_to)))
    listed = F.transform(active, lambda k: F.struct(k["list"].alias("list"), k["domain"].alias("domain")))
    none = F.array().cast("array<struct<list:string,domain:string>>")
    return (
        captures.withColumn("_host", host_of(F.col(url_col))).join(matches, "_host", "left")
        .withColumns({"host": F.col("_host"), "listed_by": F.coalesce(listed, none)})
        .withColumn("blocked", F.size("listed_by") > 0).drop("_host", "_known")
    )
