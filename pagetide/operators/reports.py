"""Window reports over stored pages.

The report window of a run at ``as_of`` is [H-7h, H-1h) with H the as_of
floored to the UTC hour: six complete hours, leaving out the hour just before
H.  Bounds are stamped as 'yyyy-MM-dd HH:mm:ss'.  Ties are broken by text
order of user_id then user_name ('10' sorts before '7'), and titles are listed
by created_at then page_id.

created_at is part of every stored key, so the window filter commutes with key
resolution and reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import format_bound, report_window

TOP_USERS = 20


def window_filter(pages: DataFrame, as_of) -> DataFrame:
    """Pages with created_at in the report window of ``as_of``."""
    start, end = report_window(as_of)
    return pages.where((F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end)))


def window_bounds(as_of) -> dict:
    """time_start and time_end literals of the window of ``as_of``."""
    start, end = report_window(as_of)
    return {"time_start": F.lit(format_bound(start)), "time_end": F.lit(format_bound(end))}


def bot_pages(pages: DataFrame) -> DataFrame:
    """Pages whose bot flag is true; false and a missing flag do not count."""
    return pages.where(F.col("is_bot"))


def domain_hour_counts(window_pages: DataFrame) -> DataFrame:
    """Pages per (date_hour, domain); empty combinations give no row."""
    return window_pages.groupBy("date_hour", "domain").agg(F.count(F.lit(1)).alias("count_pages"))


def domain_hour_bot_counts(window_pages: DataFrame) -> DataFrame:
    """Pages and bot-created pages per (date_hour, domain), in one pass."""
    return window_pages.groupBy("date_hour", "domain").agg(
        F.count(F.lit(1)).alias("count_pages"),
        F.count_if(F.coalesce(F.col("is_bot"), F.lit(False))).alias("count_bots"),
    )


def bot_domain_counts(window_pages: DataFrame, as_of) -> DataFrame:
    """Bot-created pages per domain over the whole window, stamped with its bounds."""
    counts = bot_pages(window_pages).groupBy("domain").agg(F.count(F.lit(1)).alias("count_bots"))
    return counts.select(*[v.alias(k) for k, v in window_bounds(as_of).items()], "domain", "count_bots")


def _titles_in_order(entries) -> F.Column:
    """Titles of collected (created_at, page_id, page_title) structs, oldest first."""
    return F.transform(F.array_sort(entries), lambda entry: entry["page_title"])


def user_page_titles(window_pages: DataFrame) -> DataFrame:
    """Titles and page count per (user_id, user_name); a renamed user has two rows."""
    return window_pages.groupBy("user_id", "user_name").agg(
        _titles_in_order(F.collect_list(F.struct("created_at", "page_id", "page_title"))).alias("page_titles"),
        F.count(F.lit(1)).alias("page_count"),
    )


def rank_order() -> list:
    """Top-user order: most pages first, then user_id, then user_name as text."""
    return [F.col("page_count").desc(), F.col("user_id").asc_nulls_first(), F.col("user_name").asc_nulls_first()]


def top_users(window_pages: DataFrame, as_of, k: int = TOP_USERS) -> DataFrame:
    """The k largest (user_id, user_name) groups with their titles, stamped with the bounds.

    Groups are ranked on counts alone (a partial aggregate, then a bounded
    top-k); titles are then collected only for the k winners, which reach the
    page scan as a broadcast semi-join of at most k rows.
    """
    counts = window_pages.groupBy("user_id", "user_name").agg(F.count(F.lit(1)).alias("page_count"))
    winners = counts.orderBy(*rank_order()).limit(k)
    pick = F.broadcast(winners.select(F.col("user_id").alias("w_id"), F.col("user_name").alias("w_name")))
    chosen = window_pages.join(
        pick,
        window_pages["user_id"].eqNullSafe(pick["w_id"]) & window_pages["user_name"].eqNullSafe(pick["w_name"]),
        "left_semi",
    )
    ranked = chosen.groupBy("user_id", "user_name").agg(
        _titles_in_order(F.collect_list(F.struct("created_at", "page_id", "page_title"))).alias("page_titles"),
        F.count(F.lit(1)).alias("page_count"),
    )
    return ranked.select(
        *[v.alias(k) for k, v in window_bounds(as_of).items()],
        "user_id", "user_name", "page_titles", "page_count",
    ).orderBy(*rank_order())


def hour_bounds(date_hour) -> dict:
    """time_start and time_end of a 'yyyy-MM-dd-HH' hour as 'yyyy-MM-dd HH:mm:ss'."""
    start = F.try_to_timestamp(date_hour, F.lit("yyyy-MM-dd-HH"))
    return {
        "time_start": F.date_format(start, "yyyy-MM-dd HH:mm:ss"),
        "time_end": F.date_format(start + F.expr("INTERVAL 1 HOUR"), "yyyy-MM-dd HH:mm:ss"),
    }


def domains_by_hour_report(pages: DataFrame) -> DataFrame:
    """One document per stored hour: a one-entry {domain: count} map per domain, by domain."""
    return hour_documents(domain_hour_counts(pages))


def hour_documents(counts: DataFrame) -> DataFrame:
    """``domains_by_hour_report`` from counts per (date_hour, domain)."""
    per_hour = counts.groupBy("date_hour").agg(
        F.array_sort(F.collect_list(F.struct("domain", "count_pages"))).alias("entries")
    )
    stats = F.transform(F.col("entries"), lambda e: F.create_map(e["domain"], e["count_pages"]))
    return per_hour.select(
        *[v.alias(k) for k, v in hour_bounds(F.col("date_hour")).items()], stats.alias("statistics")
    ).orderBy("time_start")


def bots_report(window_pages: DataFrame, as_of) -> DataFrame:
    """One document for the window: (domain, created_by_bots) per domain, by domain.

    No bot page in the window gives no row, with the same schema.
    """
    return bot_documents(bot_domain_counts(window_pages, as_of))


def bot_documents(counts: DataFrame) -> DataFrame:
    """``bots_report`` from bot-created pages per domain, stamped with their window."""
    entry = F.struct(F.col("domain"), F.col("count_bots").alias("created_by_bots"))
    return counts.groupBy("time_start", "time_end").agg(F.array_sort(F.collect_list(entry)).alias("statistics"))


def top_users_report(window_pages: DataFrame, as_of, k: int = TOP_USERS) -> DataFrame:
    """One document for the window: the top-k list in rank order, count as total."""
    return top_user_documents(top_users(window_pages, as_of, k))


def top_user_documents(ranked: DataFrame) -> DataFrame:
    """``top_users_report`` from a window's top users, stamped with the window."""
    entry = F.struct(
        (-F.col("page_count")).alias("neg"),
        F.col("user_id"), F.col("user_name"), F.col("page_titles"), F.col("page_count"),
    )
    listed = ranked.groupBy("time_start", "time_end").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    users = F.transform(
        F.col("entries"),
        lambda e: F.struct(
            e["user_id"].alias("user_id"),
            e["user_name"].alias("user_name"),
            e["page_titles"].alias("page_titles"),
            e["page_count"].alias("total"),
        ),
    )
    return listed.select("time_start", "time_end", users.alias("top_users"))
