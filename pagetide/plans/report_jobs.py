"""The report job, its replay over past runs, and the report tables.

Report tables are append-only logs like the page tables.  A run appends its
rows plus one marker row per hour (hourly table) or per window (bot and
top-user tables), tagged with a number that the store hands out, so their order
needs no clocks.  On read, each hour or window shows the rows of the run stored
last that covered it: a rerun replaces its window, a window without rows comes
back empty, and a repeated as_of changes nothing.  A catalogue lists the stored
windows with their number of rows, so readers find the latest one without
reading the tables.

Replaying many runs is one Spark job rather than one job per run: pages are
counted per hour first, then joined to each run's six window hours on the
hour (an equi-join against a table bounded by the number of runs).
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide import session
from pagetide.functions.times import format_bound, hour_bucket, report_window, to_utc
from pagetide.operators import reports
from pagetide.plans import inputs, page_store_jobs
from pagetide.schemas import PAGE_TIME_KEY, TOPIC_ARRIVAL
from pagetide.sources import commits, logtables, page_tables
from pagetide.sources.store import stored_pages

RUN_ORDER = "run_order STRUCT<as_of: TIMESTAMP, run_id: BIGINT>"
DOMAIN_HOUR_SCHEMA = f"date_hour STRING, domain STRING, count_pages BIGINT, is_marker BOOLEAN, {RUN_ORDER}"
BOT_DOMAIN_SCHEMA = (
    f"time_start STRING, time_end STRING, domain STRING, count_bots BIGINT, is_marker BOOLEAN, {RUN_ORDER}"
)
TOP_USERS_SCHEMA = (
    "time_start STRING, time_end STRING, user_id STRING, user_name STRING, page_titles ARRAY<STRING>, "
    f"page_count BIGINT, is_marker BOOLEAN, {RUN_ORDER}"
)
WINDOWS_SCHEMA = f"table_name STRING, time_start STRING, rows BIGINT, {RUN_ORDER}"
WINDOW_HOURS = 6


def _run_order(as_of_col, run_id_col) -> F.Column:
    return F.struct(as_of_col.cast("timestamp").alias("as_of"), run_id_col.cast("bigint").alias("run_id"))


def _latest(log: DataFrame, key: str) -> DataFrame:
    """Rows of the last executed run per key value, markers removed; of runs replayed in one commit, the latest."""
    order = F.struct("commit", "run_order")
    newest = log.groupBy(key).agg(F.max(order).alias("newest"))
    joined = log.join(newest, key).where(F.struct("commit", "run_order") == F.col("newest"))
    return joined.where(~F.col("is_marker")).drop("newest", "is_marker", "run_order", "commit")


def read_domain_hour_stats(spark: SparkSession, store: str) -> DataFrame:
    return _latest(logtables.read_log(spark, f"{store}/domain_hour_stats", DOMAIN_HOUR_SCHEMA), "date_hour")


def read_bot_domain_stats(spark: SparkSession, store: str) -> DataFrame:
    return _latest(logtables.read_log(spark, f"{store}/bot_domain_stats", BOT_DOMAIN_SCHEMA), "time_start")


def read_top_users_stats(spark: SparkSession, store: str) -> DataFrame:
    return _latest(logtables.read_log(spark, f"{store}/top_users_stats", TOP_USERS_SCHEMA), "time_start")


def next_run(spark: SparkSession, store: str) -> str:
    """The number under which a run stores its rows; larger than that of every run before."""
    return f"{commits.claim(spark, store):012d}"


def _store_windows(rows: DataFrame, store: str, table: str, commit: str) -> None:
    """Appends rows of a window table, and their windows to the catalogue."""
    spark = rows.sparkSession
    logtables.append(rows, f"{store}/{table}", commit=commit)
    schema = BOT_DOMAIN_SCHEMA if table == "bot_domain_stats" else TOP_USERS_SCHEMA
    stored = logtables.read_log(spark, f"{store}/{table}", schema).where(F.col("commit") == commit)
    windows = stored.groupBy("time_start", "run_order").agg(F.count_if(~F.col("is_marker")).alias("rows"))
    logtables.append(windows.withColumn("table_name", F.lit(table)), f"{store}/windows", commit=commit)


def latest_window(spark: SparkSession, store: str, table: str) -> str | None:
    """time_start of the latest window that has rows in a window table, from the catalogue alone."""
    windows = logtables.read_log(spark, f"{store}/windows", WINDOWS_SCHEMA).where(F.col("table_name") == table)
    latest = windows.groupBy("time_start").agg(F.max_by("rows", F.struct("commit", "run_order")).alias("rows"))
    return latest.where(F.col("rows") > 0).agg(F.max("time_start")).first()[0]


# ----- one run --------------------------------------------------------------------------------

def store_report_run(spark: SparkSession, window_pages: DataFrame, as_of, store: str, run_id: int = 0) -> None:
    """Compute the three reports of one run and append them, replacing its window on read."""
    start, end = report_window(as_of)
    order = _run_order(F.lit(to_utc(as_of)), F.lit(run_id))
    commit = next_run(spark, store)
    hours = [hour_bucket(F.lit(start) + F.make_interval(hours=F.lit(i))) for i in range(WINDOW_HOURS)]
    markers = spark.range(1).select(F.explode(F.array(*hours)).alias("date_hour"))
    hourly = reports.domain_hour_counts(window_pages).select(
        "date_hour", "domain", "count_pages", F.lit(False).alias("is_marker"))
    hourly = hourly.unionByName(markers.select(
        "date_hour", F.lit(None).cast("string").alias("domain"), F.lit(None).cast("bigint").alias("count_pages"),
        F.lit(True).alias("is_marker")))
    logtables.append(hourly.withColumn("run_order", order), f"{store}/domain_hour_stats", commit=commit)

    bounds = {"time_start": F.lit(format_bound(start)), "time_end": F.lit(format_bound(end))}
    bots = reports.bot_domain_counts(window_pages, as_of).withColumn("is_marker", F.lit(False))
    bots = bots.unionByName(spark.range(1).select(
        *[v.alias(k) for k, v in bounds.items()], F.lit(None).cast("string").alias("domain"),
        F.lit(None).cast("bigint").alias("count_bots"), F.lit(True).alias("is_marker")))
    _store_windows(bots.withColumn("run_order", order), store, "bot_domain_stats", commit)

    top = reports.top_users(window_pages, as_of).withColumn("is_marker", F.lit(False))
    top = top.unionByName(spark.range(1).select(
        *[v.alias(k) for k, v in bounds.items()], F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("string").alias("user_name"), F.lit(None).cast("array<string>").alias("page_titles"),
        F.lit(None).cast("bigint").alias("page_count"), F.lit(True).alias("is_marker")))
    _store_windows(top.withColumn("run_order", order), store, "top_users_stats", commit)


def stored_report_rows(spark: SparkSession, store: str, as_of) -> DataFrame:
    """The three stored reports of the window of ``as_of``, as report rows."""
    start, end = (format_bound(b) for b in report_window(as_of))
    window_hours = [hour_bucket(F.lit(report_window(as_of)[0]) + F.make_interval(hours=F.lit(i)))
                    for i in range(WINDOW_HOURS)]
    null_text = F.lit(None).cast("string")
    hourly = read_domain_hour_stats(spark, store).where(F.col("date_hour").isin(*window_hours)).select(
        F.lit("domain_hour").alias("report"), F.lit(start).alias("time_start"), F.lit(end).alias("time_end"),
        "date_hour", "domain", null_text.alias("user_id"), null_text.alias("user_name"),
        F.lit(None).cast("array<string>").alias("page_titles"), F.col("count_pages").alias("count"))
    bots = read_bot_domain_stats(spark, store).where(F.col("time_start") == start).select(
        F.lit("bot_domain").alias("report"), "time_start", "time_end", null_text.alias("date_hour"), "domain",
        null_text.alias("user_id"), null_text.alias("user_name"),
        F.lit(None).cast("array<string>").alias("page_titles"), F.col("count_bots").alias("count"))
    top = read_top_users_stats(spark, store).where(F.col("time_start") == start).select(
        F.lit("top_users").alias("report"), "time_start", "time_end", null_text.alias("date_hour"),
        null_text.alias("domain"), "user_id", "user_name", "page_titles", F.col("page_count").alias("count"))
    return hourly.unionByName(bots).unionByName(top)


def all_report_rows(spark: SparkSession, store: str) -> DataFrame:
    """Every row of the three stored report tables, tagged by table."""
    tables = {"domain_hour_stats": read_domain_hour_stats, "bot_domain_stats": read_bot_domain_stats, "top_users_stats": read_top_users_stats}
    kinds = dict.fromkeys(["time_start", "time_end", "date_hour", "domain", "user_id", "user_name"], "string")
    kinds |= {"page_titles": "array<string>", "count": "bigint"}
    parts = []
    for name, read in tables.items():
        rows = read(spark, store)
        rows = rows.withColumnsRenamed(dict.fromkeys(["count_pages", "count_bots", "page_count"], "count"))
        parts.append(rows.select(F.lit(name).alias("table_name"), *(
            (F.col(c) if c in rows.columns else F.lit(None).cast(kind)).alias(c) for c, kind in kinds.items())))
    return reduce(DataFrame.unionByName, parts)


def stored_documents(spark: SparkSession, store: str, window: str | None = None) -> DataFrame:
    """The three report documents, built from the stored report tables alone.

    ``domains_by_hour`` has a row per stored hour.  ``bots`` and ``top_users`` show the
    window that starts at ``window``, or each table's latest window with rows.
    """
    def of_window(table: str, read) -> DataFrame:
        start = window or latest_window(spark, store, table)
        return read(spark, store).where(F.col("time_start") == F.lit(start))

    hours = reports.hour_documents(read_domain_hour_stats(spark, store))
    bots = reports.bot_documents(of_window("bot_domain_stats", read_bot_domain_stats))
    top = reports.top_user_documents(of_window("top_users_stats", read_top_users_stats))
    documents = [
        hours.select(F.lit("domains_by_hour").alias("report"), "time_start", "time_end", F.col("statistics").alias("domains")),
        bots.select(F.lit("bots").alias("report"), "time_start", "time_end", F.col("statistics").alias("bots")),
        top.select(F.lit("top_users").alias("report"), "time_start", "time_end", "top_users"),
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), documents)


def replayed_documents(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The report documents as served after all report runs."""
    store = store_dir or session.new_run_dir(spark, "replayed_documents")
    for backfill in (domain_hour_stats_backfill, bot_stats_backfill, top_users_backfill):
        backfill(spark, tables_dir, store)
    return stored_documents(spark, store)


def page_reports(spark: SparkSession, tables_dir: str, as_of, store_dir: str | None = None) -> DataFrame:
    """The report job over the page store: compute, store and return the three reports."""
    session.configure(spark)
    store = store_dir or session.new_run_dir(spark, "page_reports")
    writes = inputs.store_writes(spark, tables_dir)
    window_pages = stored_pages(reports.window_filter(writes, as_of)).persist()
    try:
        store_report_run(spark, window_pages, as_of, store)
    finally:
        window_pages.unpersist()
    return stored_report_rows(spark, store, as_of)


def clean_topic_to_reports(spark: SparkSession, tables_dir: str, as_of, run_dir: str | None = None) -> DataFrame:
    """The writer over the clean topic into the hour-keyed table, then the report job over it."""
    session.configure(spark)
    target = run_dir or session.new_run_dir(spark, "clean_topic_to_reports")
    records = inputs.topic(spark, tables_dir, "processed")
    page_store_jobs.store_records(records, f"{target}/pages", names=("pages_by_time",))
    return report_on_store(spark, f"{target}/pages", as_of, f"{target}/reports")


def report_on_store(spark: SparkSession, store_dir: str, as_of, reports_dir: str) -> DataFrame:
    """The report job over a writer's stored hour-keyed table: compute, store, return.

    This is the hourly step of a running pipeline: the writer keeps ``store_dir``
    current and a scheduler calls this a few minutes past each hour.
    """
    session.configure(spark)
    start, end = report_window(as_of)
    in_window = (F.col("created_at") >= F.lit(start)) & (F.col("created_at") < F.lit(end))
    window_pages = page_tables.current_rows(spark, store_dir, "pages_by_time", in_window).persist()
    try:
        store_report_run(spark, window_pages, as_of, reports_dir)
    finally:
        window_pages.unpersist()
    return stored_report_rows(spark, reports_dir, as_of)


def reports_around_merge(spark: SparkSession, tables_dir: str, as_of, run_dir: str | None = None) -> DataFrame:
    """The report tables after a run over the page store at ``as_of``, a merge of the clean topic, and a run one hour later."""
    session.configure(spark)
    target = run_dir or session.new_run_dir(spark, "reports_around_merge")
    pages, stored = f"{target}/pages", f"{target}/reports"
    page_store_jobs.seed_from_store(spark, tables_dir, pages, ("pages_by_time",))
    report_on_store(spark, pages, as_of, stored)
    page_store_jobs.merge_records(inputs.topic(spark, tables_dir, "processed"), pages, ("pages_by_time",))
    report_on_store(spark, pages, to_utc(as_of) + timedelta(hours=1), stored)
    return all_report_rows(spark, stored)


# ----- hours that late pages made wrong --------------------------------------------------------------

def page_history(records: DataFrame) -> DataFrame:
    """Each version of the pages in clean-topic records, with the time it was replaced (null while it is stored)."""
    accepted = page_store_jobs.accepted_records(records).where("accepted")
    next_version = F.lead("log_time").over(Window.partitionBy(*PAGE_TIME_KEY).orderBy(*TOPIC_ARRIVAL))
    return accepted.select(*PAGE_TIME_KEY, "domain", "log_time", next_version.alias("replaced_at"))


def counts_when_reported(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Pages per hour and domain as the last report run (by as_of) that covered the hour saw them.

    A run sees the versions that were appended before it and not yet replaced.
    """
    last = run_windows(runs).groupBy(hour_bucket(F.col("hour_start")).alias("date_hour")).agg(
        F.max("run_order.as_of").alias("seen_at"))
    replaced = F.coalesce(F.col("replaced_at") < F.col("seen_at"), F.lit(False))
    seen = history.join(last, "date_hour").where((F.col("log_time") < F.col("seen_at")) & ~replaced)
    return seen.groupBy("date_hour", "domain").agg(F.count("*").alias("count_pages"))


def stale_hours(spark: SparkSession, store: str, counts: DataFrame) -> DataFrame:
    """Hours and domains whose stored count differs from ``counts``; a missing count is 0."""
    stored = read_domain_hour_stats(spark, store).select("date_hour", "domain", F.col("count_pages").alias("reported_pages"), F.lit(0).alias("actual_pages"))
    actual = counts.select("date_hour", "domain", F.lit(0).alias("reported_pages"), F.col("count_pages").alias("actual_pages"))
    both = stored.unionByName(actual).groupBy("date_hour", "domain").agg(
        F.sum("reported_pages").alias("reported_pages"), F.sum("actual_pages").alias("actual_pages"))
    return both.where("reported_pages != actual_pages")


def store_hour_counts(counts: DataFrame, hours: DataFrame, store: str) -> None:
    """Stores ``counts`` per hour and domain as a run of their own that replaces the given ``hours`` (date_hour)."""
    rows = counts.select("date_hour", "domain", "count_pages", F.lit(False).alias("is_marker"))
    markers = hours.select("date_hour", F.lit(None).cast("string").alias("domain"), F.lit(None).cast("bigint").alias("count_pages"), F.lit(True).alias("is_marker"))
    order = _run_order(F.current_timestamp(), F.lit(0))
    logtables.append(rows.unionByName(markers).withColumn("run_order", order), f"{store}/domain_hour_stats", commit=next_run(counts.sparkSession, store))


def correct_stale_hours(spark: SparkSession, store: str, counts: DataFrame) -> DataFrame:
    """Replaces the stored hours that differ from ``counts``; returns what differed."""
    stale = session.checkpointed(stale_hours(spark, store, counts))
    hours = stale.select("date_hour").distinct()
    store_hour_counts(counts.join(hours, "date_hour", "left_semi"), hours, store)
    return stale


def late_page_corrections(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stored hourly counts that pages of the clean topic made wrong after the hour's last report run, now corrected."""
    store = store_dir or session.new_run_dir(spark, "late_page_corrections")
    history = page_history(inputs.topic(spark, tables_dir, "processed")).persist()
    try:
        reported = counts_when_reported(history, inputs.report_runs(spark, tables_dir))
        store_hour_counts(reported, reported.select("date_hour").distinct(), store)
        current = history.where("replaced_at IS NULL").groupBy("date_hour", "domain").agg(F.count("*").alias("count_pages"))
        return correct_stale_hours(spark, store, current)
    finally:
        history.unpersist()


# ----- replaying past runs ----------------------------------------------------------------------

def run_windows(runs: DataFrame) -> DataFrame:
    """Each run with its order, window bounds and the six hours of its window."""
    hour = F.date_trunc("hour", F.col("as_of"))
    start = hour - F.expr("INTERVAL 7 HOURS")
    end = hour - F.expr("INTERVAL 1 HOURS")
    return runs.select(
        _run_order(F.col("as_of"), F.col("run_id")).alias("run_order"),
        F.date_format(start, "yyyy-MM-dd HH:mm:ss").alias("time_start"),
        F.date_format(end, "yyyy-MM-dd HH:mm:ss").alias("time_end"),
        F.explode(F.sequence(start, end - F.expr("INTERVAL 1 HOURS"), F.expr("INTERVAL 1 HOURS"))).alias("hour_start"),
    )


def replay_inputs(
    spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(run windows, stored pages with their hour).

    Pages outside the runs' first and last hour are left out.  created_at is part
    of the store's key, so the scan skips them before keys are resolved.
    """
    windows = run_windows(inputs.report_runs(spark, tables_dir))
    first, last = windows.agg(
        F.min("hour_start").cast("string"), (F.max("hour_start") + F.expr("INTERVAL 1 HOUR")).cast("string")).first()
    created = F.col("created_at")
    pages = inputs.stored(spark, tables_dir, snapshot_dir).where(
        (created >= F.lit(first).cast("timestamp")) & (created < F.lit(last).cast("timestamp")))
    return windows, pages.withColumn("hour_start", F.date_trunc("hour", created))


def domain_hour_stats_backfill(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, snapshot_dir: str | None = None,
) -> DataFrame:
    """Replay every report run into the hourly domain table; returns the table as left."""
    store = store_dir or session.new_run_dir(spark, "domain_hour_stats_backfill")
    windows, pages = replay_inputs(spark, tables_dir, snapshot_dir)
    per_hour = pages.groupBy("hour_start", "date_hour", "domain").agg(F.count(F.lit(1)).alias("count_pages"))
    rows = per_hour.join(windows, "hour_start").select(
        "date_hour", "domain", "count_pages", F.lit(False).alias("is_marker"), "run_order")
    markers = windows.select(
        F.date_format("hour_start", "yyyy-MM-dd-HH").alias("date_hour"), F.lit(None).cast("string").alias("domain"),
        F.lit(None).cast("bigint").alias("count_pages"), F.lit(True).alias("is_marker"), "run_order")
    logtables.append(rows.unionByName(markers), f"{store}/domain_hour_stats", commit=next_run(spark, store))
    return read_domain_hour_stats(spark, store)


def bot_stats_backfill(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, snapshot_dir: str | None = None,
) -> DataFrame:
    """Replay every report run into the bot table; one row per window and domain with bots."""
    store = store_dir or session.new_run_dir(spark, "bot_stats_backfill")
    windows, pages = replay_inputs(spark, tables_dir, snapshot_dir)
    per_hour = reports.bot_pages(pages).groupBy("hour_start", "domain").agg(F.count(F.lit(1)).alias("n"))
    rows = per_hour.join(windows, "hour_start").groupBy("run_order", "time_start", "time_end", "domain").agg(
        F.sum("n").alias("count_bots")).withColumn("is_marker", F.lit(False))
    markers = windows.select("run_order", "time_start", "time_end").distinct().select(
        "time_start", "time_end", F.lit(None).cast("string").alias("domain"),
        F.lit(None).cast("bigint").alias("count_bots"), F.lit(True).alias("is_marker"), "run_order")
    _store_windows(rows.unionByName(markers), store, "bot_domain_stats", next_run(spark, store))
    return read_bot_domain_stats(spark, store)


def top_users_backfill(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None, k: int = 20,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Replay every report run into the top-user table; the top k per distinct window.

    Users are ranked per run on counts alone (a top-k per run partition, which
    Spark limits before the shuffle); titles are then gathered only for the
    winners, whose (hour, user) pairs number at most k per run-window hour.
    """
    store = store_dir or session.new_run_dir(spark, "top_users_backfill")
    windows, pages = replay_inputs(spark, tables_dir, snapshot_dir)
    per_hour = pages.groupBy("hour_start", "user_id", "user_name").agg(F.count(F.lit(1)).alias("n"))
    per_run = per_hour.join(windows, "hour_start").groupBy("run_order", "time_start", "time_end", "user_id", "user_name").agg(
        F.sum("n").alias("page_count"))
    rank = F.row_number().over(Window.partitionBy("run_order").orderBy(*reports.rank_order()))
    winners = per_run.withColumn("rank", rank).where(F.col("rank") <= k).drop("rank")
    winner_hours = winners.join(windows.select("run_order", "hour_start"), "run_order")
    picks = winner_hours.select(
        F.col("hour_start").alias("w_hour"), F.col("user_id").alias("w_id"),
        F.col("user_name").alias("w_name"), "run_order")
    chosen = pages.join(
        picks,
        (F.col("hour_start") == F.col("w_hour")) & F.col("user_id").eqNullSafe(F.col("w_id"))
        & F.col("user_name").eqNullSafe(F.col("w_name")),
    ).select("run_order", "user_id", "user_name", "created_at", "page_id", "page_title")
    titles = chosen.groupBy("run_order", "user_id", "user_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("created_at", "page_id", "page_title"))),
                    lambda e: e["page_title"]).alias("page_titles"))
    rows = winners.join(titles, ["run_order", "user_id", "user_name"]).select(
        "time_start", "time_end", "user_id", "user_name", "page_titles", "page_count",
        F.lit(False).alias("is_marker"), "run_order")
    markers = windows.select("run_order", "time_start", "time_end").distinct().select(
        "time_start", "time_end", F.lit(None).cast("string").alias("user_id"),
        F.lit(None).cast("string").alias("user_name"), F.lit(None).cast("array<string>").alias("page_titles"),
        F.lit(None).cast("bigint").alias("page_count"), F.lit(True).alias("is_marker"), "run_order")
    _store_windows(rows.unionByName(markers), store, "top_users_stats", next_run(spark, store))
    return read_top_users_stats(spark, store)

