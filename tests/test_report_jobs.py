"""Report job, its chained form and the replays, against their reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest

from pagetide.functions.times import format_bound, report_window
from pagetide.plans import report_jobs as r
from pagetide.plans import report_sql as sql
from tests.compare import assert_same, spark_rows, sort_key
from tests.conftest import duck

AS_OF = "2026-03-17 12:34:56"
START, END = (format_bound(b) for b in report_window(AS_OF))


def fresh(spark) -> str:
    root = spark.conf.get("spark.checkpoint.dir")
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="run-", dir=root)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_page_reports(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    store = fresh(spark)
    got = r.page_reports(spark, tables_dir, AS_OF, store)
    assert_same(got, duck(tables_dir), sql.PAGE_REPORTS_SQL.format(start=START, end=END))
    first = sorted(spark_rows(got), key=sort_key)
    again = r.page_reports(spark, tables_dir, AS_OF, store)
    assert sorted(spark_rows(again), key=sort_key) == first


def test_later_run_replaces_overlapping_hours(spark, sf_dir):
    store = fresh(spark)
    r.page_reports(spark, sf_dir, AS_OF, store)
    r.page_reports(spark, sf_dir, "2026-03-17 13:20:00", store)
    hourly = r.read_domain_hour_stats(spark, store)
    per_key = hourly.groupBy("date_hour", "domain").count().where("count > 1")
    assert per_key.count() == 0
    assert hourly.where("date_hour = '2026-03-17-11'").count() > 0
    windows = {row.time_start for row in r.read_top_users_stats(spark, store).collect()}
    assert windows <= {"2026-03-17 05:00:00", "2026-03-17 06:00:00"}


def test_clean_topic_to_reports(spark, sf_dir):
    got = r.clean_topic_to_reports(spark, sf_dir, AS_OF, fresh(spark))
    assert_same(got, duck(sf_dir), sql.CLEAN_TOPIC_TO_REPORTS_SQL.format(start=START, end=END))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,query", [
    (r.domain_hour_stats_backfill, sql.DOMAIN_HOUR_STATS_BACKFILL_SQL),
    (r.bot_stats_backfill, sql.BOT_STATS_BACKFILL_SQL),
    (r.top_users_backfill, sql.TOP_USERS_BACKFILL_SQL),
], ids=["domain_hour", "bots", "top_users"])
def test_backfills(spark, request, folder, job, query):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir, fresh(spark)), duck(tables_dir), query.format())


def test_reports_from_the_clean_topic_store_the_hour_keyed_table_only(spark, sf_dir):
    run = fresh(spark)
    r.clean_topic_to_reports(spark, sf_dir, AS_OF, run)
    assert [name for name in os.listdir(f"{run}/pages") if name.startswith("pages_by_")] == ["pages_by_time"]
