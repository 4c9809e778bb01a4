"""Jobs on stored tables against their reference SQL, on the small and the odd tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pagetide.functions.times import format_bound, report_window
from pagetide.operators.compare import copies_in_each, matched_by_key
from pagetide.plans import page_store_jobs, report_jobs, report_sql, store_queries, store_sql, topic_sql
from tests.compare import assert_same
from tests.conftest import duck

USER, DOMAIN, LOW, HIGH = "7300001", "en.wikiverse.example", "2026-03-10-05", "2026-03-10-10"
MERGED = "2026-03-23 19:34:56"
START, END = (format_bound(b) for b in report_window(MERGED))


def fresh(spark) -> str:
    os.makedirs(spark.conf.get("spark.checkpoint.dir"), exist_ok=True)
    return tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))


JOBS = {
    "snapshot, middle": (lambda s, d, r: page_store_jobs.tables_after_snapshot(s, d, "2026-03-16 00:00:00", r), topic_sql.STORE_PROCESSED_RECORDS_SQL),
    "snapshot, all before": (lambda s, d, r: page_store_jobs.tables_after_snapshot(s, d, "2020-01-01 00:00:00", r), topic_sql.STORE_PROCESSED_RECORDS_SQL),
    "snapshot, none before": (lambda s, d, r: page_store_jobs.tables_after_snapshot(s, d, "2030-01-01 00:00:00", r), topic_sql.STORE_PROCESSED_RECORDS_SQL),
    "erasure": (lambda s, d, r: page_store_jobs.tables_without_user(s, d, USER, r), store_sql.TABLES_WITHOUT_USER_SQL),
    "requests": (lambda s, d, r: page_store_jobs.writer_table_requests(s, d, USER, DOMAIN, LOW, HIGH, r), topic_sql.WRITER_TABLE_REQUESTS_SQL),
    "documents": (lambda s, d, r: report_jobs.replayed_documents(s, d, r), report_sql.REPLAYED_DOCUMENTS_SQL),
    "corrections": (lambda s, d, r: report_jobs.late_page_corrections(s, d, r), report_sql.LATE_PAGE_CORRECTIONS_SQL),
    "reports around a merge": (lambda s, d, r: report_jobs.reports_around_merge(s, d, MERGED, r), report_sql.REPORTS_AROUND_MERGE_SQL),
    "retention": (lambda s, d, r: store_queries.creator_retention(s, d), store_sql.CREATOR_RETENTION_SQL),
}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job", JOBS)
def test_job_matches_its_sql(spark, request, folder, job):
    tables_dir = request.getfixturevalue(folder)
    run, sql = JOBS[job]
    want = sql.format(start=START, end=END, erased_user=USER, asked_user=USER, domain=DOMAIN, low=LOW, high=HIGH)
    assert_same(run(spark, tables_dir, fresh(spark)), duck(tables_dir), want)


def test_documents_of_an_asked_window(spark, sf_dir):
    run = fresh(spark)
    latest = report_jobs.replayed_documents(spark, sf_dir, run).where("report = 'bots'").first().time_start
    windows = {r.time_start for r in report_jobs.read_bot_domain_stats(spark, run).collect()}
    asked = max(windows - {latest})
    found = report_jobs.stored_documents(spark, run, asked).where("report != 'domains_by_hour'").collect()
    assert {(r.report, r.time_start) for r in found} == {("bots", asked), ("top_users", asked)}
    assert report_jobs.stored_documents(spark, fresh(spark)).collect() == []


def test_comparisons_take_nulls_as_equal(spark):
    one = spark.createDataFrame([(1, None), (1, None), (2, "a"), (4, "x")], "k int, v string")
    other = spark.createDataFrame([(1, None), (2, "b"), (3, "c"), (4, "x")], "k int, v string")
    copies = {(r.k, r.v): (r.a, r.b) for r in copies_in_each(one, other, ("a", "b")).collect()}
    assert copies == {(1, None): (2, 1), (2, "a"): (1, 0), (2, "b"): (0, 1), (3, "c"): (0, 1), (4, "x"): (1, 1)}
    same = matched_by_key(one.distinct(), other, ["k"], "same").select("k", "v", F.col("same")).collect()
    assert sorted(map(tuple, same)) == [(1, None, True), (2, "a", False), (3, None, False), (4, "x", True)]
