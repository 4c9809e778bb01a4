"""Hand-sized golden cases: window edges, renames, redelivery, id reuse, ties, splits."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pagetide.functions.keys import user_hash
from pagetide.operators import audits, lookups, reports, tables
from pagetide.plans import report_jobs
from pagetide.sources import page_tables

AS_OF = "2024-12-01 17:20:00"

# Twelve made-up page-creation events on 2024-12-01:
# (seq, page_id, title, user_id, name, bot, domain, time text); None means the field is absent.
EVENTS = [
    (1, 101, "Alpha", 7, "ann", False, "en", "2024-12-01T09:59:59Z"),
    (2, 102, "Beta", 7, "ann", False, "en", "2024-12-01T10:00:00Z"),
    (3, 103, "Gamma", 7, "ann2", False, "de", "2024-12-01T10:30:00Z"),
    (4, 104, "Delta", 10, "botty", True, "en", "2024-12-01T10:45:00Z"),
    (5, 104, "Delta", 10, "botty", True, "en", "2024-12-01T10:45:00Z"),
    (6, 105, "Epsilon", 10, "botty", True, "de", "2024-12-01T15:59:59Z"),
    (7, 106, "Zeta", 10, "botty", True, "de", "2024-12-01T16:00:00Z"),
    (8, 107, "Eta", 9, "cy", None, "en", "2024-12-01T13:15:00+02:00"),
    (9, 102, "Beta_v2", 9, "cy", False, "en", "2024-12-01T12:00:00Z"),
    (10, 108, "Theta", 0, "zero", False, "fr", "2024-12-01T09:00:00Z"),
    (11, 109, "Iota", None, "anon", False, "en", "2024-12-01T11:00:00Z"),
    (12, 110, "Kappa", 7, "ann", False, "en", "bad"),
]


def payload(page_id, title, user_id, name, bot, domain, dt) -> str:
    performer = {"user_text": name}
    if user_id is not None:
        performer["user_id"] = user_id
    if bot is not None:
        performer["user_is_bot"] = bot
    return json.dumps({
        "page_id": page_id, "page_title": title, "performer": performer,
        "meta": {"id": f"evt-{page_id}", "domain": domain, "dt": dt},
    })


def frames_df(spark, rows=EVENTS):
    return spark.createDataFrame(
        [(seq, "message", payload(*rest)) for seq, *rest in rows], "seq BIGINT, event STRING, data STRING"
    )


def newest_first():
    return [F.col("seq").desc()]


@pytest.fixture(scope="module")
def pages(spark):
    return audits.valid_pages(audits.frame_checks(frames_df(spark))).cache()


def table(pages, name):
    return tables.page_table(pages, name, newest_first())


def test_stage_counts(spark):
    counts = {r.stage: r.rows for r in audits.stage_counts(audits.frame_checks(frames_df(spark))).collect()}
    assert (counts["admitted"], counts["complete"], counts["valid_time"]) == (12, 11, 10)
    assert counts["pages_by_id"] == 8
    assert counts["pages_by_user"] == counts["pages_by_domain"] == counts["pages_by_time"] == 9


def test_lookups(pages):
    assert [r.page_title for r in lookups.page_by_id(table(pages, "pages_by_id"), "102").collect()] == ["Beta_v2"]
    assert lookups.page_by_id(table(pages, "pages_by_id"), " 102").count() == 0
    assert [r.page_id for r in lookups.pages_of_user(table(pages, "pages_by_user"), "7").collect()] == ["103", "102", "101"]
    hour = lookups.pages_in_hour(table(pages, "pages_by_time"), "2024-12-01-10").collect()
    assert [r.page_id for r in hour] == ["104", "103", "102"]
    by_domain = table(pages, "pages_by_domain")
    assert sorted(r.domain for r in lookups.distinct_domains(by_domain).collect()) == ["de", "en", "fr"]
    counts = {d: lookups.domain_page_count(by_domain, d).collect()[0]["count"] for d in ["de", "en", "fr", "xx"]}
    assert counts == {"de": 3, "en": 5, "fr": 1, "xx": 0}


def test_user_activity(pages):
    rows = lookups.user_activity(table(pages, "pages_by_time"), "2024-12-1-10", "2024-12-01-16").collect()
    assert sorted((r.user_id, r.user_name, r["count"]) for r in rows) == [("10", "botty", 3), ("7", "ann2", 2), ("9", "cy", 2)]
    assert {(r.from_, r.to) for r in rows} == {("2024-12-1-10", "2024-12-01-16")}


def test_window_reports(pages):
    window = reports.window_filter(table(pages, "pages_by_time"), AS_OF)
    hourly = {(r.date_hour[-2:], r.domain): r.count_pages for r in reports.domain_hour_counts(window).collect()}
    assert hourly == {("10", "de"): 1, ("10", "en"): 2, ("11", "en"): 1, ("12", "en"): 1, ("15", "de"): 1}
    bots = {r.domain: r.count_bots for r in reports.bot_domain_counts(window, AS_OF).collect()}
    assert bots == {"de": 1, "en": 1}
    top = [(r.user_id, r.user_name, r.page_titles) for r in reports.top_users(window, AS_OF).collect()]
    assert top == [("10", "botty", ["Delta", "Epsilon"]), ("9", "cy", ["Eta", "Beta_v2"]),
                   ("7", "ann", ["Beta"]), ("7", "ann2", ["Gamma"])]


def test_user_hash(spark):
    key = spark.range(1).select(user_hash(F.lit(7)).alias("k")).collect()[0].k
    assert key == "7902699be42c8a8e46fbbb4501726517e86b22c56a189f7625a6da49081b2451"


def stored(spark, batches):
    store = tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
    for rows in batches:
        pages = audits.valid_pages(audits.frame_checks(frames_df(spark, rows)))
        page_tables.write_page_tables(pages.withColumn("arrival", page_tables.arrival(1, seq=F.col("seq"))), store)
    result = page_tables.read_page_tables_long(spark, store).collect()
    return sorted(tuple(r) for r in result), store


def test_split_and_reordered_delivery_give_the_same_tables(spark):
    whole, _ = stored(spark, [EVENTS])
    split, _ = stored(spark, [EVENTS[0:4], EVENTS[4:8], EVENTS[8:12]])
    late_first, store = stored(spark, [[EVENTS[8]], EVENTS[:8] + EVENTS[9:]])
    assert whole == split == late_first
    kept = page_tables.read_page_table(spark, store, "pages_by_id", lookup="102").collect()
    assert [r.page_title for r in kept] == ["Beta_v2"]


def test_consecutive_report_runs(spark):
    _, store = stored(spark, [EVENTS])
    pages = page_tables.current_rows(spark, store, "pages_by_time")
    reports_dir = os.path.join(store, "reports")
    for as_of in [AS_OF, "2024-12-01 18:20:00", "2024-12-01 18:20:00"]:
        report_jobs.store_report_run(spark, reports.window_filter(pages, as_of), as_of, reports_dir)
    hourly = report_jobs.read_domain_hour_stats(spark, reports_dir).collect()
    keys = [(r.date_hour, r.domain) for r in hourly]
    assert len(keys) == len(set(keys))
    assert ("2024-12-01-16", "de") in keys
    windows = {r.time_start for r in report_jobs.read_bot_domain_stats(spark, reports_dir).collect()}
    assert windows == {"2024-12-01 10:00:00", "2024-12-01 11:00:00"}
    later = report_jobs.read_top_users_stats(spark, reports_dir).where("time_start = '2024-12-01 11:00:00'")
    assert {(r.user_id, r.page_count) for r in later.collect()} == {("10", 2), ("9", 2)}


def test_late_event_replaces_its_users_top_row(spark):
    without, store = stored(spark, [[e for e in EVENTS if e[0] != 8]])
    reports_dir = os.path.join(store, "reports")
    def run():
        pages = page_tables.current_rows(spark, store, "pages_by_time")
        report_jobs.store_report_run(spark, reports.window_filter(pages, AS_OF), AS_OF, reports_dir)
        return report_jobs.read_top_users_stats(spark, reports_dir).where("user_id = '9'").collect()
    assert [r.page_count for r in run()] == [1]
    late = audits.valid_pages(audits.frame_checks(frames_df(spark, [EVENTS[7]])))
    page_tables.write_page_tables(late.withColumn("arrival", page_tables.arrival(1, seq=F.col("seq"))), store)
    assert [r.page_count for r in run()] == [2]
