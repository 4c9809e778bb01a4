"""Snapshots of the page tables lose no row, and the last executed report run wins."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagetide import session
from pagetide.functions.json_fields import parse_once
from pagetide.plans import inputs, report_jobs
from pagetide.schemas import PAGE_TABLE_KEYS
from pagetide.sources import page_tables


def page(spark, page_id: str, seq: int):
    row = spark.createDataFrame(
        [(page_id, "7", "u", "d.example", "t", "2026-03-17-10", False)],
        "page_id string, user_id string, user_name string, domain string, page_title string, date_hour string, is_bot boolean",
    )
    return row.withColumn("created_at", F.lit("2026-03-17 10:05:00").cast("timestamp")).withColumn(
        "arrival", page_tables.arrival(1, seq=F.lit(seq)))


def stored_ids(spark, store: str) -> list[set]:
    return [{r.page_id for r in page_tables.read_page_table(spark, store, t).collect()} for t in PAGE_TABLE_KEYS]


def test_snapshots_lose_no_write(spark):
    session.configure(spark)
    store = session.new_run_dir(spark, "test")
    page_tables.write_page_tables(page(spark, "1", 1), store)
    seen = []

    def meanwhile(table: str) -> None:  # a snapshot is taken while a write is under way
        if table == "pages_by_user":
            seen.append(page_tables.compact_page_tables(spark, store))
            seen.append(stored_ids(spark, store))

    page_tables.write_page_tables(page(spark, "2", 2), store, after_table=meanwhile)
    assert seen[1] == [{"1"}] * 4
    assert stored_ids(spark, store) == [{"1", "2"}] * 4
    second = page_tables.compact_page_tables(spark, store)
    assert second > seen[0] and page_tables.compact_page_tables(spark, store) == second  # nothing finished since
    assert stored_ids(spark, store) == [{"1", "2"}] * 4
    page_tables.write_page_tables(page(spark, "3", 3), store)
    assert stored_ids(spark, store) == [{"1", "2", "3"}] * 4


def test_a_later_run_wins_whatever_its_clock_says(spark, monkeypatch):
    session.configure(spark)
    reports = session.new_run_dir(spark, "test")
    one = page(spark, "1", 1)
    report_jobs.store_report_run(spark, one, "2026-03-17 12:20:00", reports)
    monkeypatch.setattr("time.time_ns", lambda: 1)  # a machine whose clock is far behind
    report_jobs.store_report_run(spark, one.union(page(spark, "2", 2)), "2026-03-17 12:20:00", reports)
    assert {r["count"] for r in report_jobs.all_report_rows(spark, reports).collect()} == {2}


def test_erased_users_leave_nothing_behind(spark):
    session.configure(spark)
    store, target = session.new_run_dir(spark, "test"), session.new_run_dir(spark, "test")

    def by(user: str, page_id: str, seq: int):
        return page(spark, page_id, seq).withColumn("user_id", F.lit(user))

    page_tables.write_page_tables(by("7", "1", 1).union(by("8", "1", 2)).union(by("8", "2", 3)).union(by("7", "2", 4)), store)
    page_tables.write_page_tables(by("7", "3", 5), store, count_hours=True)
    page_tables.erase_user(spark, store, "8", target)
    assert stored_ids(spark, target) == [{"2", "3"}, {"1", "2", "3"}, {"2", "3"}, {"1", "2", "3"}]
    for table in PAGE_TABLE_KEYS:
        assert spark.read.parquet(f"{target}/{table}").where("user_id = '8'").count() == 0
    again = session.new_run_dir(spark, "test")
    page_tables.erase_user(spark, target, "8", again)
    page_tables.erase_user(spark, target, "unknown", f"{again}/other")
    assert stored_ids(spark, again) == stored_ids(spark, f"{again}/other") == stored_ids(spark, target)


def test_second_correction_finds_nothing(spark, sf_dir):
    reports = session.new_run_dir(spark, "test")
    assert report_jobs.late_page_corrections(spark, sf_dir, reports).count() > 0
    history = report_jobs.page_history(inputs.topic(spark, sf_dir, "processed"))
    current = history.where("replaced_at IS NULL").groupBy("date_hour", "domain").agg(F.count("*").alias("count_pages"))
    assert report_jobs.stale_hours(spark, reports, current).count() == 0


def test_rerun_of_an_older_window_replaces_its_hours(spark):
    session.configure(spark)
    reports = session.new_run_dir(spark, "test")
    one = page(spark, "1", 1)
    report_jobs.store_report_run(spark, one, "2026-03-17 12:20:00", reports)
    report_jobs.store_report_run(spark, one.union(page(spark, "2", 2)), "2026-03-17 11:20:00", reports)
    hours = report_jobs.read_domain_hour_stats(spark, reports).where("date_hour = '2026-03-17-10'").collect()
    assert [r.count_pages for r in hours] == [2]


def test_text_after_a_json_value_is_rejected(spark):
    good, bad = ['{"a": 1}', ' {"a": 1} ', "[1]", "null"], ['{"a":1} xyz', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}}', '{"a":1}] x', '{"a":1},"end"] xyz', "", "{"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "text string")
    found = parse_once(rows, F.col("text")).select("text", F.col("doc").isNotNull().alias("ok")).collect()
    assert {r.text for r in found if r.ok} == set(good)
