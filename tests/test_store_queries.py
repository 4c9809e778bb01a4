"""Page-store queries against their reference SQL, on two data folders."""

from __future__ import annotations

import pytest

from pagetide.functions.times import format_bound, normalize_hour, report_window
from pagetide.plans import store_queries as q
from pagetide.plans import store_sql as sql
from tests.compare import assert_same
from tests.conftest import duck

AS_OF = "2026-03-17 12:34:56"
START, END = (format_bound(b) for b in report_window(AS_OF))
PARAMS = dict(
    start=START, end=END, low="2026-03-10-05", high="2026-03-10-10",
    from_hour="2026-03-10-05", to_hour="2026-3-10-10",
    page_id="40000624", user_id="7300002", date_hour="2026-03-10-14", domain="en.wikiverse.example",
)

CASES = [
    ("page_store_scan", lambda s, d: q.page_store_scan(s, d), sql.PAGE_STORE_SCAN_SQL, False),
    ("report_window_pages", lambda s, d: q.report_window_pages(s, d, AS_OF), sql.REPORT_WINDOW_PAGES_SQL, False),
    ("bot_pages", lambda s, d: q.bot_pages(s, d, AS_OF), sql.BOT_PAGES_SQL, False),
    ("hour_range_pages", lambda s, d: q.hour_range_pages(s, d, "2026-03-10-05", "2026-3-10-10"), sql.HOUR_RANGE_PAGES_SQL, False),
    ("domain_hour_counts", lambda s, d: q.domain_hour_counts(s, d, AS_OF), sql.DOMAIN_HOUR_COUNTS_SQL, False),
    ("domain_hour_bot_counts", lambda s, d: q.domain_hour_bot_counts(s, d, AS_OF), sql.DOMAIN_HOUR_BOT_COUNTS_SQL, False),
    ("bot_domain_counts", lambda s, d: q.bot_domain_counts(s, d, AS_OF), sql.BOT_DOMAIN_COUNTS_SQL, False),
    ("user_page_titles", lambda s, d: q.user_page_titles(s, d, AS_OF), sql.USER_PAGE_TITLES_SQL, False),
    ("top_users", lambda s, d: q.top_users(s, d, AS_OF), sql.TOP_USERS_SQL, True),
    ("domains_by_hour_report", lambda s, d: q.domains_by_hour_report(s, d), sql.DOMAINS_BY_HOUR_REPORT_SQL, True),
    ("bots_report", lambda s, d: q.bots_report(s, d, AS_OF), sql.BOTS_REPORT_SQL, True),
    ("top_users_report", lambda s, d: q.top_users_report(s, d, AS_OF), sql.TOP_USERS_REPORT_SQL, True),
    ("page_by_id", lambda s, d: q.page_by_id(s, d, "40000624"), sql.PAGE_BY_ID_SQL, False),
    ("pages_by_user", lambda s, d: q.pages_by_user(s, d, "7300002"), sql.PAGES_BY_USER_SQL, True),
    ("pages_in_hour", lambda s, d: q.pages_in_hour(s, d, "2026-03-10-14"), sql.PAGES_IN_HOUR_SQL, True),
    ("domain_pages", lambda s, d: q.domain_pages(s, d, "en.wikiverse.example"), sql.DOMAIN_PAGES_SQL, True),
    ("distinct_domains", lambda s, d: q.distinct_domains(s, d), sql.DISTINCT_DOMAINS_SQL, False),
    ("domain_page_count", lambda s, d: q.domain_page_count(s, d, "en.wikiverse.example"), sql.DOMAIN_PAGE_COUNT_SQL, False),
    ("user_activity", lambda s, d: q.user_activity(s, d, "2026-03-10-05", "2026-3-10-10"), sql.USER_ACTIVITY_SQL, False),
    ("table_preview", lambda s, d: q.table_preview(s, d, "pages_by_time"), sql.TABLE_PREVIEW_TIME_SQL, True),
    ("page_versions", q.page_versions, sql.PAGE_VERSIONS_SQL, False),
    ("user_identities", q.user_identities, sql.USER_IDENTITIES_SQL, False),
    ("domain_hour_baseline", q.domain_hour_baseline, sql.DOMAIN_HOUR_BASELINE_SQL, False),
    ("title_spread", q.title_spread, sql.TITLE_SPREAD_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,query,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, query, ordered):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), query.format(**PARAMS), ordered)


def test_unknown_lookups_are_empty_with_schema(spark, sf_dir):
    missing = q.page_by_id(spark, sf_dir, "0")
    assert missing.count() == 0
    assert missing.columns == ["page_id", "user_id", "user_name", "domain", "page_title", "created_at"]
    assert q.domain_page_count(spark, sf_dir, "none.example").collect()[0]["count"] == 0
    assert q.page_by_id(spark, sf_dir, " 40000624").count() == 0
    assert q.page_by_id(spark, sf_dir, "40000624").count() == 1


def test_inverted_range_is_empty_and_bad_bound_raises(spark, sf_dir):
    assert q.hour_range_pages(spark, sf_dir, "2026-03-10-10", "2026-03-10-05").count() == 0
    with pytest.raises(ValueError):
        q.user_activity(spark, sf_dir, "2026-03-xx", "2026-03-10-05")
    assert normalize_hour("2026-3-1-5") == "2026-03-01-05"


def test_queries_over_a_compacted_store_match(spark, sf_dir):
    import os
    import tempfile

    from pagetide.plans import page_store_jobs
    from tests.compare import spark_rows, sort_key

    out = tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
    page_store_jobs.page_store_compaction(spark, sf_dir, out).count()
    assert os.path.isdir(os.path.join(out, "page_store.parquet"))
    for job in [lambda d: q.page_store_scan(spark, d), lambda d: q.top_users(spark, d, AS_OF),
                lambda d: q.pages_in_hour(spark, d, "2026-03-10-14"), lambda d: q.page_by_id(spark, d, "40000624")]:
        assert sorted(spark_rows(job(out)), key=sort_key) == sorted(spark_rows(job(sf_dir)), key=sort_key)


def test_snapshot_plus_newer_writes_equals_full_resolution(spark, sf_dir, odd_dir):
    import tempfile

    from pagetide.plans import inputs
    from pagetide.sources.store import resolve_store, stored_pages, stored_pages_since
    from tests.compare import spark_rows, sort_key

    for folder in (sf_dir, odd_dir):
        writes = inputs.store_writes(spark, folder)
        middle = writes.approxQuantile("write_seq", [0.5], 0.0)[0]
        out = tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
        resolve_store(writes.where(f"write_seq <= {middle}")).write.parquet(f"{out}/page_store.parquet")
        snapshot = spark.read.parquet(f"{out}/page_store.parquet")
        got = sorted(spark_rows(stored_pages_since(snapshot, writes)), key=sort_key)
        assert got == sorted(spark_rows(stored_pages(writes)), key=sort_key)
        assert sorted(spark_rows(inputs.stored(spark, folder, snapshot_dir=out)), key=sort_key) == got
        with_snapshot = q.domains_by_hour_report(spark, folder, snapshot_dir=out)
        assert spark_rows(with_snapshot) == spark_rows(q.domains_by_hour_report(spark, folder))
