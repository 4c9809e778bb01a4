"""Feed-frame jobs against their reference SQL, on two data folders."""

from __future__ import annotations

import pytest

from pagetide.functions.times import format_bound, report_window
from pagetide.plans import ingest_jobs as q
from pagetide.plans import ingest_sql as sql
from pagetide.session import new_run_dir
from tests.compare import assert_same
from tests.conftest import duck

AS_OF = "2026-03-17 12:34:56"
START, END = (format_bound(b) for b in report_window(AS_OF))

CASES = [
    ("feed_frame_scan", lambda s, d: q.feed_frame_scan(s, d), sql.FEED_FRAME_SCAN_SQL),
    ("message_frames", lambda s, d: q.message_frames(s, d), sql.MESSAGE_FRAMES_SQL),
    ("admit_events", lambda s, d: q.admit_events(s, d), sql.ADMIT_EVENTS_SQL),
    ("routing_keys", lambda s, d: q.routing_keys(s, d), sql.ROUTING_KEYS_SQL),
    ("rejected_records", lambda s, d: q.rejected_records(s, d), sql.REJECTED_RECORDS_SQL),
    ("ingest_stage_counts", lambda s, d: q.ingest_stage_counts(s, d), sql.INGEST_STAGE_COUNTS_SQL),
    ("frames_to_domain_hour_counts", lambda s, d: q.frames_to_domain_hour_counts(s, d, AS_OF),
     sql.FRAMES_TO_DOMAIN_HOUR_COUNTS_SQL),
    ("frames_to_page_tables", lambda s, d: q.frames_to_page_tables(s, d), sql.FRAMES_TO_PAGE_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, query):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), query.format(start=START, end=END))


def test_a_retry_returns_each_rejected_frame_once(spark, sf_dir):
    folder = new_run_dir(spark, "quarantine-test")
    first = q.rejected_records(spark, sf_dir, folder).count()
    assert first and q.rejected_records(spark, sf_dir, folder).count() == first
