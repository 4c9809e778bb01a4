"""Physical-plan checks: pushed filters, pruned folders, one parse per row, no Python UDFs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pagetide.operators import audits
from pagetide.plans import ingest_jobs, inputs, page_store_jobs, report_jobs, store_queries, topic_jobs
from pagetide.sources import page_tables

AS_OF = "2026-03-17 12:34:56"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, sf_dir):
    plan = plan_text(store_queries.domain_hour_counts(spark, sf_dir, AS_OF))
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


def test_replays_skip_pages_outside_their_runs(spark, sf_dir):
    _, pages = report_jobs.replay_inputs(spark, sf_dir)
    plan = plan_text(pages)
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan


def test_page_id_collisions_scan_the_store_once(spark, sf_dir):
    assert plan_text(page_store_jobs.page_id_collisions(spark, sf_dir)).count("FileScan") == 1


@pytest.mark.parametrize("job,column", [
    (lambda s, d: store_queries.page_by_id(s, d, "40000624"), "page_id"),
    (lambda s, d: store_queries.pages_by_user(s, d, "7300002"), "user_id"),
    (lambda s, d: store_queries.pages_in_hour(s, d, "2026-03-10-14"), "date_hour"),
    (lambda s, d: store_queries.domain_page_count(s, d, "en.wikiverse.example"), "domain"),
])
def test_lookup_filters_reach_the_scan(spark, sf_dir, job, column):
    assert f"EqualTo({column}," in plan_text(job(spark, sf_dir))


def test_clean_records_are_searched_for_their_fields_once(spark, sf_dir):
    plan = plan_text(topic_jobs.decode_clean_records(spark, sf_dir))
    assert "$.page_title" not in plan and "$.user_name" not in plan


def test_key_resolution_limits_before_the_shuffle(spark, sf_dir):
    plan = plan_text(store_queries.page_store_scan(spark, sf_dir))
    assert "WindowGroupLimit" in plan


def test_stored_table_lookup_prunes_to_one_folder(spark, sf_dir):
    store = tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
    rows = page_store_jobs.record_rows(page_store_jobs.accepted_records(inputs.topic(spark, sf_dir, "processed")))
    page_tables.write_page_tables(rows, store, bucket_rows=200)
    for table, value in [("pages_by_id", "40000624"), ("pages_by_user", "7300002"), ("pages_by_time", "2026-03-10-14")]:
        df = page_tables.read_page_table(spark, store, table, lookup=value)
        df.collect()
        text = plan_text(df)
        folder = "day" if table == "pages_by_time" else "bucket"
        assert f"PartitionFilters: [isnotnull({folder}" in text
    folders = [f for f in os.listdir(f"{store}/pages_by_id/commit=1") if f.startswith("bucket=")]
    assert len(folders) > 1


@pytest.mark.parametrize("job", [
    lambda s, d: ingest_jobs.frames_to_domain_hour_counts(s, d, AS_OF),
    lambda s, d: ingest_jobs.routing_keys(s, d),
    lambda s, d: topic_jobs.drop_incomplete_records(s, d),
    lambda s, d: topic_jobs.parse_created_at(s, d),
    lambda s, d: audits.rejected_frames(audits.frame_checks(inputs.feed_frames(s, d))),
])
def test_each_payload_is_parsed_once(spark, sf_dir, job):
    plan = plan_text(job(spark, sf_dir))
    assert plan.count("parseJson") == 1
    assert plan.count("gettimestamp") <= 1


@pytest.mark.parametrize("job", [
    lambda s, d: store_queries.top_users(s, d, AS_OF),
    lambda s, d: ingest_jobs.ingest_stage_counts(s, d),
    lambda s, d: topic_jobs.late_records_by_hour(s, d),
    lambda s, d: topic_jobs.encode_clean_records(s, d),
])
def test_no_python_udfs(spark, sf_dir, job):
    plan = plan_text(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_top_users_broadcasts_only_the_winners(spark, sf_dir):
    plan = plan_text(store_queries.top_users(spark, sf_dir, AS_OF))
    assert "TakeOrderedAndProject" in plan and "LeftSemi" in plan


def test_parse_and_checks_run_in_generated_code(spark, sf_dir):
    df = ingest_jobs.frames_to_domain_hour_counts(spark, sf_dir, AS_OF)
    df.collect()
    plan = plan_text(df)
    # one generator parses, one takes the value out of its frame
    assert plan.count(") Generate") == 4
    assert "BatchEvalPython" not in plan


def test_snapshot_is_read_without_a_shuffle(spark, sf_dir):
    out = tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
    page_store_jobs.page_store_compaction(spark, sf_dir, out).count()
    df = inputs.stored(spark, sf_dir, snapshot_dir=out)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("\n   Union")[0]
    assert final.count("Exchange") == 1


def test_page_tables_open_the_snapshot_and_newer_commits_only(spark, sf_dir):
    store = tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
    records = inputs.topic(spark, sf_dir, "processed")
    for part in range(3):
        page_store_jobs.store_records(records.where(f"topic_partition % 3 = {part}"), store, part)
    snapshot = page_tables.compact_page_tables(spark, store)
    newer = page_store_jobs.merge_records(records.where("topic_partition = 0"), store)
    for table in page_tables.ALL_TABLES:
        files = page_tables.read_page_table(spark, store, table).inputFiles()
        assert {f.split("commit=")[1].split("/")[0] for f in files} == {str(snapshot), str(newer)}


def test_documents_are_served_without_reading_pages(spark, sf_dir):
    run = tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
    files = report_jobs.replayed_documents(spark, sf_dir, run).inputFiles()
    assert files and all(f"{run}/" in f and "_stats/" in f for f in files)
