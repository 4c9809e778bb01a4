"""Repaired frames against a plain reading of the rules; sessions and growing tables against reference SQL."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pagetide.operators import audits, recovery
from pagetide.plans import ingest_jobs, page_store_jobs, topic_sql
from pagetide.sources import logtables
from pagetide.streaming.sessions import creation_sessions
from tests.compare import assert_same, spark_rows
from tests.conftest import duck

# Made-up frames: what each changes in a good event, and the fields that should then be repaired (None: stays rejected).
URI = "https://en.site.example/w/Big_%C3%89t%C3%A9"
BROKEN = [
    ({}, None),  # accepted as it is, so nothing to recover
    ({"page_id": "0012"}, {"page_id": 12}),
    ({"page_id": "9223372036854775808"}, None),
    ({"page_id": "12\n"}, None),
    ({"page_id": "\u0661\u0662"}, None),
    ({"page_id": 1.5}, None),
    ({"user_id": "7", "domain": None}, {"user_id": 7, "domain": "en.site.example"}),
    ({"domain": 5, "page_title": None}, {"domain": "en.site.example", "page_title": "Big_\u00c9t\u00e9"}),
    ({"page_title": None, "uri": "https://h/w/a+b%2Fc/d"}, {"page_title": "a+b/c/d"}),
    ({"page_title": None, "uri": "https://h/w/50%"}, None),
    ({"page_title": None, "uri": "https://h/w/%C3%28"}, None),
    ({"page_title": None, "uri": "https://h/w/%EF%BF%BD"}, {"page_title": "\ufffd"}),
    ({"page_title": None, "uri": "https://h/w/"}, None),
    ({"page_title": None, "uri": "https://h/x/w/T"}, None),
    ({"page_title": None, "uri": "https://h/x://g/w/T"}, None),
    ({"domain": None, "uri": "https:///w/T"}, None),
    ({"domain": None, "uri": "https://host"}, None),
    ({"page_id": "12", "dt": "never"}, None),
]


def frame(changes: dict) -> str:
    event = {"page_id": 1, "user_id": 2, "page_title": "T", "domain": "d", "uri": URI, "dt": "2024-12-01T10:00:00Z"} | changes
    meta = {k: event[k] for k in ("domain", "uri", "dt") if event[k] is not None}
    rest = {k: event[k] for k in ("page_id", "page_title") if event[k] is not None}
    return json.dumps(rest | {"meta": meta, "performer": {"user_text": "u", "user_id": event["user_id"]}})


def test_repairs_follow_the_rules(spark):
    rows = [(i, "message", frame(changes)) for i, (changes, _) in enumerate(BROKEN)]
    rows += [(100, "message", "[1]"), (101, "message", None), (102, "ping", frame({"page_id": "5"})), (103, "message", '{"meta": 1}')]
    checks = audits.frame_checks(spark.createDataFrame(rows, "seq BIGINT, event STRING, data STRING"))
    found = {r.seq: r for r in recovery.recovered_records(recovery.repaired_frames(checks)).collect()}
    assert sorted(found) == [i for i, (_, repaired) in enumerate(BROKEN) if repaired]
    for seq, row in found.items():
        repaired = BROKEN[seq][1]
        assert row.repairs == sorted(repaired)
        assert {name: row[name] for name in repaired} == repaired
        assert row.date_hour == "2024-12-01-10"


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_every_frame_is_accepted_recovered_or_quarantined(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    run = tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
    recovered = ingest_jobs.recover_rejected_frames(spark, tables_dir, run)
    kept = logtables.read_log(spark, f"{run}/quarantine", "seq BIGINT, reason STRING").select("seq", "reason")
    rejected = ingest_jobs.rejected_records(spark, tables_dir)
    assert recovered.count() > 0
    assert recovered.select("seq").union(kept.select("seq")).exceptAll(rejected.select("seq")).count() == 0
    assert recovered.count() + kept.count() == rejected.count()
    assert spark.read.parquet(f"{run}/clean_topic").count() == recovered.count()


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_sessions_match_reference_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same(creation_sessions(spark, tables_dir, 1800), duck(tables_dir), topic_sql.CREATION_SESSIONS_SQL.format())


def test_sessions_are_the_same_for_split_and_late_records(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
    records = spark.read.parquet(f"{small_dir}/processed_topic.parquet")
    part = F.pmod(F.xxhash64("value"), F.lit(3))
    for i in (2, 0):
        records.where(part == i).coalesce(1).write.mode("append").parquet(f"{root}/processed_topic.parquet")
    creation_sessions(spark, root, 1800, f"{root}/run", max_files_per_trigger=1)
    records.where(part == 1).coalesce(1).write.mode("append").parquet(f"{root}/processed_topic.parquet")
    restarted = creation_sessions(spark, root, 1800, f"{root}/run", max_files_per_trigger=1)
    assert sorted(spark_rows(restarted)) == sorted(spark_rows(creation_sessions(spark, small_dir, 1800)))


@pytest.mark.parametrize("batches,bucket_rows", [(3, 50), (1, 10_000)])
def test_growing_tables_keep_their_rows(spark, small_dir, batches, bucket_rows):
    root = tempfile.mkdtemp(prefix="run-", dir=spark.conf.get("spark.checkpoint.dir"))
    places = page_store_jobs.tables_after_growth(spark, small_dir, batches, bucket_rows, os.path.join(root, "store"))
    assert_same(places.drop("bucket"), duck(small_dir), topic_sql.KEY_SIZES_SQL.format())
    assert places.count() == places.select("table_name", "partition_key").distinct().count()
    for table in places.groupBy("table_name").agg(F.sum("rows").alias("rows"), F.count_distinct("bucket").alias("buckets")).collect():
        assert (table.buckets > 1) == (table.rows > bucket_rows)
