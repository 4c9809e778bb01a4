"""Session settings the jobs rely on, applied whatever the caller's session says."""

from __future__ import annotations

from pyspark.sql import functions as F

from pagetide import session
from pagetide.operators import clean
from pagetide.plans import topic_jobs


def test_jobs_pin_utc_whatever_the_session_zone(spark, sf_dir):
    want = sorted(tuple(r) for r in topic_jobs.hour_buckets(spark, sf_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    got = sorted(tuple(r) for r in topic_jobs.hour_buckets(spark, sf_dir).collect())
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert got == want


def test_duplicate_json_keys_keep_the_last_value(spark):
    session.configure(spark)
    # Made-up record whose payload repeats a key.
    records = spark.createDataFrame(
        [(0, 0, bytearray(b'{"page_id": 1, "page_id": 2, "page_title": "t"}'))],
        "topic_partition INT, topic_offset BIGINT, value BINARY",
    )
    row = clean.parse_page_events(records).collect()[0]
    assert (row.page_id, row.page_title) == (2, "t")


def test_run_folders_live_under_the_shared_checkpoint_folder(spark):
    shared = session.shared_dir(spark)
    run = session.new_run_dir(spark, "example")
    assert run.startswith(f"{shared}/pagetide/example/")
    assert session.new_run_dir(spark, "example") != run


def test_checkpointed_frames_cut_lineage(spark):
    df = session.checkpointed(spark.range(10).withColumn("x", F.col("id") * 2))
    assert df.agg(F.sum("x")).first()[0] == 90
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan and "LogicalRDD" in plan
