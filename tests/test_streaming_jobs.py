"""Streaming jobs: results against reference SQL, restarts and micro-batch splits."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from pagetide.plans import ingest_jobs, ingest_sql, inputs, page_store_jobs, topic_sql
from pagetide.sources import page_tables
from pagetide.streaming import cleaner, producer, topic_reader, writer
from tests.compare import assert_same, norm, sort_key
from tests.conftest import duck


def fresh(spark) -> str:
    root = spark.conf.get("spark.checkpoint.dir")
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="run-", dir=root)


def test_producer_publishes_admitted_frames_once(spark, sf_dir):
    run = fresh(spark)
    got = producer.feed_to_input_topic(spark, sf_dir, run)
    assert_same(got, duck(sf_dir), ingest_sql.FEED_TO_INPUT_TOPIC_SQL.format())
    before = got.count()
    query = producer.start_producer(
        spark, os.path.join(sf_dir, "feed_frames.parquet"), f"{run}/input_topic", f"{run}/checkpoint"
    )
    query.awaitTermination()
    assert producer.published_records(spark, f"{run}/input_topic").count() == before


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_cleaner_publishes_clean_records(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = cleaner.clean_input_topic(spark, tables_dir, fresh(spark))
    assert_same(got, duck(tables_dir), topic_sql.CLEAN_INPUT_TOPIC_SQL.format())


def test_preview_prints_at_most_twenty_rows_per_batch(spark, sf_dir):
    rows = cleaner.clean_preview(spark, sf_dir, fresh(spark)).collect()
    per_batch = {}
    for row in rows:
        per_batch[row.batch_id] = per_batch.get(row.batch_id, 0) + 1
    assert rows and max(per_batch.values()) <= 20


def test_subscription_delivers_every_record(spark, sf_dir):
    raw = pq.read_table(os.path.join(sf_dir, "input_topic.parquet")).to_pylist()
    want = sorted(
        ((r["key"].decode("utf-8", "replace"), r["value"].decode("utf-8", "replace"),
          r["topic_partition"], r["topic_offset"], norm(r["log_time"])) for r in raw),
        key=sort_key,
    )
    got = topic_reader.input_topic_stream_read(spark, sf_dir, fresh(spark))
    assert sorted((tuple(norm(v) for v in row) for row in got.collect()), key=sort_key) == want


def test_latest_subscription_delivers_what_is_appended_while_it_is_down(spark, sf_dir):
    topic = split_topic(spark, sf_dir, 1, "input_topic")
    run = fresh(spark)

    def delivered() -> int:
        topic_reader.start_subscription(
            spark, topic, f"{run}/records", f"{run}/checkpoint", starting="latest"
        ).awaitTermination()
        return spark.read.schema(topic_reader.TEXT_TOPIC_SCHEMA).parquet(f"{run}/records").count()

    assert delivered() == 0
    time.sleep(0.05)
    pq.write_table(pq.read_table(topic).slice(0, 3), f"{topic}/part-later.parquet")
    assert delivered() == 3
    assert delivered() == 3


def test_latest_cleaner_leaves_out_existing_records(spark, sf_dir):
    topic = split_topic(spark, sf_dir, 1, "input_topic")
    run = fresh(spark)

    def published() -> int:
        cleaner.start_cleaner(spark, topic, f"{run}/out", f"{run}/checkpoint", starting="latest").awaitTermination()
        return cleaner.clean_topic_records(spark, f"{run}/out").count()

    assert published() == 0
    time.sleep(0.05)
    pq.write_table(pq.read_table(topic), f"{topic}/part-later.parquet")
    everything = published()
    assert everything > 0
    assert published() == everything


def test_cleaner_job_prints_up_to_twenty_rows_it_keeps(spark, sf_dir, capsys):
    run = fresh(spark)
    cleaner.clean_input_topic(spark, sf_dir, run)
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|")][1:]
    kept = spark.read.parquet(f"{run}/preview").collect()
    assert 0 < len(kept) <= 20 and len(printed) == len(kept)
    assert {row.key for row in kept} == {line.rstrip("|").rsplit("|", 1)[1].strip() for line in printed}


def test_producer_cleaner_and_writer_store_what_the_direct_job_stores(spark, sf_dir):
    run = fresh(spark)
    producer.feed_to_input_topic(spark, sf_dir, run)
    cleaner.start_cleaner(spark, f"{run}/input_topic", f"{run}/clean", f"{run}/cleaner").awaitTermination()
    writer.start_writer(spark, f"{run}/clean", f"{run}/store", f"{run}/writer").awaitTermination()
    assert_same(page_tables.read_page_tables_long(spark, f"{run}/store"), duck(sf_dir),
                ingest_sql.FRAMES_TO_PAGE_TABLES_SQL.format())


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_writer_stores_four_tables(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = writer.store_processed_records(spark, tables_dir, fresh(spark))
    assert_same(got, duck(tables_dir), topic_sql.STORE_PROCESSED_RECORDS_SQL.format())


def split_topic(spark, tables_dir: str, parts: int, name: str = "processed_topic") -> str:
    """A topic's records rewritten as several files, so a stream reads them in several batches."""
    folder = fresh(spark) + "/topic"
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
    os.makedirs(folder)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    return folder


def test_running_hour_counts(spark, sf_dir):
    got = writer.stream_domain_hour_counts(spark, sf_dir, fresh(spark))
    assert_same(got, duck(sf_dir), topic_sql.STREAM_DOMAIN_HOUR_COUNTS_SQL.format())


@pytest.mark.parametrize("table,query", [
    ("pages_by_id", topic_sql.UPSERT_PAGES_BY_ID_SQL),
    ("pages_by_user", topic_sql.UPSERT_PAGES_BY_USER_SQL),
    ("pages_by_domain", topic_sql.UPSERT_PAGES_BY_DOMAIN_SQL),
    ("pages_by_time", topic_sql.UPSERT_PAGES_BY_TIME_SQL),
])
def test_upserts_match_reference_and_are_idempotent(spark, sf_dir, table, query):
    run = fresh(spark)
    got = page_store_jobs.upsert_pages(spark, sf_dir, table, run)
    con = duck(sf_dir)
    assert_same(got, con, query.format())
    batch = page_store_jobs.record_rows(
        page_store_jobs.accepted_records(inputs.topic(spark, sf_dir, "processed"))
    )
    page_tables.write_page_tables(batch, run, (table,))
    assert_same(page_tables.read_page_table(spark, run, table), con, query.format())


def test_frames_read_as_a_stream_equal_the_batch_read(spark, sf_dir):
    from pagetide.sources.frames import read_feed_frames

    path = os.path.join(sf_dir, "feed_frames.parquet")
    query = (read_feed_frames(spark, path, streaming=True).select("seq", "event", "data")
             .writeStream.format("memory").queryName("frames_stream").trigger(availableNow=True).start())
    query.awaitTermination()
    streamed = sorted(tuple(r) for r in spark.sql("SELECT * FROM frames_stream").collect())
    batch = sorted(tuple(r) for r in read_feed_frames(spark, path).select("seq", "event", "data").collect())
    assert streamed == batch


def test_cleaner_output_does_not_depend_on_batching_and_resumes(spark, sf_dir):
    topic = split_topic(spark, sf_dir, 3, "input_topic")
    run = fresh(spark)
    query = cleaner.start_cleaner(spark, topic, f"{run}/out", f"{run}/checkpoint", max_files_per_trigger=1)
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    got = cleaner.clean_topic_records(spark, f"{run}/out")
    assert_same(got, duck(sf_dir), topic_sql.CLEAN_INPUT_TOPIC_SQL.format())
    before = got.count()
    cleaner.start_cleaner(spark, topic, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    assert cleaner.clean_topic_records(spark, f"{run}/out").count() == before


def test_kafka_reader_names_the_missing_connector(spark):
    from pagetide.sources.topics import read_kafka_topic

    with pytest.raises(Exception, match="(?i)kafka"):
        read_kafka_topic(spark, "localhost:9", "input", streaming=False).schema


def test_hourly_report_over_the_writers_store(spark, sf_dir):
    from pagetide.functions.times import format_bound, report_window
    from pagetide.plans import report_jobs, report_sql

    as_of = "2026-03-17 12:34:56"
    start, end = (format_bound(b) for b in report_window(as_of))
    topic = split_topic(spark, sf_dir, 3)
    run = fresh(spark)
    writer.start_writer(spark, topic, f"{run}/store", f"{run}/checkpoint", max_files_per_trigger=1).awaitTermination()
    got = report_jobs.report_on_store(spark, f"{run}/store", as_of, f"{run}/reports")
    assert_same(got, duck(sf_dir), report_sql.CLEAN_TOPIC_TO_REPORTS_SQL.format(start=start, end=end))


def test_latest_reads_a_file_written_in_the_same_moment(spark, sf_dir):
    topic = split_topic(spark, sf_dir, 1, "input_topic")
    run = fresh(spark)
    moment = os.stat(f"{topic}/part-000.parquet")

    def delivered() -> int:
        topic_reader.start_subscription(spark, topic, f"{run}/records", f"{run}/checkpoint", starting="latest").awaitTermination()
        return spark.read.schema(topic_reader.TEXT_TOPIC_SCHEMA).parquet(f"{run}/records").count()

    assert delivered() == 0
    pq.write_table(pq.read_table(topic).slice(0, 5), f"{topic}/part-later.parquet")
    os.utime(f"{topic}/part-later.parquet", ns=(moment.st_atime_ns, moment.st_mtime_ns - 1_000_000_000))
    assert delivered() == 5 and delivered() == 5


def test_whole_chain_serves_the_documents_of_the_direct_jobs(spark, sf_dir):
    from pagetide.plans import report_jobs
    from pagetide.streaming import whole_chain

    got = whole_chain.feed_to_documents(spark, sf_dir, "2026-03-17 12:34:56", fresh(spark))
    run = fresh(spark)
    ingest_jobs.frames_to_page_tables(spark, sf_dir, f"{run}/store")
    report_jobs.report_on_store(spark, f"{run}/store", "2026-03-17 12:34:56", f"{run}/reports")
    want = report_jobs.stored_documents(spark, f"{run}/reports")
    rows = [sorted(map(str, df.collect())) for df in (got, want)]
    assert rows[0] == rows[1] and {r.report for r in got.collect()} == {"domains_by_hour", "bots", "top_users"}
