"""Producer-side jobs over recorded feed frames.

The producer admits page-creation events from the feed and publishes them,
unchanged, to the raw topic under a routing key.  The end-to-end jobs skip the
topics and take frames straight to stored page tables and reports, with the
highest frame seq winning for a repeated key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import session
from pagetide.operators import audits, clean, ingest, recovery, reports, tables
from pagetide.plans.inputs import feed_frames
from pagetide.sources import logtables, page_tables
from pagetide.streaming.common import as_topic_records



def newest_frame_first() -> list:
    """Arrival order of frames, newest first: a larger seq never arrived earlier."""
    return [F.col("seq").desc()]


def feed_frame_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded frame as stored: (seq, event, data)."""
    return feed_frames(spark, tables_dir).select("seq", "event", "data")


def message_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames of type 'message', all columns."""
    return ingest.message_frames(feed_frames(spark, tables_dir))


def admit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, data) of frames the producer admits."""
    return ingest.admit_events(feed_frames(spark, tables_dir))


def routing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(seq, key, source) of every admitted frame."""
    return ingest.routing_keys(feed_frames(spark, tables_dir))


def ingest_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows surviving each ingest stage, then rows of each page table."""
    return audits.stage_counts(audits.frame_checks(feed_frames(spark, tables_dir)))


def rejected_records(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Frames that never reach storage with the first check they fail, written to a quarantine table; returns this run's rows."""
    target = quarantine_dir or session.new_run_dir(spark, "quarantine")
    rejected = audits.rejected_frames(audits.frame_checks(feed_frames(spark, tables_dir)))
    commit = logtables.append(rejected, target, partition_by=["reason"])
    written = logtables.read_log(spark, target, "seq BIGINT, reason STRING")
    return written.where(F.col("commit") == commit).select("seq", "reason")


def recover_rejected_frames(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Repair rejected frames and publish them as clean records; returns the records with what was repaired.

    Under ``run_dir``, ``clean_topic`` takes the records and ``quarantine`` the frames
    that stay rejected, with the first check they fail.
    """
    target = run_dir or session.new_run_dir(spark, "recover_rejected_frames")
    checks = audits.frame_checks(feed_frames(spark, tables_dir))
    repaired = recovery.repaired_frames(checks.withColumn("reason", audits.first_failure(checks)))
    rejected = session.stored(repaired.where(F.col("reason").isNotNull()), "repaired_frames")
    records = recovery.recovered_records(rejected)
    encoded = clean.encode_clean_records(records, keep=["seq"])
    as_topic_records(encoded, F.col("seq"), F.current_timestamp()).write.mode("append").parquet(f"{target}/clean_topic")
    logtables.append(rejected.where(~F.col("recovered")).select("seq", "reason"), f"{target}/quarantine", partition_by=["reason"])
    return records


def stored_frame_pages(frames: DataFrame, as_of=None) -> DataFrame:
    """The hour-keyed table the frames leave (highest seq per key), optionally for one window.

    created_at is part of the key, so the window is applied before the key
    resolution and only window frames are shuffled.
    """
    pages = audits.valid_pages(audits.frame_checks(ingest.message_frames(frames)))
    if as_of is not None:
        pages = reports.window_filter(pages, as_of)
    return tables.page_table(pages, "pages_by_time", newest_frame_first())


def domain_hour_counts_from_frames(frames: DataFrame, as_of) -> DataFrame:
    """Pages per domain and hour in the report window, from frames through keyed storage."""
    return reports.domain_hour_counts(stored_frame_pages(frames, as_of))


def top_users_from_frames(frames: DataFrame, as_of) -> DataFrame:
    """The report window's top 20 users, from frames through keyed storage."""
    return reports.top_users(stored_frame_pages(frames, as_of), as_of)


def frames_to_domain_hour_counts(spark: SparkSession, tables_dir: str, as_of) -> DataFrame:
    """Recorded frames through admission, cleaning and the hour-keyed table to counts per domain and hour."""
    return domain_hour_counts_from_frames(feed_frames(spark, tables_dir), as_of)


def frames_to_page_tables(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Frames upserted into the four page tables; returns their rows, tagged by table.

    The tables and the per-stage rejection counts are written under
    ``store_dir`` (a fresh folder under the shared checkpoint folder by default).
    """
    target = store_dir or session.new_run_dir(spark, "frames_to_page_tables")
    checks = audits.frame_checks(feed_frames(spark, tables_dir))
    outcome = audits.frame_outcomes(checks).persist()
    try:
        rejected = outcome.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
        logtables.append(rejected, f"{target}/rejections")
        arrivals = outcome.where(F.col("reason").isNull()).withColumn(
            "arrival", F.struct(F.lit(1).alias("tier"), F.col("seq")))
        page_tables.write_page_tables(arrivals, target)
    finally:
        outcome.unpersist()
    return page_tables.read_page_tables_long(spark, target)
