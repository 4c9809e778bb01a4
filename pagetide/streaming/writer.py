"""Writer job: the clean topic into the four page tables, one checkpoint for all.

Each micro-batch is decoded once, counted, and appended to all four tables as one
commit, so the tables advance together; a batch that stopped in between leaves no
trace, and one that is replayed appends rows that resolve to the same tables.  Records without a page id,
user id, domain, hour or parsable time are counted as rejected, not stored.
Rows offered to each table are logged per batch.  Optionally, each batch also
adds what it changes in the pages per hour and domain, and a resolved snapshot
of the tables is written every few batches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pagetide import session
from pagetide.plans import page_store_jobs
from pagetide.sources import page_tables
from pagetide.sources.topics import topic_stream
from pagetide.streaming.common import with_trigger

LOG = logging.getLogger("pagetide.writer")


def process_batch(
    batch: DataFrame, batch_id: int, store_dir: str, keep_hour_counts: bool, compact_every: int | None = None,
    names: tuple[str, ...] = page_tables.ALL_TABLES, on_table: Callable[[int, str], None] | None = None,
) -> None:
    after_table = (lambda table: on_table(batch_id, table)) if on_table else None
    stats = page_store_jobs.store_records(batch, store_dir, batch_id, names, after_table, keep_hour_counts)
    LOG.info("batch %s: %s", batch_id, stats)
    if compact_every and (batch_id + 1) % compact_every == 0:
        number = page_tables.compact_page_tables(batch.sparkSession, store_dir)
        LOG.info("batch %s: snapshot %s", batch_id, number)


def start_writer(
    spark: SparkSession, topic_path: str, store_dir: str, checkpoint: str,
    available_now: bool = True, interval: str | None = None,
    keep_hour_counts: bool = False, max_files_per_trigger: int | None = None, kafka_servers: str | None = None,
    compact_every: int | None = None, starting: str = "earliest",
    names: tuple[str, ...] = page_tables.ALL_TABLES, on_table: Callable[[int, str], None] | None = None,
) -> StreamingQuery:
    """Stream the clean topic at ``topic_path`` (or the Kafka topic of that name)
    into the page tables under ``store_dir``: all four, or those in ``names``.
    Hour counts need ``pages_by_time``.

    ``compact_every`` writes a resolved snapshot of the tables after every that
    many micro-batches, so reads keep resolving only recent writes.  ``on_table`` is
    called with the batch id and the table's name after each table write; if it
    raises, the stream stops there.
    """
    session.configure(spark)
    records = topic_stream(spark, topic_path, kafka_servers, starting, max_files_per_trigger, checkpoint)
    writer = records.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(batch, batch_id, store_dir, keep_hour_counts, compact_every, names, on_table)
    ).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, interval).start()


def _run(spark: SparkSession, tables_dir: str, job: str, run_dir: str | None, keep_hour_counts: bool) -> str:
    target = run_dir or session.new_run_dir(spark, job)
    query = start_writer(
        spark, session.table_path(tables_dir, "processed_topic"), f"{target}/store", f"{target}/checkpoint",
        keep_hour_counts=keep_hour_counts, names=("pages_by_time",) if keep_hour_counts else page_tables.ALL_TABLES,
    )
    query.awaitTermination()
    return f"{target}/store"


def store_processed_records(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the writer over the whole clean topic; returns the four tables' rows by table."""
    store = _run(spark, tables_dir, "store_processed_records", run_dir, False)
    return page_tables.read_page_tables_long(spark, store)


def batch_row_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the writer over the whole clean topic; returns rows offered per table and batch."""
    store = _run(spark, tables_dir, "batch_row_counts", run_dir, False)
    return page_store_jobs.batch_row_counts(spark, store)


def stream_domain_hour_counts(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Run the writer with running hour counts; returns the counts it keeps."""
    store = _run(spark, tables_dir, "stream_domain_hour_counts", run_dir, True)
    return page_tables.hour_counts(spark, store)

