"""The whole system in one run, from recorded frames to the report documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide import session
from pagetide.plans import report_jobs
from pagetide.streaming import cleaner, producer, writer


def feed_to_documents(spark: SparkSession, tables_dir: str, as_of, run_dir: str | None = None) -> DataFrame:
    """Producer, cleaner and writer until the feed is drained, one report run at ``as_of``, and the documents it serves."""
    target = run_dir or session.new_run_dir(spark, "feed_to_documents")
    producer.start_producer(
        spark, session.table_path(tables_dir, "feed_frames"), f"{target}/input_topic", f"{target}/producer").awaitTermination()
    cleaner.start_cleaner(spark, f"{target}/input_topic", f"{target}/clean_topic", f"{target}/cleaner").awaitTermination()
    writer.start_writer(spark, f"{target}/clean_topic", f"{target}/store", f"{target}/writer").awaitTermination()
    report_jobs.report_on_store(spark, f"{target}/store", as_of, f"{target}/reports")
    return report_jobs.stored_documents(spark, f"{target}/reports")
