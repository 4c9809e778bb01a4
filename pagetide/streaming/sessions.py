"""Session job: the clean topic into each user's sessions of page creation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide import session
from pagetide.operators.sessions import user_sessions
from pagetide.sources.page_tables import read_page_table
from pagetide.streaming.writer import start_writer


def creation_sessions(
    spark: SparkSession, tables_dir: str, gap_seconds: int, run_dir: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream new clean records into the table keyed by user; returns the sessions that its pages form.

    The stream keeps pages, not sessions: a record that arrives late can join two
    sessions, and one that is delivered again adds nothing.  Run again with the
    same ``run_dir``, it reads only records that arrived since.
    """
    target = run_dir or session.new_run_dir(spark, "creation_sessions")
    start_writer(
        spark, session.table_path(tables_dir, "processed_topic"), f"{target}/store", f"{target}/checkpoint",
        max_files_per_trigger=max_files_per_trigger, names=("pages_by_user",),
    ).awaitTermination()
    return user_sessions(read_page_table(spark, f"{target}/store", "pages_by_user"), gap_seconds)
