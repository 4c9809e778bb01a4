"""Filling the four page tables from clean records, and audits of the page store.

Accepted records are appended with their arrival, so the latest arrival per key
is the stored row whatever order batches are written in.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import session
from pagetide.functions.json_fields import materialize
from pagetide.functions.times import iso_timestamp, normalize_hour, to_utc
from pagetide.operators import audits, clean, lookups
from pagetide.operators.compare import matched_by_key
from pagetide.plans import inputs
from pagetide.schemas import PAGE_COLUMNS, PAGE_TABLE_KEYS, PAGE_TIME_KEY, STORED_PAGE_COLUMNS, TOPIC_ARRIVAL
from pagetide.sources import logtables
from pagetide.sources.page_tables import (
    ALL_TABLES, arrival, compact_page_tables, current_rows, day_of, erase_user, key_places, outgrown, read_page_table,
    read_page_tables_long, write_page_tables,
)
from pagetide.sources.store import latest_per_key, resolve_store


# ----- the writer: clean-topic records into the four tables ---------------------------------

def accepted_records(records: DataFrame) -> DataFrame:
    """Decoded clean-topic records with a parsed time, and whether each can be stored."""
    decoded = clean.decode_clean_records(records, keep=TOPIC_ARRIVAL)
    others = [F.col(c) for c in decoded.columns if c != "created_at"]
    timed = materialize(decoded, others, {"created_at": iso_timestamp(F.col("created_at"))})
    return timed.withColumn("accepted", clean.storable(timed))


def record_rows(accepted: DataFrame) -> DataFrame:
    """Accepted records as page-table rows with their topic arrival."""
    return accepted.where(F.col("accepted")).select(
        *PAGE_COLUMNS, "date_hour", "is_bot",
        arrival(1, F.col("log_time"), F.col("topic_partition"), F.col("topic_offset")).alias("arrival"),
    )


def store_records(
    records: DataFrame, target: str, batch_id: int = 0, names: tuple[str, ...] = ALL_TABLES,
    after_table: Callable[[str], None] | None = None, count_hours: bool = False,
) -> dict:
    """Store one batch of clean-topic records into the named tables (all four) under ``target``.

    Rows offered to each table and records rejected (null id, domain, hour or
    time) are counted and logged per batch.  The batch is decoded once and kept for
    the writes and the counts.  ``after_table`` and ``count_hours`` are those of
    ``write_page_tables``.
    """
    decoded = accepted_records(records).persist()
    try:
        counts = decoded.agg(
            F.count_if(F.col("accepted")).alias("offered"), F.count_if(~F.col("accepted")).alias("rejected")
        ).collect()[0]
        number = write_page_tables(record_rows(decoded), target, names, after_table=after_table, count_hours=count_hours)
        spark = records.sparkSession
        stats = [(table, batch_id, int(counts["offered"])) for table in names]
        stats.append(("rejected", batch_id, int(counts["rejected"])))
        logtables.append(
            spark.createDataFrame(stats, "table_name STRING, batch_id BIGINT, rows BIGINT"),
            f"{target}/batch_row_counts", commit=f"{number:012d}",
        )
        return {name: rows for name, _, rows in stats}
    finally:
        decoded.unpersist()


def batch_row_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows offered to each table, and rejected, per micro-batch (the last write of a batch wins)."""
    log = logtables.read_log(spark, f"{target}/batch_row_counts", "table_name STRING, batch_id BIGINT, rows BIGINT")
    return latest_per_key(log, ["table_name", "batch_id"], [F.col("commit").desc()]).select(
        "table_name", "batch_id", "rows"
    )


def seed_from_store(spark: SparkSession, tables_dir: str, target: str, names: tuple[str, ...] = ALL_TABLES) -> int:
    """Start page tables from the page store's writes, as rows that any merged record replaces.

    The raw writes are appended as they are, ordered by write_seq; readers
    resolve keys, so seeding needs no shuffle.
    """
    writes = inputs.store_writes(spark, tables_dir).select(
        *PAGE_COLUMNS, "date_hour", "is_bot", arrival(0, seq=F.col("write_seq")).alias("arrival")
    )
    return write_page_tables(writes, target, names)


def merge_records(records: DataFrame, target: str, names: tuple[str, ...] = ALL_TABLES) -> int:
    """Merge a batch of clean-topic records into stored page tables: an append."""
    return write_page_tables(record_rows(accepted_records(records)), target, names)


def upsert_pages(spark: SparkSession, tables_dir: str, table: str, store_dir: str | None = None) -> DataFrame:
    """Merge the clean topic, as one batch, into a page table seeded from the page store.

    The existing table is the store's latest write per the table's key; batch
    records replace existing rows, and among themselves the latest arrival wins.
    """
    target = store_dir or session.new_run_dir(spark, f"upsert_{table}")
    seed_from_store(spark, tables_dir, target, (table,))
    merge_records(inputs.topic(spark, tables_dir, "processed"), target, (table,))
    return read_page_table(spark, target, table)


def tables_after_snapshot(spark: SparkSession, tables_dir: str, cut: str, store_dir: str | None = None) -> DataFrame:
    """The page tables when a snapshot lies between the clean topic's later records and its earlier ones.

    Records appended at or after ``cut`` (UTC) are stored first, as after an outage
    whose backlog is worked off last; the tables are the same for any cut.
    """
    target = store_dir or session.new_run_dir(spark, "tables_after_snapshot")
    records, late = inputs.topic(spark, tables_dir, "processed"), F.col("log_time") >= F.lit(to_utc(cut))
    store_records(records.where(late), target, 0)
    compact_page_tables(spark, target)
    store_records(records.where(~late), target, 1)
    return read_page_tables_long(spark, target)


def tables_after_growth(spark: SparkSession, tables_dir: str, batches: int, bucket_rows: int, store_dir: str | None = None) -> DataFrame:
    """Rows and bucket of each page, user and domain after the clean topic was stored batch by batch.

    Batches follow the order of arrival.  Once a table has more than
    ``bucket_rows`` rows a bucket, its buckets are divided.
    """
    target = store_dir or session.new_run_dir(spark, "tables_after_growth")
    records, arrived = inputs.topic(spark, tables_dir, "processed"), F.unix_micros("log_time")
    shares = [i / batches for i in range(1, batches)]
    cuts = sorted({*records.select(arrived.alias("at")).approxQuantile("at", shares, 0.01)}) if shares else []
    names = tuple(table for table in ALL_TABLES if table != "pages_by_time")
    for after, upto in zip([None, *cuts], [*cuts, None], strict=True):
        batch = records if after is None else records.where(arrived > int(after))
        batch = batch if upto is None else batch.where(arrived <= int(upto))
        write_page_tables(record_rows(accepted_records(batch)), target, names, bucket_rows)
        if outgrown(spark, target, bucket_rows):
            compact_page_tables(spark, target, bucket_rows)
    compact_page_tables(spark, target, bucket_rows)
    return key_places(spark, target)


def tables_without_user(spark: SparkSession, tables_dir: str, user_id: str, run_dir: str | None = None) -> DataFrame:
    """The page tables of the page store, copied without one user's pages."""
    target = run_dir or session.new_run_dir(spark, "tables_without_user")
    seed_from_store(spark, tables_dir, f"{target}/store")
    erase_user(spark, f"{target}/store", user_id, f"{target}/erased")
    return read_page_tables_long(spark, f"{target}/erased")


def compare_stores(spark: SparkSession, store: str, other: str, name: str) -> DataFrame:
    """Every key of the four tables of two stores: ``store``'s row, and under ``name`` whether both hold it alike."""
    ours, theirs = read_page_tables_long(spark, store), read_page_tables_long(spark, other)
    return reduce(DataFrame.unionByName, (
        matched_by_key(ours.where(F.col("table_name") == table), theirs.where(F.col("table_name") == table), ["table_name", *keys], name)
        for table, keys in PAGE_TABLE_KEYS.items()))


def writer_table_requests(spark: SparkSession, tables_dir: str, user_id: str, domain: str, from_hour: str, to_hour: str,
                          store_dir: str | None = None) -> DataFrame:
    """``page_requests`` on tables filled from the clean topic."""
    store = store_dir or session.new_run_dir(spark, "writer_table_requests")
    store_records(inputs.topic(spark, tables_dir, "processed"), store)
    return page_requests(spark, store, user_id, domain, from_hour, to_hour)


def page_requests(spark: SparkSession, store: str, user_id: str, domain: str, from_hour: str, to_hour: str,
                  page_id: str | None = None) -> DataFrame:
    """The five requests of a page browser, each answered from the stored table that is keyed for it.

    ``page_id`` defaults to the user's newest page.  Rows are tagged by ``request``:
    every domain, the user's pages, the domain's page count, the page of that id,
    and pages per user from ``from_hour`` to ``to_hour``.
    """
    def answer(request: str, rows: DataFrame) -> DataFrame:
        kinds = {**dict.fromkeys(PAGE_COLUMNS, "string"), "created_at": "timestamp", "count": "bigint"}
        return rows.select(F.lit(request).alias("request"), *(
            (F.col(c) if c in rows.columns else F.lit(None).cast(kind)).alias(c) for c, kind in kinds.items()))

    of_user = lookups.pages_of_user(read_page_table(spark, store, "pages_by_user", user_id), user_id)
    if page_id is None:
        newest = of_user.first()
        page_id = newest.page_id if newest else ""
    low, high = normalize_hour(from_hour), normalize_hour(to_hour)
    in_range = current_rows(spark, store, "pages_by_time", F.col("day").between(low[:10], high[:10]))
    answers = {
        "domains": lookups.distinct_domains(read_page_table(spark, store, "pages_by_domain")),
        "pages_by_user": of_user,
        "domain_count": lookups.domain_page_count(read_page_table(spark, store, "pages_by_domain", domain), domain),
        "page_by_id": read_page_table(spark, store, "pages_by_id", page_id),
        "time_range": lookups.user_activity(in_range, from_hour, to_hour),
    }
    return reduce(DataFrame.unionByName, (answer(request, rows) for request, rows in answers.items()))


# ----- maintenance and audits of the page store ---------------------------------------------

def page_store_compaction(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the store's latest row per key, write_seq included, to a new location.

    The output is laid out like the hour-keyed table: day folders, files
    range-sorted by (date_hour, key), so hour and window reads prune to their
    folders and row groups.  It is written as ``page_store.parquet`` inside
    ``out_dir``, so every job can take ``out_dir`` as its tables folder.  The
    input is left as it is.
    """
    target = session.table_path(out_dir or session.new_run_dir(spark, "page_store_compaction"), "page_store")
    compacted = resolve_store(inputs.store_writes(spark, tables_dir)).withColumn("day", day_of(F.col("date_hour")))
    compacted.repartitionByRange("day", *PAGE_TIME_KEY).write.partitionBy("day").parquet(target)
    schema = "write_seq BIGINT, date_hour STRING, user_id STRING, user_name STRING, page_id STRING, domain STRING, " \
             "page_title STRING, created_at TIMESTAMP, is_bot BOOLEAN, day STRING"
    return spark.read.schema(schema).parquet(target).select("write_seq", *STORED_PAGE_COLUMNS)


def page_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page ids with several stored pages and the one the id-keyed table keeps."""
    return audits.page_id_collisions(resolve_store(inputs.store_writes(spark, tables_dir)))


def user_name_variants(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """User ids stored under two or more names."""
    return audits.user_name_variants(inputs.stored(spark, tables_dir, snapshot_dir))
