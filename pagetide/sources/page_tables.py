"""The four stored page tables: append-only logs with a list of what each commit wrote.

Each commit writes a folder of its own per table, and a read opens the newest
snapshot and later commits only.  Inside a commit, the tables keyed by page,
user and domain are divided into buckets by a hash of that key, and the
hour-keyed table into days; files are sorted by key.  A commit has as many
buckets as its rows need, so small writes leave few files and snapshots of a
growing table divide its buckets.  The list says how many there are, and a
lookup reads one bucket per commit.

Every row carries its arrival order; the latest arrival per key is the stored
row, whichever was written last.  Arrival order is (tier, log_time,
topic_partition, topic_offset, seq): rows taken over from an existing table have
tier 0 and always lose to newly merged records, which have tier 1.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators import tables
from pagetide.schemas import PAGE_COLUMNS, PAGE_TABLE_KEYS
from pagetide.sources import commits
from pagetide.sources.store import latest_per_key

BUCKET_ROWS = 10_000_000

PAGE_LOG_SCHEMA = (
    "page_id STRING, user_id STRING, user_name STRING, domain STRING, page_title STRING, "
    "created_at TIMESTAMP, date_hour STRING, is_bot BOOLEAN, "
    "arrival STRUCT<tier: INT, log_time: TIMESTAMP, topic_partition: INT, topic_offset: BIGINT, seq: BIGINT>"
)

# The key that a table is looked up by.
LOOKUP_COLUMN = {"pages_by_id": "page_id", "pages_by_user": "user_id", "pages_by_domain": "domain", "pages_by_time": "date_hour"}
ALL_TABLES = tuple(PAGE_TABLE_KEYS)
HOUR_CHANGES = "domain_hour_changes"


def bucket_of(value: Column, buckets: int) -> Column:
    """Bucket of a key value.  ``buckets`` is a power of two, so twice as many split each bucket in two."""
    return F.pmod(F.xxhash64(value), F.lit(buckets)).cast("int")


def buckets_for(rows: int, bucket_rows: int = BUCKET_ROWS) -> int:
    """The smallest power of two that leaves at most ``bucket_rows`` rows a bucket on average."""
    return 1 << max(-(-rows // bucket_rows) - 1, 0).bit_length()


def day_of(date_hour: Column) -> Column:
    """Folder of the hour-keyed table: the 'yyyy-MM-dd' day of an hour bucket."""
    return F.substring(date_hour, 1, 10)


def arrival(tier: int, log_time=None, partition=None, offset=None, seq=None) -> Column:
    """The arrival-order struct of a row."""
    def part(value, kind):
        return (value if value is not None else F.lit(None)).cast(kind)

    return F.struct(
        F.lit(tier).alias("tier"),
        part(log_time, "timestamp").alias("log_time"),
        part(partition, "int").alias("topic_partition"),
        part(offset, "bigint").alias("topic_offset"),
        part(seq, "bigint").alias("seq"),
    )


def _table_columns(table: str) -> list[str]:
    return [*PAGE_COLUMNS, "date_hour", "is_bot"] if table == "pages_by_time" else list(PAGE_COLUMNS)


# ----- writing ------------------------------------------------------------------------------------

def _write(rows: DataFrame, store: str, table: str, number: int, n_rows: int, bucket_rows: int) -> dict:
    """Writes one table's folder of a commit; returns what the commit's entry says of it.

    Rows are range-partitioned on (folder, key) first, so each task writes few
    folders and a large hour or bucket is split evenly.
    """
    rows = rows.select(*PAGE_COLUMNS, "date_hour", "is_bot", "arrival")
    buckets = buckets_for(n_rows, bucket_rows)
    folder, value = ("day", day_of(F.col("date_hour"))) if table == "pages_by_time" else (
        "bucket", bucket_of(F.col(LOOKUP_COLUMN[table]), buckets))
    keys = [folder, *PAGE_TABLE_KEYS[table]]
    ranged = rows.withColumn(folder, value).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged.write.partitionBy(folder).parquet(f"{store}/{table}/commit={number}")
    return {"rows": n_rows, "buckets": buckets}


def write_page_tables(
    rows: DataFrame, store: str, names: tuple[str, ...] = ALL_TABLES, bucket_rows: int = BUCKET_ROWS,
    after_table: Callable[[str], None] | None = None, count_hours: bool = False,
) -> int:
    """Append stored-page rows with their arrival to the named tables (all four) as one commit; returns its number.

    The tables change together: a write that stops in between shows in none of
    them.  ``after_table`` is called with each table's name once its files are written.
    ``count_hours`` keeps running page counts (see ``hour_counts``), for stores with a
    single writer whose every commit asks for them.
    """
    spark = rows.sparkSession
    number = commits.claim(spark, store)
    cached = rows.select(*PAGE_COLUMNS, "date_hour", "is_bot", "arrival").persist()
    written = {}
    try:
        n_rows, *days = cached.agg(F.count("*"), F.min(day_of("date_hour")), F.max(day_of("date_hour"))).first()
        if count_hours:
            _hour_changes(cached, store, days).write.parquet(f"{store}/{HOUR_CHANGES}/commit={number}")
            written[HOUR_CHANGES] = {}
        for table in names:
            written[table] = _write(cached, store, table, number, n_rows, bucket_rows)
            if after_table:
                after_table(table)
    finally:
        cached.unpersist()
    commits.publish(spark, store, commits.Commit(number, written))
    return number


def _hour_changes(rows: DataFrame, store: str, days: list[str]) -> DataFrame:
    """What a batch of rows, dated between two ``days``, changes in the pages per hour and domain.

    A new page adds one; a page whose newer row names another domain moves.
    Rows that are stored already change nothing.
    """
    keys = PAGE_TABLE_KEYS["pages_by_time"]
    new = latest_per_key(rows, keys, [F.col("arrival").desc()]).select(*keys, "domain", "arrival")
    stored = _resolved(rows.sparkSession, store, "pages_by_time", F.col("day").between(*map(F.lit, days)))
    known = stored.join(new.select(*keys), keys, "left_semi").select(
        *keys, F.col("domain").alias("old_domain"), F.col("arrival").alias("old_arrival"))
    moves = (F.col("arrival") > F.col("old_arrival")) & (F.col("domain") != F.col("old_domain"))
    changed = new.join(known, keys, "left").where(F.col("old_arrival").isNull() | moves)
    change = F.inline(F.array(F.struct("domain", F.lit(1).alias("pages")), F.struct(F.col("old_domain").alias("domain"), F.lit(-1).alias("pages"))))
    changes = changed.select("date_hour", change).where(F.col("domain").isNotNull())
    return changes.groupBy("date_hour", "domain").agg(F.sum("pages").alias("pages"))


# ----- reading ------------------------------------------------------------------------------------

def _rows(spark: SparkSession, store: str, table: str, entries: list[commits.Commit], lookup: str | None = None) -> DataFrame:
    """Rows of some commits, or those with one lookup value, read from one folder of each."""
    entries = [e for e in entries if table in e.tables]
    folder = "day STRING" if table == "pages_by_time" else "bucket INT"
    schema = f"{PAGE_LOG_SCHEMA}, commit BIGINT, {folder}"
    if not entries:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{store}/{table}").parquet(
        *(f"{store}/{table}/commit={e.number}" for e in entries))
    if lookup is None:
        return rows
    value = F.lit(lookup)
    if table == "pages_by_time":
        place = F.col("day") == day_of(value)
    else:
        numbers = defaultdict(list)
        for entry in entries:
            numbers[entry.tables[table]["buckets"]].append(entry.number)
        place = reduce(Column.__or__, (
            (F.col("bucket") == bucket_of(value, buckets)) & F.col("commit").isin(own) for buckets, own in numbers.items()))
    return rows.where(place & (F.col(LOOKUP_COLUMN[table]) == value))


def _latest_first() -> list[Column]:
    return [F.col("arrival").desc(), F.col("commit").desc()]


def _resolved(
    spark: SparkSession, store: str, table: str, condition: Column | None = None, lookup: str | None = None,
    state: tuple[commits.Commit | None, list[commits.Commit]] | None = None,
) -> DataFrame:
    """The stored row of each key, with its arrival.

    Only commits that the newest snapshot lacks are resolved.  Snapshot rows whose
    key was not written again pass through an anti-join (broadcast by adaptive
    execution when the new writes are few); contested keys are settled by arrival.
    """
    snapshot, newer = state or commits.current(spark, store)

    def read(entries: list[commits.Commit]) -> DataFrame:
        rows = _rows(spark, store, table, entries, lookup)
        return rows if condition is None else rows.where(condition)

    keys = PAGE_TABLE_KEYS[table]
    if snapshot is None:
        return latest_per_key(read(newer), keys, _latest_first())
    if not any(table in entry.tables for entry in newer):
        return read([snapshot])
    old, new = read([snapshot]), latest_per_key(read(newer), keys, _latest_first())
    new_keys = new.select(*keys)
    contested = old.join(new_keys, keys, "left_semi").unionByName(new)
    return old.join(new_keys, keys, "left_anti").unionByName(latest_per_key(contested, keys, _latest_first()))


def current_rows(spark: SparkSession, store: str, table: str, condition: Column | None = None) -> DataFrame:
    """A stored page table's current rows, optionally those whose key columns match ``condition``."""
    return _resolved(spark, store, table, condition).select(*_table_columns(table))


def read_page_table(spark: SparkSession, store: str, table: str, lookup: str | None = None) -> DataFrame:
    """One stored page table, or its rows with the value ``lookup`` of the key it is made for, read from one folder a commit."""
    return _resolved(spark, store, table, lookup=lookup).select(*_table_columns(table))


def read_page_tables_long(spark: SparkSession, store: str) -> DataFrame:
    """All four stored tables in one frame, tagged by table name."""
    parts = [tables.as_long_rows(t, read_page_table(spark, store, t)) for t in PAGE_TABLE_KEYS]
    return reduce(DataFrame.unionByName, parts)


def hour_counts(
    spark: SparkSession, store: str, state: tuple[commits.Commit | None, list[commits.Commit]] | None = None,
) -> DataFrame:
    """Running page counts per hour and domain: the sum of what each commit changed."""
    snapshot, newer = state or commits.current(spark, store)
    numbers = [e.number for e in [*newer, *([snapshot] if snapshot else [])] if HOUR_CHANGES in e.tables]
    schema = "date_hour STRING, domain STRING, pages BIGINT"
    changes = spark.read.schema(schema).parquet(*(f"{store}/{HOUR_CHANGES}/commit={n}" for n in numbers)) if numbers else (
        spark.createDataFrame([], schema))
    counts = changes.groupBy("date_hour", "domain").agg(F.sum("pages").alias("count_pages"))
    return counts.where(F.col("count_pages") > 0)


# ----- snapshots and erasure ------------------------------------------------------------------------

def _copy_resolved(spark: SparkSession, source: str, target: str, keep: Column | None, bucket_rows: int) -> int | None:
    """Writes the stored rows of ``source`` that match ``keep`` as a snapshot of ``target``; returns its number."""
    state = old, newer = commits.current(spark, source)
    entries = [*newer, *([old] if old else [])]
    if not entries:
        return None
    number, written = commits.claim(spark, target), {}
    for table in ALL_TABLES:
        rows_at_most = sum(e.tables[table]["rows"] for e in entries if table in e.tables)
        if any(table in e.tables for e in entries):
            rows = _resolved(spark, source, table, state=state)
            entry = _write(rows if keep is None else rows.where(keep), target, table, number, rows_at_most, bucket_rows)
            stored = _rows(spark, target, table, [commits.Commit(number, {table: entry})])
            written[table] = entry | {"rows": stored.count()}  # counted from file footers
    if any(HOUR_CHANGES in e.tables for e in entries):
        counts = hour_counts(spark, source, state) if keep is None else _resolved(
            spark, source, "pages_by_time", state=state).where(keep).groupBy("date_hour", "domain").agg(F.count("*").alias("count_pages"))
        counts.withColumnRenamed("count_pages", "pages").write.parquet(f"{target}/{HOUR_CHANGES}/commit={number}")
        written[HOUR_CHANGES] = {}
    missing = ()
    if source == target:
        earlier = {*range(old.number + 1 if old else 1, number), *(old.missing if old else ())}
        missing = tuple(sorted(earlier - {e.number for e in newer}))
    commits.publish(spark, target, commits.Commit(number, written, missing))
    return number


def compact_page_tables(spark: SparkSession, store: str, bucket_rows: int = BUCKET_ROWS) -> int | None:
    """Write a resolved snapshot of the tables, from the one before and the commits since.

    Rows keep their arrival, so records that arrived earlier but are written later
    still lose to newer ones.  Writes under way are not part of it and stay
    visible once they finish.  Buckets are divided to fit the rows.  Nothing is
    deleted.  Returns the newest snapshot's number, or None for an empty store.
    """
    snapshot, newer = commits.current(spark, store)
    if snapshot is not None and not newer:
        return snapshot.number
    return _copy_resolved(spark, store, store, None, bucket_rows)


def outgrown(spark: SparkSession, store: str, bucket_rows: int = BUCKET_ROWS) -> bool:
    """Whether some table may hold more than ``bucket_rows`` rows per bucket of its snapshot (one bucket without any)."""
    snapshot, newer = commits.current(spark, store)
    for table in ALL_TABLES:
        entry = (snapshot.tables if snapshot else {}).get(table, {"rows": 0, "buckets": 1})
        rows = entry["rows"] + sum(e.tables[table]["rows"] for e in newer if table in e.tables)
        if table != "pages_by_time" and rows > bucket_rows * entry["buckets"]:
            return True
    return False


def key_places(spark: SparkSession, store: str) -> DataFrame:
    """Rows per page, user and domain of a compacted store, and the bucket that holds them."""
    snapshot, newer = commits.current(spark, store)
    if newer:
        raise ValueError(f"{store} has commits that its snapshot lacks")
    return reduce(DataFrame.unionByName, (
        _rows(spark, store, table, [snapshot] if snapshot else [])
        .groupBy(F.lit(table).alias("table_name"), F.col(LOOKUP_COLUMN[table]).alias("partition_key"), F.col("bucket").cast("bigint").alias("bucket"))
        .agg(F.count("*").alias("rows")).select("table_name", "partition_key", "rows", "bucket")
        for table in ALL_TABLES if table != "pages_by_time"))


def erase_user(spark: SparkSession, store: str, user_id: str, target: str, bucket_rows: int = BUCKET_ROWS) -> None:
    """Copy a store to the new location ``target`` without a user's pages.

    Keys are resolved first: a row that the user's page had replaced doesn't come
    back, and one that had replaced the user's page stays.  Only stored rows are
    copied, so no file of ``target`` holds the user, replaced rows included.
    ``store`` is left as it is, to be removed by its owner.  The copy takes
    further writes; records of the user that are delivered again are stored again.
    """
    if commits.current(spark, target) != (None, []):
        raise ValueError(f"{target} already holds page tables")
    _copy_resolved(spark, store, target, ~F.col("user_id").eqNullSafe(F.lit(user_id)), bucket_rows)
