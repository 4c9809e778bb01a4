"""Audits of the ingest chain: per-frame checks, stage counts, rejects, repeats.

Every check of a frame is computed in one pass over one parse of its payload,
so counting stages and quarantining rejects cost one scan of the frames.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.json_fields import materialize, parse_once
from pagetide.functions.keys import valid_text
from pagetide.functions.times import hour_bucket, hour_bucket_start, iso_timestamp
from pagetide.operators.clean import REQUIRED_FIELDS, event_fields
from pagetide.operators.ingest import has_domain_key, has_usable_performer
from pagetide.schemas import PAGE_TABLE_KEYS

# Ingest checks in the order a frame meets them, with the reason reported
# when a frame fails that check first.
FRAME_CHECKS = [
    ("is_message", "not_message"),
    ("is_json_object", "bad_json"),
    ("has_domain_key", "no_domain_key"),
    ("performer_ok", "bad_performer"),
    ("is_complete", "incomplete"),
    ("valid_time", "bad_time"),
]

# Stages counted before the page tables, each keeping the frames that passed it.
STAGES = ["frames", "message", "admitted", "complete", "valid_time"]


def frame_checks(frames: DataFrame) -> DataFrame:
    """Frames with the seven event fields, each check as a boolean, and the parsed time.

    The payload is parsed once and every field and check is computed once per
    frame, so filters on checks do not repeat the extraction.
    """
    parsed = parse_once(frames, F.col("data"), "doc")
    doc = F.col("doc")
    fields = materialize(parsed, ["seq", "event", "data", "doc"], {
        **event_fields(doc),
        "is_json_object": doc.isNotNull() & F.col("data").rlike(r"^\s*\{"),
        "has_domain_key": has_domain_key(doc),
        "performer_ok": has_usable_performer(doc),
    })
    complete: Column = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in REQUIRED_FIELDS])
    checked = materialize(fields, [F.col(c) for c in fields.columns], {
        "is_message": F.col("event") == "message",
        "is_complete": complete,
        "created_ts": iso_timestamp(F.col("created_at")),
    })
    return checked.withColumn("valid_time", F.col("created_ts").isNotNull())


def passed_through(checks: DataFrame, upto: str) -> Column:
    """True when a frame passed every check up to and including ``upto``."""
    names = [name for name, _ in FRAME_CHECKS]
    return reduce(lambda a, b: a & b, [F.col(n) for n in names[: names.index(upto) + 1]])


def first_failure(checks: DataFrame) -> Column:
    """The reason of the first check a frame fails, or null if it passes all."""
    reason = F.lit(None).cast("string")
    for name, why in reversed(FRAME_CHECKS):
        reason = F.when(~F.col(name), F.lit(why)).otherwise(reason)
    return reason


def rejected_frames(checks: DataFrame) -> DataFrame:
    """(seq, reason) for every frame that never reaches storage."""
    return checks.select("seq", first_failure(checks).alias("reason")).where(F.col("reason").isNotNull())


def valid_pages(checks: DataFrame) -> DataFrame:
    """Frames passing every check as stored pages: ids as text, time in UTC ms."""
    return checks.where(passed_through(checks, "valid_time")).select(
        "seq",
        F.col("page_id").cast("string").alias("page_id"),
        F.col("user_id").cast("string").alias("user_id"),
        "user_name", "domain", "page_title",
        F.col("created_ts").alias("created_at"),
        hour_bucket(F.col("created_ts")).alias("date_hour"),
        "is_bot",
    )


def frame_outcomes(checks: DataFrame) -> DataFrame:
    """Every frame with its first failed check (null if none) and its stored-page columns."""
    return checks.select(
        "seq",
        first_failure(checks).alias("reason"),
        F.col("page_id").cast("string").alias("page_id"),
        F.col("user_id").cast("string").alias("user_id"),
        "user_name", "domain", "page_title",
        F.col("created_ts").alias("created_at"),
        hour_bucket(F.col("created_ts")).alias("date_hour"),
        "is_bot",
    )


def stage_counts(checks: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Rows left after each stage of the ingest chain, then rows of each page table.

    One aggregate over one scan: page-table rows are distinct keys among valid
    frames, counted as conditional distinct counts.  ``tables`` picks the page
    tables to count (all four by default).
    """
    flags = {
        "message": passed_through(checks, "is_message"),
        "admitted": passed_through(checks, "performer_ok"),
        "complete": passed_through(checks, "is_complete"),
        "valid_time": passed_through(checks, "valid_time"),
    }
    pages = checks.select(
        *[flag.alias(name) for name, flag in flags.items()],
        F.col("page_id").cast("string").alias("page_id"),
        F.col("user_id").cast("string").alias("user_id"),
        "domain",
        F.col("created_ts").alias("created_at"),
        hour_bucket(F.col("created_ts")).alias("date_hour"),
    )
    chosen = [t for t in PAGE_TABLE_KEYS if tables is None or t in tables]
    names = STAGES + chosen
    counted = pages.agg(
        F.count(F.lit(1)).alias("frames"),
        *[F.count_if(F.col(name)).alias(name) for name in flags],
        *[
            F.count_distinct(F.when(F.col("valid_time"), F.struct(*PAGE_TABLE_KEYS[t]))).alias(t)
            for t in chosen
        ],
    )
    rows = F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).cast("bigint").alias("rows")) for n in names])
    return counted.select(F.inline(rows))


def duplicate_deliveries(topics: dict[str, DataFrame]) -> DataFrame:
    """Sets of records whose key and value bytes are identical within one topic.

    Copies are grouped on the key and the SHA-256 of the value, so the shuffle
    carries 32-byte digests rather than payloads; counts combine map-side.
    """
    parts = []
    for name, records in topics.items():
        digested = records.select("key", F.sha2(F.col("value"), 256).alias("value_sha256"), "log_time")
        grouped = digested.groupBy("key", "value_sha256").agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("log_time").alias("first_log_time"),
            F.max("log_time").alias("last_log_time"),
        ).where(F.col("copies") >= 2)
        parts.append(grouped.select(
            F.lit(name).alias("topic"), valid_text(F.col("key")).alias("key"),
            "value_sha256", "copies", "first_log_time", "last_log_time",
        ))
    return reduce(DataFrame.unionByName, parts)


def late_records_by_hour(decoded: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Clean records per hour bucket and those that arrived too late for its first report.

    ``decoded`` holds each record's date_hour, log_time and value_sha256.
    Identical values count once, at their earliest append time: records are
    first reduced per (value digest, date_hour), which shuffles digests only.
    The first run whose window includes an hour starts two hours after the hour
    begins, so a record appended at least that late was missed by it.
    """
    hour_start = hour_bucket_start(F.col("date_hour"))
    valid = decoded.where(hour_start.isNotNull())
    first_seen = valid.groupBy("value_sha256", "date_hour").agg(F.min("log_time").alias("log_time"))
    late = F.col("log_time") >= hour_bucket_start(F.col("date_hour")) + F.make_interval(hours=F.lit(lateness_hours))
    return first_seen.groupBy("date_hour").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records")
    )


def page_id_collisions(resolved: DataFrame) -> DataFrame:
    """Page ids with several stored pages, and which one the id-keyed table keeps.

    ``resolved`` holds the stored pages with their write_seq; a page id's newest
    write is always one of them.
    """
    return resolved.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("domain").alias("domains"),
        F.max_by(F.struct("domain", "created_at"), "write_seq").alias("kept"),
    ).where(F.col("rows") > 1).select(
        "page_id", "rows", "domains",
        F.col("kept.domain").alias("kept_domain"), F.col("kept.created_at").alias("kept_created_at"),
    )


def user_name_variants(stored: DataFrame) -> DataFrame:
    """User ids whose stored pages carry two or more distinct names (exact text)."""
    names = stored.groupBy("user_id", "user_name").agg(F.count(F.lit(1)).alias("pages"))
    return (
        names.groupBy("user_id")
        .agg(F.sort_array(F.collect_list("user_name")).alias("names"), F.sum("pages").alias("pages"))
        .where(F.size("names") >= 2)
    )
