"""Cleaner and writer steps: typed parse, completeness, hour bucket, keys, codecs.

The cleaner reads raw events with the event schema: page_id and
performer.user_id as 64-bit integers; title, user text, domain and event time
as strings; the bot flag as a boolean.  Missing fields, nulls and values of
another JSON type read as null.  The writer reads clean records back with ids
as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.json_fields import boolean_at, id_text_at, lift, long_at, materialize, parse_once, string_at
from pagetide.functions.keys import user_hash, valid_text
from pagetide.functions.times import hour_bucket, iso_timestamp
from pagetide.schemas import CLEAN_RECORD_FIELDS

POSITION = ["topic_partition", "topic_offset"]

# Fields a raw event must carry to become a clean record.
REQUIRED_FIELDS = ["page_id", "page_title", "user_name", "user_id", "domain", "created_at"]

# Fields a decoded clean record must carry to be stored.
STORABLE_FIELDS = ["page_id", "user_id", "domain", "date_hour", "created_at"]


def event_fields(doc: Column) -> dict[str, Column]:
    """The seven leaves of a raw event, lifted and renamed."""
    return {
        "page_id": long_at(doc, "$.page_id"),
        "page_title": string_at(doc, "$.page_title"),
        "user_name": string_at(doc, "$.performer.user_text"),
        "user_id": long_at(doc, "$.performer.user_id"),
        "is_bot": boolean_at(doc, "$.performer.user_is_bot"),
        "domain": string_at(doc, "$.meta.domain"),
        "created_at": string_at(doc, "$.meta.dt"),
    }


def parse_event_text(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the seven typed event fields parsed from ``text``."""
    parsed = parse_once(df, text, "doc")
    return materialize(parsed, keep, event_fields(F.col("doc")))


def parse_page_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Topic records as flat typed events; nothing is filtered, repeats stay."""
    return parse_event_text(records, valid_text(F.col("value")), keep if keep is not None else POSITION)


def drop_incomplete(events: DataFrame) -> DataFrame:
    """Keep events with all six required fields; empty strings and a null bot flag stay."""
    return events.dropna(subset=REQUIRED_FIELDS)


def with_hour_bucket(events: DataFrame) -> DataFrame:
    """Add date_hour, the UTC hour of the event-time text, or null if it is not a time."""
    return materialize(events, [F.col(c) for c in events.columns], {
        "date_hour": hour_bucket(iso_timestamp(F.col("created_at")))
    })


def with_user_hash(events: DataFrame) -> DataFrame:
    """Add key, the SHA-256 of the decimal user id; the id itself stays visible."""
    return events.withColumn("key", user_hash(F.col("user_id")))


def clean_events(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The cleaner: typed parse, completeness filter, hour bucket and user hash."""
    return with_user_hash(with_hour_bucket(drop_incomplete(parse_page_events(records, keep))))


def encode_clean_records(clean: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(key, value) with value the flat JSON of the nine clean fields, nulls omitted."""
    value = F.to_json(F.struct(*[F.col(name) for name in CLEAN_RECORD_FIELDS]))
    return clean.select(*(keep if keep is not None else POSITION), "key", value.alias("value"))


# The eight fields read from a clean record, ids as text; its key field is ignored.
DECODED_FIELDS = {
    "page_id": id_text_at,
    "page_title": string_at,
    "user_name": string_at,
    "user_id": id_text_at,
    "is_bot": boolean_at,
    "domain": string_at,
    "created_at": string_at,
    "date_hour": string_at,
}


def decode_clean_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean-topic records as eight columns; nothing is filtered, repeats stay."""
    keep = keep if keep is not None else POSITION
    parsed = parse_once(records, valid_text(F.col("value")), "doc").select(*keep, "doc")
    return materialize(lift(parsed, "doc", [*DECODED_FIELDS]), keep, {
        name: read(F.col(name), "$") for name, read in DECODED_FIELDS.items()
    })


def parse_created_at(decoded: DataFrame) -> DataFrame:
    """Replace created_at text by its UTC timestamp (ms), keeping the text as created_text."""
    renamed = decoded.withColumnRenamed("created_at", "created_text")
    return materialize(renamed, [F.col(c) for c in renamed.columns], {
        "created_at": iso_timestamp(F.col("created_text"))
    })


def storable(decoded_with_time: DataFrame) -> Column:
    """A decoded record can be stored when its key fields are all present."""
    condition = F.lit(True)
    for name in STORABLE_FIELDS:
        condition = condition & F.col(name).isNotNull()
    return condition


def timed_events(events: DataFrame) -> DataFrame:
    """Complete raw events with created_at parsed to a UTC timestamp (null if not a time)."""
    complete = drop_incomplete(events)
    others = [F.col(c) for c in complete.columns if c != "created_at"]
    return materialize(complete, others, {"created_at": iso_timestamp(F.col("created_at"))})


def stored_page_rows(timed: DataFrame) -> DataFrame:
    """Timed events with a valid time as stored pages: ids as text, date_hour added."""
    return timed.where(F.col("created_at").isNotNull()).withColumns({
        "page_id": F.col("page_id").cast("string"),
        "user_id": F.col("user_id").cast("string"),
        "date_hour": hour_bucket(F.col("created_at")),
    })
