"""Producer steps: keep message frames, admit page-creation events, route them.

An event is admitted when its payload is a JSON object whose ``meta`` is an
object holding the key ``domain`` (a null value passes, a missing key does
not) and whose ``performer`` is absent or an object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.json_fields import has_key, is_object, node, parse_once
from pagetide.functions.keys import routing_key


def message_frames(frames: DataFrame) -> DataFrame:
    """Frames of type 'message' exactly; pings, errors and other types go."""
    return frames.where(F.col("event") == "message")


def has_domain_key(doc: Column) -> Column:
    """meta is an object that holds the key domain, whatever its value."""
    return F.coalesce(has_key(doc, "$.meta.domain"), F.lit(False))


def has_usable_performer(doc: Column) -> Column:
    """performer is absent, or is a JSON object (null, lists and scalars fail)."""
    return F.coalesce(node(doc, "$.performer").isNull() | is_object(doc, "$.performer"), F.lit(False))


def is_admitted(doc: Column) -> Column:
    """The producer's admission rule on a parsed payload."""
    return has_domain_key(doc) & has_usable_performer(doc) & doc.isNotNull()


def parsed_messages(frames: DataFrame) -> DataFrame:
    """Message frames with their payload parsed once into column ``doc``."""
    return parse_once(message_frames(frames), F.col("data"), "doc")


def admitted_events(frames: DataFrame) -> DataFrame:
    """Admitted message frames, all columns kept, plus the parsed ``doc``."""
    return parsed_messages(frames).where(is_admitted(F.col("doc")))


def admit_events(frames: DataFrame) -> DataFrame:
    """(seq, data) of admitted frames; a repeated payload stays repeated."""
    return admitted_events(frames).select("seq", "data")


def with_routing_key(admitted: DataFrame) -> DataFrame:
    """Add ``key`` and its ``source`` ('user_id', 'page_id', 'meta_id' or 'hash')."""
    key, source = routing_key(F.col("doc"), F.col("data"))
    return admitted.withColumns({"key": key, "source": source})


def routing_keys(frames: DataFrame) -> DataFrame:
    """(seq, key, source) of every admitted frame."""
    return with_routing_key(admitted_events(frames)).select("seq", "key", "source")


def raw_topic_records(frames: DataFrame) -> DataFrame:
    """What the producer publishes: the unchanged payload as value, its key, and when and in which order it arrived."""
    return with_routing_key(admitted_events(frames)).select(
        "seq", "received_at", "key", F.col("data").alias("value")
    )
