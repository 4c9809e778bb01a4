"""Repairs of rejected feed frames whose missing or mistyped fields stand elsewhere in the frame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.json_fields import is_object, materialize, string_at
from pagetide.functions.keys import user_hash
from pagetide.functions.times import hour_bucket
from pagetide.operators.clean import REQUIRED_FIELDS


def _non_empty(text: Column) -> Column:
    return F.when(text != "", text)


def _digits(text: Column) -> Column:
    """The number that a text of ASCII digits states, if it fits 64 bits."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def _after_scheme(uri: Column) -> Column:
    """What follows the first '://'."""
    start = F.instr(uri, "://")
    return F.when(start > 0, F.substr(uri, start + 3))


def _host(uri: Column) -> Column:
    rest = _after_scheme(uri)
    return F.when(F.instr(rest, "/") > 0, _non_empty(F.substring_index(rest, "/", 1)))


def _title(uri: Column) -> Column:
    """The decoded text after the '/w/' that directly follows the host; null if an escape or its UTF-8 is malformed."""
    rest = _after_scheme(uri)
    path = F.substr(rest, F.instr(rest, "/"))
    raw = F.when((F.instr(rest, "/") > 0) & path.startswith("/w/"), F.substr(path, F.lit(4)))
    text = F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))
    # bytes that aren't UTF-8 decode to replacement characters that the address doesn't hold
    sound = F.regexp_count(text, F.lit("\ufffd")) <= F.regexp_count(raw, F.lit("(?i)%EF%BF%BD|\ufffd"))
    return F.when(~raw.rlike("%(?![0-9A-Fa-f]{2})") & sound, _non_empty(text))


def repaired_frames(checks: DataFrame) -> DataFrame:
    """Checked frames with repaired fields, ``repairs`` (the names of repaired fields) and ``recovered``.

    ``recovered`` is true for rejected frames that pass every check once repaired:
    ids sent as text become numbers, and the domain and title are read from the
    page's address.  Frames without a meta object are left as they are.
    """
    doc, uri = F.col("doc"), string_at(F.col("doc"), "$.meta.uri")
    usable = F.col("is_json_object") & is_object(doc, "$.meta")
    found = {
        "domain": _host(uri), "page_id": _digits(string_at(doc, "$.page_id")), "page_title": _title(uri),
        "user_id": _digits(string_at(doc, "$.performer.user_id")),
    }
    others = [F.col(c) for c in checks.columns if c not in ("doc", "data")]
    read = materialize(checks, others, {
        f"_{name}": F.when(usable & F.col(name).isNull(), value) for name, value in found.items()})
    repairs = F.filter(F.array(*(F.when(F.col(f"_{name}").isNotNull(), name) for name in found)), lambda name: name.isNotNull())
    fixed = read.withColumn("repairs", repairs).withColumns({name: F.coalesce(name, f"_{name}") for name in found})
    complete = reduce(Column.__and__, (F.col(name).isNotNull() for name in REQUIRED_FIELDS))
    passes = F.col("is_message") & F.col("is_json_object") & F.col("performer_ok") & complete & F.col("valid_time")
    return fixed.withColumn("recovered", passes & (F.size("repairs") > 0)).drop(*(f"_{name}" for name in found))


def recovered_records(repaired: DataFrame) -> DataFrame:
    """The recovered frames as clean records, with their seq and repairs."""
    return repaired.where("recovered").select(
        "seq", "page_id", "page_title", "user_name", "user_id", "is_bot", "domain", "created_at",
        hour_bucket(F.col("created_ts")).alias("date_hour"), user_hash(F.col("user_id")).alias("key"), "repairs")
