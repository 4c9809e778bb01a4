"""Event-time parsing, hour buckets and report-window bounds.

Event times arrive as text.  Only ISO-8601 date-times count: a 'T' or a space
between date and time, an optional fraction, and a zone that is 'Z', +hh:mm or
-hh:mm (no zone means UTC).  Anything else, such as 'not-a-time', '', '2024' or
an impossible date, parses to null and never raises.
"""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATETIME_REGEX = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE_REGEX = r"(Z|[+-]\d{2}:\d{2})$"
_LONG_FRACTION_REGEX = r"(\.\d{9})\d+"
_COMMON_REGEX = r"^[12]\d{3}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z\z"
_PARSE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"

HOUR_BUCKET_FORMAT = "yyyy-MM-dd-HH"
BOUND_FORMAT = "%Y-%m-%d %H:%M:%S"


def iso_timestamp(text: Column) -> Column:
    """UTC timestamp of ISO-8601 text, truncated to milliseconds; null otherwise.

    A cast reads the common form much faster than a pattern does, but it also
    takes forms that don't count, so all other text goes by the pattern.
    """
    shaped = text.rlike(ISO_DATETIME_REGEX)
    with_t = F.translate(text, " ", "T")
    # Longer than 'yyyy-MM-ddTHH:mm:ss.fffffffff' (29 characters): may hold more
    # fraction digits than the parser reads, so keep the first nine.
    nine_digits = F.when(
        F.length(with_t) > 29, F.regexp_replace(with_t, _LONG_FRACTION_REGEX, "$1")
    ).otherwise(with_t)
    zoned = F.when(nine_digits.rlike(_HAS_ZONE_REGEX), nine_digits).otherwise(
        F.concat(nine_digits, F.lit("Z"))
    )
    parsed = F.try_to_timestamp(zoned, F.lit(_PARSE_PATTERN))
    common = F.when(text.rlike(_COMMON_REGEX), text.try_cast("timestamp"))
    return F.date_trunc("millisecond", F.coalesce(common, F.when(shaped, parsed)))


def hour_bucket(ts: Column) -> Column:
    """'yyyy-MM-dd-HH' of a timestamp in the (UTC) session zone."""
    return F.date_format(ts, HOUR_BUCKET_FORMAT)


def is_hour_bucket(text: Column) -> Column:
    """True when text is a real hour in 'yyyy-MM-dd-HH' form."""
    parsed = F.try_to_timestamp(text, F.lit(HOUR_BUCKET_FORMAT))
    return text.rlike(r"^\d{4}-\d{2}-\d{2}-\d{2}$") & parsed.isNotNull()


def hour_bucket_start(text: Column) -> Column:
    """Start of a 'yyyy-MM-dd-HH' hour as a timestamp, null if not one."""
    return F.when(is_hour_bucket(text), F.try_to_timestamp(text, F.lit(HOUR_BUCKET_FORMAT)))


def to_utc(value) -> datetime:
    """An as_of value (datetime, or 'yyyy-MM-dd HH:mm:ss' text) as an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def report_window(as_of) -> tuple[datetime, datetime]:
    """[H-7h, H-1h) with H the as_of floored to the UTC hour.

    The hour just before H is left out, so a report never covers an hour that
    may still be receiving events.
    """
    hour = to_utc(as_of).replace(minute=0, second=0, microsecond=0)
    return hour - timedelta(hours=7), hour - timedelta(hours=1)


def format_bound(moment: datetime) -> str:
    """Window bound as 'yyyy-MM-dd HH:mm:ss' UTC text."""
    return to_utc(moment).strftime(BOUND_FORMAT)


_HOUR_PARAM = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})-(\d{1,2})$")


def normalize_hour(text: str) -> str:
    """'yyyy-M-d-H' with or without zero padding, as 'yyyy-MM-dd-HH'.

    Raises ValueError for anything that is not a real hour.
    """
    match = _HOUR_PARAM.match(text or "")
    if not match:
        raise ValueError(f"not an hour bucket: {text!r}")
    year, month, day, hour = (int(part) for part in match.groups())
    return datetime(year, month, day, hour).strftime("%Y-%m-%d-%H")
