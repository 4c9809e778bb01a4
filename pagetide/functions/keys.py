"""Message keys: the producer's routing key and the clean topic's user hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagetide.functions.json_fields import json_type


def _truthy_text(doc: Column, path: str) -> Column:
    """Text of a truthy JSON value, or null when it is absent or falsy.

    Null, 0, false and the empty string are falsy.  Integers become decimal
    text, strings stay as they are and true becomes 'True', as a Python
    producer would print them.  Arrays and objects are not used as keys.
    """
    kind = json_type(doc, path)
    text = F.try_variant_get(doc, path, "string")
    numeric = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    number_value = F.try_variant_get(doc, path, "double")
    return (
        F.when((kind == "STRING") & (text != ""), text)
        .when(numeric & (number_value != 0), text)
        .when((kind == "BOOLEAN") & F.try_variant_get(doc, path, "boolean"), F.lit("True"))
    )


# Where the routing key comes from, in order of preference.
ROUTING_FIELDS = [("user_id", "$.performer.user_id"), ("page_id", "$.page_id"), ("meta_id", "$.meta.id")]


def routing_key(doc: Column, raw_text: Column) -> tuple[Column, Column]:
    """(key, source) of an admitted event.

    The key is the first truthy of performer.user_id, page_id and meta.id; when
    none is truthy it is the SHA-256 of the payload, so replays of the same
    frame route the same way.
    """
    candidates = [(name, _truthy_text(doc, path)) for name, path in ROUTING_FIELDS]
    key = F.coalesce(*[value for _, value in candidates], F.sha2(raw_text, 256))
    source = F.lit("hash")
    for name, value in reversed(candidates):
        source = F.when(value.isNotNull(), F.lit(name)).otherwise(source)
    return key, source


def user_hash(user_id: Column) -> Column:
    """Lower-case hex SHA-256 of the decimal text of a user id."""
    return F.sha2(user_id.cast("string"), 256)


def valid_text(binary: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))

