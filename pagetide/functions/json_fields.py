"""Typed reads of JSON payloads through Spark's VARIANT type.

A payload is parsed once into a variant; fields are then read by path with
their JSON type checked, so that a quoted page id does not pass as a number
and a number does not pass as a title.  A missing field, a JSON null and a
value of another JSON type all read as SQL null.  Text that is not JSON reads
as null throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER_TYPES = ("BIGINT", "DOUBLE")


def parse_once(df: DataFrame, text: Column, name: str = "doc") -> DataFrame:
    """Add the parsed variant of ``text`` as column ``name``, evaluated once.

    Filters on fields read from a parsed column are pushed below the
    projection that parses it, which would parse the text again for every
    predicate.  A generator is a barrier to that rewrite, so parsing through
    ``inline(array(struct(...)))`` keeps one parse per row.

    The parser stops after the first JSON value, so the text is parsed as the
    first element of an array that must go on with an end mark and nothing else;
    text with anything after its value reads as null.  The mark is the text's own
    hash, which the text can't hold.
    """
    mark = F.sha2(text, 256)
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    parsed = df.select("*", F.inline(F.array(F.struct(framed.alias("_framed"), mark.alias("_mark")))))
    ends = F.try_variant_get("_framed", "$[1]", "string") == F.col("_mark")
    whole = ends & F.try_variant_get("_framed", "$[2]", "variant").isNull()
    value = F.when(whole, F.try_variant_get("_framed", "$[0]", "variant"))
    return parsed.select(*df.columns, F.inline(F.array(F.struct(value.alias(name)))))


def materialize(df: DataFrame, keep: list, columns: dict[str, Column]) -> DataFrame:
    """``keep`` plus ``columns``, each computed once per row behind a generator.

    Filters on derived columns are otherwise rewritten into their defining
    expressions, so a field read (or a time parse) would run once per
    predicate that mentions it.
    """
    derived = F.struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(*keep, F.inline(F.array(derived)))


def node(doc: Column, path: str) -> Column:
    """The variant at ``path``: SQL null when absent, a variant null for JSON null."""
    return F.try_variant_get(doc, path, "variant")


def json_type(doc: Column, path: str) -> Column:
    """JSON type name of the value at path ('BIGINT', 'STRING', 'OBJECT<..>', 'VOID', ...)."""
    return F.schema_of_variant(node(doc, path))


def lift(df: DataFrame, doc: str, names: list[str]) -> DataFrame:
    """Replace the object ``doc`` by its top-level fields ``names``, each a variant, found in one pass."""
    fields = F.try_variant_get(doc, "$", f"struct<{', '.join(f'{name}: variant' for name in names)}>")
    return df.select(*(c for c in df.columns if c != doc), F.inline(F.array(fields)))


def has_key(doc: Column, path: str) -> Column:
    """True when the path exists, even if its value is JSON null."""
    return node(doc, path).isNotNull()


def is_object(doc: Column, path: str) -> Column:
    """True when the value at path is a JSON object (possibly empty)."""
    return F.try_variant_get(doc, path, "map<string,variant>").isNotNull()


def long_at(doc: Column, path: str) -> Column:
    """A JSON integer that fits in 64 bits; null for strings, fractions or anything else."""
    return F.when(json_type(doc, path) == "BIGINT", F.try_variant_get(doc, path, "bigint"))


def string_at(doc: Column, path: str) -> Column:
    """A JSON string; null for numbers, booleans, objects and nulls."""
    return F.when(json_type(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def boolean_at(doc: Column, path: str) -> Column:
    """A JSON boolean; null for anything else."""
    return F.when(json_type(doc, path) == "BOOLEAN", F.try_variant_get(doc, path, "boolean"))


def id_text_at(doc: Column, path: str) -> Column:
    """An id as text: the content of a JSON string or the digits of a JSON number."""
    kind = json_type(doc, path)
    is_number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
    return F.when((kind == "STRING") | is_number, F.try_variant_get(doc, path, "string"))
