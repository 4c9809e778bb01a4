"""Comparing Spark results with DuckDB results, row by row."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(value):
    """A plain, orderable Python value for either engine's output."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(sorted((k, norm(v)) for k, v in value.asDict(recursive=False).items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, repr(type(v)), v if v is not None else 0) for v in row)


def spark_rows(df):
    return [tuple(norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same(df, con, sql, ordered: bool = False):
    got, want = spark_rows(df), duck_rows(con, sql)
    if not ordered:
        got, want = sorted(got, key=sort_key), sorted(want, key=sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n spark: {g}\n duck:  {w}"
