"""Scalar functions on hand-made values, including malformed ones."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from pagetide.functions.json_fields import parse_once
from pagetide.functions.keys import routing_key, user_hash, valid_text
from pagetide.functions.times import hour_bucket, iso_timestamp, normalize_hour, report_window

UTC = dt.timezone.utc

TIMES = [
    ("2026-03-02T00:27:33Z", dt.datetime(2026, 3, 2, 0, 27, 33)),
    ("2026-03-02T00:51:31.399Z", dt.datetime(2026, 3, 2, 0, 51, 31, 399000)),
    ("2026-03-02T00:51:31.3999Z", dt.datetime(2026, 3, 2, 0, 51, 31, 399000)),
    ("2026-03-02T00:51:31.1234567890Z", dt.datetime(2026, 3, 2, 0, 51, 31, 123000)),
    ("2026-03-02T00:51:31.123456789012+01:00", dt.datetime(2026, 3, 1, 23, 51, 31, 123000)),
    ("2026-03-02T06:50:44+02:00", dt.datetime(2026, 3, 2, 4, 50, 44)),
    ("2026-03-02T00:49:14-05:00", dt.datetime(2026, 3, 2, 5, 49, 14)),
    ("2026-03-02 12:33:35", dt.datetime(2026, 3, 2, 12, 33, 35)),
    ("2026-03-02T23:59:59.5", dt.datetime(2026, 3, 2, 23, 59, 59, 500000)),
    ("not-a-time", None), ("", None), ("yesterday", None), ("2024", None), ("2026-03-02", None),
    ("2026-13-45T99:00:00Z", None), ("0000-00-00T00:00:00Z", None), ("2026-02-30T00:00:00Z", None),
    ("2026-03-02T24:00:00Z", None), ("2026-03-02t00:49:14z", None), ("2026-03-02T00:49:14+0200", None),
    (" 2026-03-02T00:49:14Z", None), (None, None),
]


def test_iso_timestamps(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t STRING")
    got = [r.ts for r in df.select(iso_timestamp(F.col("t")).alias("ts")).collect()]
    assert got == [want for _, want in TIMES]


def test_common_times_are_cast_and_others_stay_as_strict(spark):
    texts = ["2026-03-02T00:00:57.1239Z", "2026-03-02T00:00:57Z\n", " 2026-03-02T00:00:57Z", "2026-02-30T00:00:57Z"]
    times = spark.createDataFrame([(t,) for t in texts], "t STRING").select(iso_timestamp(F.col("t")).alias("ts"))
    assert "cast(t" in times._jdf.queryExecution().optimizedPlan().toString()
    assert [r.ts for r in times.collect()] == [dt.datetime(2026, 3, 2, 0, 0, 57, 123000), None, None, None]


def test_hour_buckets(spark):
    df = spark.createDataFrame([("2026-03-02T06:50:44+02:00",), ("bad",)], "t STRING")
    got = [r.h for r in df.select(hour_bucket(iso_timestamp(F.col("t"))).alias("h")).collect()]
    assert got == ["2026-03-02-04", None]


def test_report_window_and_hour_bounds():
    start, end = report_window("2024-12-01 17:20:00")
    assert (start, end) == (dt.datetime(2024, 12, 1, 10, tzinfo=UTC), dt.datetime(2024, 12, 1, 16, tzinfo=UTC))
    assert normalize_hour("2026-3-1-5") == "2026-03-01-05"
    for bad in ["2026-03-01", "2026-13-01-05", "2026-03-01-24", " 2026-03-01-05", "x"]:
        with pytest.raises(ValueError):
            normalize_hour(bad)


# Made-up payloads covering each routing fallback.
PAYLOADS = [
    ('{"performer": {"user_id": 7}, "page_id": 1, "meta": {"id": "m"}}', "7", "user_id"),
    ('{"performer": {"user_id": 0}, "page_id": 12, "meta": {"id": "m"}}', "12", "page_id"),
    ('{"performer": {"user_id": false}, "page_id": "", "meta": {"id": "evt-3"}}', "evt-3", "meta_id"),
    ('{"performer": {"user_id": "42"}, "page_id": 1}', "42", "user_id"),
    ('{"performer": {"user_id": true}}', "True", "user_id"),
    ('{"page_id": 0, "meta": {"id": ""}}', None, "hash"),
    ('{"meta": {"domain": null}}', None, "hash"),
]


def test_routing_keys(spark):
    df = parse_once(spark.createDataFrame([(p,) for p, _, _ in PAYLOADS], "data STRING"), F.col("data"), "doc")
    key, source = routing_key(F.col("doc"), F.col("data"))
    rows = df.select("data", key.alias("key"), source.alias("source")).collect()
    for row, (payload, want_key, want_source) in zip(rows, PAYLOADS):
        expected = want_key or hashlib.sha256(payload.encode()).hexdigest()
        assert (row.key, row.source) == (expected, want_source)


def test_user_hash_and_text_repair(spark):
    df = spark.createDataFrame([(-5, bytearray(b"ok\xff"))], "u BIGINT, b BINARY")
    row = df.select(user_hash(F.col("u")).alias("h"), valid_text(F.col("b")).alias("t")).collect()[0]
    assert row.h == hashlib.sha256(b"-5").hexdigest()
    assert row.t == b"ok\xff".decode("utf-8", "replace")
