"""Topic jobs against their reference SQL, and replay against a plain decode."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from pagetide.plans import topic_jobs as q
from pagetide.plans import topic_sql as sql
from tests.compare import assert_same, norm, sort_key
from tests.conftest import duck

CASES = [
    ("parse_page_events", q.parse_page_events, sql.PARSE_PAGE_EVENTS_SQL),
    ("drop_incomplete_records", q.drop_incomplete_records, sql.DROP_INCOMPLETE_RECORDS_SQL),
    ("hour_buckets", q.hour_buckets, sql.HOUR_BUCKETS_SQL),
    ("user_hash_keys", q.user_hash_keys, sql.USER_HASH_KEYS_SQL),
    ("decode_clean_records", q.decode_clean_records, sql.DECODE_CLEAN_RECORDS_SQL),
    ("parse_created_at", q.parse_created_at, sql.PARSE_CREATED_AT_SQL),
    ("raw_topic_to_page_tables", q.raw_topic_to_page_tables, sql.RAW_TOPIC_TO_PAGE_TABLES_SQL),
    ("duplicate_deliveries", q.duplicate_deliveries, sql.DUPLICATE_DELIVERIES_SQL),
    ("late_records_by_hour", q.late_records_by_hour, sql.LATE_RECORDS_BY_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, request, folder, name, job, query):
    tables_dir = request.getfixturevalue(folder)
    assert_same(job(spark, tables_dir), duck(tables_dir), query.format())


@pytest.mark.parametrize("topic", ["input", "processed"])
def test_replay_decodes_every_record(spark, sf_dir, topic):
    raw = pq.read_table(os.path.join(sf_dir, f"{topic}_topic.parquet")).to_pylist()
    want = sorted(
        (
            (r["key"].decode("utf-8", "replace"), r["value"].decode("utf-8", "replace"),
             r["topic_partition"], r["topic_offset"], norm(r["log_time"]))
            for r in raw
        ),
        key=sort_key,
    )
    got = sorted((tuple(norm(v) for v in row) for row in q.topic_replay(spark, sf_dir, topic).collect()), key=sort_key)
    assert got == want


def test_encoded_records_round_trip(spark, sf_dir):
    import json

    encoded = {(r.topic_partition, r.topic_offset): r for r in q.encode_clean_records(spark, sf_dir).collect()}
    clean = {(r.topic_partition, r.topic_offset): r for r in q.clean_records(spark, sf_dir).collect()}
    assert encoded.keys() == clean.keys() and encoded
    order = ["page_id", "page_title", "user_name", "user_id", "is_bot", "domain", "created_at", "date_hour", "key"]
    for pos, row in encoded.items():
        value = json.loads(row.value)
        source = clean[pos].asDict()
        assert list(value) == [f for f in order if source[f] is not None]
        assert all(value[f] == source[f] for f in value)
        assert row.key == source["key"]
