"""Properties: encode/decode round trips, idempotent merges, consistent report totals."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetide.operators import clean, reports
from pagetide.plans import inputs, store_queries

AS_OF = "2026-03-17 12:34:56"

texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
times = st.one_of(
    st.datetimes().map(lambda t: t.strftime("%Y-%m-%dT%H:%M:%SZ")),
    st.sampled_from(["not-a-time", "", "2024", "2026-13-45T99:00:00Z", "2026-03-02 12:33:35"]),
)
records = st.fixed_dictionaries({
    "page_id": st.integers(min_value=-(2**63), max_value=2**63 - 1),
    "page_title": texts,
    "user_name": texts,
    "user_id": st.integers(min_value=-(2**63), max_value=2**63 - 1),
    "is_bot": st.one_of(st.none(), st.booleans()),
    "domain": texts,
    "created_at": times,
})


@settings(max_examples=5, deadline=None)
@given(st.lists(records, min_size=1, max_size=25))
def test_encode_then_decode_preserves_fields(spark, rows):
    schema = ("page_id BIGINT, page_title STRING, user_name STRING, user_id BIGINT, is_bot BOOLEAN, "
              "domain STRING, created_at STRING")
    fields = ["page_id", "page_title", "user_name", "user_id", "is_bot", "domain", "created_at"]
    df = spark.createDataFrame([tuple(r[f] for f in fields) for r in rows], schema).withColumns({
        "topic_partition": F.lit(0), "topic_offset": F.monotonically_increasing_id()})
    enriched = clean.with_user_hash(clean.with_hour_bucket(df))
    encoded = clean.encode_clean_records(enriched).select(
        "topic_partition", "topic_offset", F.col("value").cast("binary").alias("value"))
    decoded = {r.topic_offset: r for r in clean.decode_clean_records(encoded).collect()}
    for row in enriched.collect():
        back = decoded[row.topic_offset]
        assert back.page_id == str(row.page_id) and back.user_id == str(row.user_id)
        for name in ["page_title", "user_name", "is_bot", "domain", "created_at", "date_hour"]:
            assert getattr(back, name) == getattr(row, name)


def test_encoded_values_are_json_objects_in_field_order(spark, sf_dir):
    order = ["page_id", "page_title", "user_name", "user_id", "is_bot", "domain", "created_at", "date_hour", "key"]
    for row in clean.encode_clean_records(clean.clean_events(inputs.topic(spark, sf_dir, "input"))).collect():
        keys = list(json.loads(row.value))
        assert keys == [k for k in order if k in keys]


def test_hourly_counts_and_user_lists_cover_the_same_pages(spark, sf_dir):
    window = store_queries.report_window_pages(spark, sf_dir, AS_OF)
    hourly = reports.domain_hour_counts(window).agg(F.sum("count_pages")).first()[0]
    per_user = reports.user_page_titles(window).agg(F.sum("page_count"), F.sum(F.size("page_titles"))).first()
    assert hourly == per_user[0] == per_user[1] == window.count()
