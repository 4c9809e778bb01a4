"""Every schema and key of the pipeline, declared once.

Inputs are read with these schemas rather than inferred, so an empty or odd
file still loads with the right types.
"""

from __future__ import annotations

# Recorded frames of the live event feed.  seq orders arrival.
FEED_FRAME_SCHEMA = (
    "seq BIGINT, received_at TIMESTAMP, event STRING, frame_id STRING, data STRING"
)

# A topic as a stream source delivers it; (topic_partition, topic_offset)
# identifies a record, and larger (log_time, topic_partition, topic_offset)
# means later arrival.
TOPIC_SCHEMA = (
    "key BINARY, value BINARY, topic_partition INT, topic_offset BIGINT, log_time TIMESTAMP"
)
TOPIC_ARRIVAL = ["log_time", "topic_partition", "topic_offset"]

# Write log of the hour-keyed page table; the highest write_seq per key is
# the stored row.
PAGE_STORE_SCHEMA = (
    "write_seq BIGINT, date_hour STRING, user_id STRING, user_name STRING, page_id STRING, "
    "domain STRING, page_title STRING, created_at TIMESTAMP, is_bot BOOLEAN"
)
STORED_PAGE_COLUMNS = [
    "date_hour", "user_id", "user_name", "page_id", "domain", "page_title", "created_at", "is_bot",
]

REPORT_RUNS_SCHEMA = "run_id BIGINT, as_of TIMESTAMP, trigger STRING, note STRING"

# The six columns every page table holds.
PAGE_COLUMNS = ["page_id", "user_id", "user_name", "domain", "page_title", "created_at"]

# The four page tables: one access path each, keyed as the store keys them.
PAGE_TABLE_KEYS = {
    "pages_by_id": ["page_id"],
    "pages_by_user": ["user_id", "created_at", "page_id"],
    "pages_by_domain": ["domain", "created_at", "page_id"],
    "pages_by_time": ["date_hour", "user_id", "created_at", "page_id"],
}
PAGE_TIME_KEY = PAGE_TABLE_KEYS["pages_by_time"]

# Rows of all four tables in one frame, for inspection and comparison.
PAGE_TABLES_LONG_COLUMNS = [
    "table_name", "page_id", "user_id", "user_name", "domain", "page_title",
    "created_at", "date_hour", "is_bot",
]

# Fields of a clean record, in the order the clean topic carries them.
CLEAN_RECORD_FIELDS = [
    "page_id", "page_title", "user_name", "user_id", "is_bot", "domain",
    "created_at", "date_hour", "key",
]

# Columns of the combined report frame.
REPORT_COLUMNS = [
    "report", "time_start", "time_end", "date_hour", "domain", "user_id",
    "user_name", "page_titles", "count",
]
