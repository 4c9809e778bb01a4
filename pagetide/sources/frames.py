"""Recorded frames of the live event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.schemas import FEED_FRAME_SCHEMA
from pagetide.sources.files import read_table, stream_table


def read_feed_frames(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """All recorded frames (pings, errors and malformed payloads included)."""
    if streaming:
        return stream_table(spark, path, FEED_FRAME_SCHEMA)
    return read_table(spark, path, FEED_FRAME_SCHEMA)
