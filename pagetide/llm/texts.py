"""Small helpers for text columns inside Arrow tasks."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.session import new_run_dir


def utf8(column: pa.Array) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def keep_rows(docs: DataFrame, chosen: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs``, columns unchanged, whose identifier (null included) is in ``chosen``."""
    keys = chosen.select(F.col(id_col).alias("_chosen_id"))
    return docs.join(keys, docs[id_col].eqNullSafe(keys["_chosen_id"]), "left_semi")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder; lost executors lose nothing of it."""
    path = f"{new_run_dir(df.sparkSession, job)}/{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
