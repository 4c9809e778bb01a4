"""Turns raw documents into packed training windows, one Parquet table per stage.

Each stage takes (spark, docs, tables_dir) and works on everything the stage
before it kept.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm import exact_dedup, langid, mixing, near_dups, packing
from pagetide.llm.texts import keep_rows
from pagetide.session import new_run_dir, table_path


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that read like no language of the corpus, and those without a letter."""
    return langid.in_known_language(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one row of each text, with the text's smallest identifier."""
    return exact_dedup.distinct_documents(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest identifier of each group of near copies."""
    groups = near_dups.near_duplicates(docs)
    return keep_rows(docs, groups.filter(F.col("component_id").eqNullSafe(F.col("doc_id"))))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Samples documents so that sources, languages and topics get their target shares of tokens."""
    return mixing.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all remaining documents, packed into training windows."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language_id", known_language),
    ("exact_dedup", distinct_texts),
    ("near_duplicates", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read back."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    folder = new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
