"""Exact deduplication: every distinct text belongs to its row with the smallest identifier.

Texts are equal when identical after each run of ASCII white space becomes one
space.  Two passes of compressed radix tries find the owners:

1. Where documents are read, a trie merges the copies a task meets, so a text
   copied a million times leaves each task once and never piles up anywhere.
2. Partitions by length and content hash insert the full byte strings.  Their
   rows come sorted by that key, so once a trie outgrows its memory every
   subtree but the current one is final and leaves it.

Each document then finds its text's owner by SHA-256; adaptive execution splits
that join where one text holds a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.llm.texts import utf8
from pagetide.session import table_path

TRIE_BYTES = 64_000_000  # text a task's trie holds before finished strings leave it
WHITE = b" \t\n\x0b\x0c\r"


def squeeze(text: bytes | None) -> bytes:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    if not text:
        return b""
    words = text.split()  # splits at exactly the six white-space bytes
    if not words:
        return b" "
    return b" " * (text[0] in WHITE) + b" ".join(words) + b" " * (text[-1] in WHITE)


def smaller(a: object, b: object) -> object:
    """The smaller identifier; null only if both are."""
    return b if a is None else a if b is None or a <= b else b


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by bisection over slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Node:
    """A trie node: the bytes on the edge to it, children by first byte, and the string's owner and copies."""

    __slots__ = ("children", "copies", "edge", "owner")

    def __init__(self, edge: bytes, owner: object = None, copies: int = 0):
        self.edge, self.owner, self.copies = edge, owner, copies
        self.children: dict[int, Node] = {}


class PatriciaTrie:
    """Distinct byte strings with their smallest identifier and number of copies."""

    def __init__(self) -> None:
        self.root, self.held = Node(b""), 0

    def insert(self, text: bytes, owner: object, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = Node(text[at:], owner, copies)
                self.held += len(text) - at + 200
                return
            if not text.startswith(child.edge, at):
                cut = shared_prefix(child.edge, text[at:at + len(child.edge)])
                fork = Node(child.edge[:cut])
                fork.children[child.edge[cut]] = child
                child.edge = child.edge[cut:]
                node.children[text[at]] = child = fork
            node, at = child, at + len(child.edge)
        node.owner = smaller(node.owner, owner) if node.copies else owner
        node.copies += copies

    def take(self) -> Iterator[tuple[bytes, object, int]]:
        """Removes and returns each string with its owner and copies."""
        stack = [(self.root, b"")]
        self.root, self.held = Node(b""), 0
        while stack:
            node, prefix = stack.pop()
            text = prefix + node.edge
            if node.copies:
                yield text, node.owner, node.copies
            stack.extend((child, text) for child in node.children.values())


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: digest (SHA-256), keep_id (smallest identifier), group_size (rows)."""
    id_type = docs.schema[id_col].dataType
    merged = T.StructType([
        T.StructField("length", T.LongType()), T.StructField("digest", T.BinaryType()),
        T.StructField("text", T.BinaryType()), T.StructField("keep_id", id_type), T.StructField("copies", T.LongType()),
    ])
    owned = T.StructType([
        T.StructField("digest", T.BinaryType()), T.StructField("keep_id", id_type),
        T.StructField("group_size", T.LongType()),
    ])

    def chunks(trie: PatriciaTrie, arrow_id: pa.DataType, texts: bool) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            text, owner, copies = zip(*rows, strict=True)
            digest = pa.array([sha256(t).digest() for t in text], pa.binary())
            ids, counts = pa.array(owner, arrow_id), pa.array(copies, pa.int64())
            if not texts:
                return pa.RecordBatch.from_arrays([digest, ids, counts], names=owned.names)
            lengths = pa.array(list(map(len, text)), pa.int64())
            return pa.RecordBatch.from_arrays(
                [lengths, digest, pa.array(text, pa.binary()), ids, counts], names=merged.names
            )

        for row in trie.take():
            rows.append(row)
            size += len(row[0])
            if size > 8_000_000 or len(rows) == 10_000:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, arrow_id = PatriciaTrie(), None
        for batch in batches:
            arrow_id = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                trie.insert(squeeze(text), doc)
                if trie.held > TRIE_BYTES:
                    yield from chunks(trie, arrow_id, texts=True)
        yield from chunks(trie, arrow_id, texts=True)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, arrow_id, last = PatriciaTrie(), None, None
        for batch in batches:
            arrow_id = batch.column(3).type
            for length, digest, text, owner, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if trie.held > TRIE_BYTES and (length, digest) != last:
                    yield from chunks(trie, arrow_id, texts=False)
                trie.insert(text, owner, copies)
                last = (length, digest)
        yield from chunks(trie, arrow_id, texts=False)

    distinct = docs.select(id_col, text_col).mapInArrow(merge_copies, merged)
    return distinct.repartition("length", "digest").sortWithinPartitions("length", "digest").mapInArrow(own, owned)


def with_digests(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one more column, _digest: the SHA-256 by which texts are equal."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sha256(squeeze(t)).digest() for t in utf8(batch.column(text_col))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], names=[*batch.schema.names, "_digest"])

    return docs.mapInArrow(add, T.StructType([*docs.schema, T.StructField("_digest", T.BinaryType())]))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its identifier, keep_id, group_size, kept and text_sha256 (hex).

    Exactly one row of each text is kept, also where rows repeat an identifier
    with its text.  Null texts equal empty ones.  Null identifiers own a text
    only if all of its rows have none.  Other columns are ignored; an empty
    table gives no rows.
    """
    owners = text_owners(docs, id_col, text_col).withColumnRenamed("digest", "_digest")
    # repeated rows are counted where they are read and written out again at the end, so they never pile up
    rows = with_digests(docs.select(id_col, text_col), text_col).groupBy(id_col, "_digest").agg(F.count("*").alias("_rows"))
    copies = rows.join(owners, "_digest").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_rows")))
    return copies.select(
        id_col, "keep_id", "group_size", (F.col("keep_id").eqNullSafe(F.col(id_col)) & (F.col("_copy") == 1)).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"),
    )


def owning_rows(rows: pa.RecordBatch, id_col: str, text_col: str) -> tuple[pa.RecordBatch, list[int], list[bytes]]:
    """The row with the smallest identifier of each text, in order, with lengths and SHA-256 digests of the texts."""
    trie, texts = PatriciaTrie(), [squeeze(t) for t in utf8(rows.column(text_col))]
    for i, (doc, text) in enumerate(zip(rows.column(id_col).to_pylist(), texts, strict=True)):
        trie.insert(text, (doc is None, doc, i))
    kept = sorted(owner[2] for _, owner, _ in trie.take())
    return rows.take(pa.array(kept, pa.int64())), [len(texts[i]) for i in kept], [sha256(texts[i]).digest() for i in kept]


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` per text, columns unchanged: one with the smallest identifier.

    Whole rows are shuffled once, without the copies that a task has met.
    """
    columns, keys = docs.columns, [T.StructField("_length", T.LongType()), T.StructField("_digest", T.BinaryType())]

    def merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, digests = owning_rows(batch, id_col, text_col)
            keyed = [*rows.columns, pa.array(lengths, pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(keyed, names=[*rows.schema.names, "_length", "_digest"])

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # rows of the last digest, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, _, digests = owning_rows(batch if held is None else pa.concat_batches([held, batch]), id_col, text_col)
            last = digests.index(digests[-1])
            yield rows.slice(0, last).select(columns)
            held = rows.take(pa.array(range(last, len(digests)), pa.int64()))
        if held is not None:
            yield held.select(columns)

    distinct = docs.mapInArrow(merge_copies, T.StructType([*docs.schema, *keys]))
    return distinct.repartition("_length", "_digest").sortWithinPartitions("_length", "_digest").mapInArrow(own, docs.schema)


def document_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the row that keeps its text."""
    return exact_duplicates(spark.read.parquet(table_path(tables_dir, "documents")))
