"""Packs tokenised documents into fixed training windows with little padding.

Every document becomes its token ids plus one end id.  Documents longer than a
window are first cut into full windows; what remains of each document is placed
by best-fit decreasing: longest piece first, into the open window it fills most
tightly.  A segment tree over remaining capacities finds that window.

Packing happens inside the task that tokenises, block by block, so no text or
token crosses the network and a lost task only repeats its own input split.
Each block leaves at most a few windows part-filled.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.llm.texts import utf8
from pagetide.session import table_path

WINDOW = 2048
END_ID = 1
BLOCK_TOKENS = 12_000_000  # tokens packed together; 48 MB of ids
CACHED_WORDS = 1_000_000  # words whose ids a worker remembers; about 200 MB
SYMBOLS = "!#$%&()*+,-./:;=?@[]^_`{}~"  # ASCII symbols that never start a contraction or a special token


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree that finds the tightest one that fits."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.used = bytearray(2 * self.leaves)  # 1: some window below this node is open
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, capacity: int, window_id: int) -> None:
        self.open[capacity].append(window_id)
        node = capacity + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes the window with the least capacity of at least ``length``; (capacity, id), or None."""
        node = length + self.leaves
        if not self.used[node]:
            while node > 1 and (node & 1 or not self.used[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.used[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        window_id = self.open[capacity].pop()
        if not self.open[capacity]:
            self.used[node] = 0
            node >>= 1
            while node and not (self.used[2 * node] or self.used[2 * node + 1]):
                self.used[node] = 0
                node >>= 1
        return capacity, window_id


def best_fit_decreasing(lengths: list[int], window: int, first_id: int = 0) -> tuple[list[int], list[int], int]:
    """Window id and offset of each piece (1 to ``window`` long), and the next free window id."""
    windows, free = OpenWindows(window), first_id
    ids, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = windows.take(lengths[i])
        if found is None:
            found = (window, free)
            free += 1
        capacity, ids[i] = found
        offsets[i] = window - capacity
        if capacity > lengths[i]:
            windows.add(capacity - lengths[i], ids[i])
    return ids, offsets, free


class WordEncoder:
    """Token ids of a text as little-endian 32-bit integers.

    The vocabulary's pre-tokeniser never joins text across white space, so each
    word is encoded once and remembered; the ids equal those of the whole text.
    Words made of letters alone, nearly all of a corpus, are merged by the
    vocabulary's ranks as plain bytes, several times faster than through the
    tokeniser, which encodes everything else.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[bytes, bytes] = {}
        # Vocabulary files write each byte as a printable character: itself where it is
        # printable, else the next character from 256 on.  A NUL stands for the word end.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            body = token.removesuffix("</w>")
            if body and not token.startswith("<|"):
                ranks[bytes(byte_of[c] for c in body) + b"\0" * (body != token)] = rank
        self.ranked = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        lower = text.lower() if text.isascii() else self.tokenizer.normalizer.normalize_str(text)
        body = lower.rstrip(SYMBOLS)
        if not body.isalpha():
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        elif len(body) < len(lower):  # the pre-tokeniser splits symbols from letters
            return self._known(body.encode()) + self._known(lower[len(body):].encode())
        else:
            ids = self.ranked.encode_ordinary(lower + "\0")
        return array("I", ids).tobytes()

    def _known(self, word: bytes) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = self.known[word] = self._word(word)
        return found

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        return b"".join(map(self._known, text.split()))


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker, kept between its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_file)


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = WINDOW,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per packed piece: the document's id, start, length, ids, doc_tokens, sequence_id, offset.

    ``start`` counts the document's ids before the piece; ``ids`` holds the
    piece's ids as little-endian 32-bit integers; ``offset`` is the piece's
    place in its sequence, gapless from 0.  A null or empty text is the end id
    alone.  Repeated rows are packed once each; null identifiers are kept;
    other columns are ignored; an empty table gives no pieces.
    """
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()),
    ])
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        next_id = TaskContext.get().partitionId() << 36
        id_type = None
        rows: list[tuple] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, rows, held
            sequence, offset, next_id = best_fit_decreasing([len(r[2]) // 4 for r in rows], window, next_id)
            for at in range(0, len(rows), 5000):
                part = rows[at:at + 5000]
                doc, start, ids, total = zip(*part, strict=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc, id_type), pa.array(start, pa.int64()),
                    pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array(total, pa.int64()), pa.array(sequence[at:at + 5000], pa.int64()),
                    pa.array(offset[at:at + 5000], pa.int64()),
                ], names=schema.names)
            rows, held = [], 0

        for batch in batches:
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                ids = encoder.encode(text or b"") + end
                total = len(ids) // 4
                rows.extend((doc, at, ids[4 * at:4 * (at + window)], total) for at in range(0, total, window))
                held += total
                if held >= block_tokens:
                    yield from flush()
        if rows:
            yield from flush()

    return docs.select(id_col, text_col).mapInArrow(packed, schema)


def default_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document packed into windows of 2,048 tokens; each piece's ids as a CRC-32 digest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    pieces = pack(docs, tokenizer_file or default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
