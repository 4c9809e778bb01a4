"""Reorders documents so that a left-to-right model learns to fill in a missing middle.

A text is cut twice between units (words of A-Z letters, and single other
characters) and written as ``<P>prefix<S>suffix<M>middle``, or with the suffix
first.  To count units, texts are chunked where a rolling hash of their last
bytes is small, so texts that share a passage share its chunks.  Each distinct
chunk is summarised once: its characters, its units, and whether it starts and
ends inside a word.  Adding up summaries tells which chunk holds a cut, and
only that chunk is searched.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.texts import utf8
from pagetide.session import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

CHUNK_BYTES = 512  # mean chunk length
CACHE_BYTES = 64_000_000  # chunks remembered by a task; a full cache starts anew
SEGMENT = 1_000_000  # bytes hashed at a time

_GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)  # a fixed random value per byte
_LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])


def _starts_character(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def chunk_bounds(text: bytes) -> list[int]:
    """0, the ends of the text's chunks, and its length.

    A chunk ends before a character wherever the hash of the last 32 bytes is
    small.  Of such places in a row only the first counts, so one repeated
    character doesn't end a chunk at each place.
    """
    data, bounds = np.frombuffer(text, np.uint8), [0]
    for at in range(0, len(data) - 1, SEGMENT):
        first = max(at - 32, 0)
        part = data[first:at + SEGMENT + 1]
        hashes = _GEAR[part[:-1]]
        for step in (1, 2, 4, 8, 16):  # each step doubles the bytes a hash covers
            hashes[step:] += hashes[:-step] << np.uint32(step)
        small = (hashes < 2**32 // CHUNK_BYTES) & _starts_character(part[1:])
        small[1:] &= ~small[:-1]
        ends = np.flatnonzero(small) + first + 1
        bounds += ends[ends > at].tolist()
    return [*bounds, len(text)] if text else bounds


def unit_starts(chunk: bytes) -> np.ndarray:
    """Marks the bytes that start a unit, taking the chunk as a text of its own."""
    data = np.frombuffer(chunk, np.uint8)
    letter, starts = _LETTER[data], _starts_character(data)
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


class ChunkCounts:
    """Summaries of chunks by their content."""

    def __init__(self, cache_bytes: int = CACHE_BYTES):
        self.known: dict[bytes, tuple[int, int, bool, bool]] = {}
        self.held, self.limit = 0, cache_bytes

    def of(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        """(characters, units, starts with a letter, ends with a letter)"""
        if chunk not in self.known:
            if self.held > self.limit:
                self.known, self.held = {}, 0
            characters = int(np.count_nonzero(_starts_character(np.frombuffer(chunk, np.uint8))))
            units = int(np.count_nonzero(unit_starts(chunk)))
            self.known[chunk] = characters, units, bool(_LETTER[chunk[0]]), bool(_LETTER[chunk[-1]])
            self.held += len(chunk)
        return self.known[chunk]

    def cuts(self, text: bytes, draws: tuple[int, int]) -> tuple[int, int, int]:
        """Units of the text, and the characters before its two cuts.

        A cut lies after ``draw % (units + 1)`` units; the smaller comes first.
        """
        chunks, units_before, chars_before, joined = [], [], [], []
        units = chars = 0
        in_word = False
        for start, end in pairwise(chunk_bounds(text)):
            chunk = text[start:end]
            own_chars, own_units, from_letter, to_letter = self.of(chunk)
            chunks.append(chunk)
            units_before.append(units)
            chars_before.append(chars)
            joined.append(in_word and from_letter)  # the chunk's first unit began in the one before
            units += own_units - joined[-1]
            chars += own_chars
            in_word = to_letter

        def characters_before(unit: int) -> int:
            if unit == units:
                return chars
            i = bisect_right(units_before, unit) - 1
            place = int(np.flatnonzero(unit_starts(chunks[i]))[unit - units_before[i] + joined[i]])
            return chars_before[i] + int(np.count_nonzero(_starts_character(np.frombuffer(chunks[i][:place], np.uint8))))

        first, second = sorted(draw % (units + 1) for draw in draws)
        return units, characters_before(first), characters_before(second)


def _cuts(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    counts = ChunkCounts()
    for texts, one, other in batches:
        found = [counts.cuts(t, draws) for t, *draws in zip(utf8(texts), one.to_pylist(), other.to_pylist(), strict=True)]
        yield pa.StructArray.from_arrays(
            [pa.array([f[i] for f in found], pa.int64()) for i in range(3)], names=["n", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its identifier, n, form, output, prefix_chars and middle_chars.

    ``n`` counts the text's units.  ``form`` is psm (prefix, suffix, middle), spm
    (suffix, prefix, middle; ``suffix_first_percent`` of the reordered) or plain,
    whose ``output`` is the text as it is and whose lengths are null.  Plain are
    ``plain_percent`` of all texts, empty ones, and those that hold a marker,
    since they couldn't be restored.  A null text counts as empty.  All choices
    follow from ``seed`` and the identifier, so repeated rows are treated alike.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    text = F.coalesce(F.col(text_col), F.lit("")).alias("whole")
    cuts = F.arrow_udf(_cuts, "struct<n: long, first: long, second: long>")
    cut = docs.select(F.col(id_col), text, *draws).withColumn("cuts", cuts("whole", "draw0", "draw1"))
    whole, first, second = F.col("whole"), F.col("cuts.first").cast("int"), F.col("cuts.second").cast("int")
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    plain = (whole == "") | marked | (F.col("draw2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    prefix, middle = F.substring(whole, F.lit(1), first), F.substring(whole, first + 1, second - first)
    suffix = F.substring(whole, second + 1, F.length(whole))
    output = (
        F.when(F.col("form") == "plain", whole)
        .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    reordered = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        F.col(id_col), F.col("cuts.n").alias("n"), "form", output.alias("output"),
        F.when(reordered, F.col("cuts.first")).alias("prefix_chars"),
        F.when(reordered, F.col("cuts.second") - F.col("cuts.first")).alias("middle_chars"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    def between(start: str, end: str) -> Column:
        return F.split_part(F.split_part(output, F.lit(start), F.lit(2)), F.lit(end), F.lit(1))

    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
        .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
    )


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is reordered, with digests of the result and of the text rebuilt from it."""
    found = fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
