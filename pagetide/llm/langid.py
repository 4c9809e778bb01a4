"""Language identification by prediction by partial matching (PPM).

Each language has a context tree: how often each byte followed each context of
up to three bytes in labelled texts.  A text's code length under a language is
what a PPM coder with frozen statistics would spend on it: the byte's share in
the longest known context, or an escape to the next shorter one, with bytes of
the longer context excluded.  The language with the shortest code wins.

The cost of a byte depends only on the byte and the three before it, so tasks
count a batch's distinct four-byte strings, price those once per language and
add up.  Lines, scripts and lengths need no special rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.llm.texts import keep_rows, stored, utf8
from pagetide.session import table_path

ORDER = 3  # bytes of context; with the byte itself they fill a 32-bit integer
TRAIN_DOCS = 3000  # expected number of labelled texts learned from per language
TREE_STRINGS = 500_000  # most frequent four-byte strings kept per language; bounds the model
CHUNK = 2_000_000  # bytes priced at a time
NONE = "und"
FAR = 2  # a text is foreign to a language if it costs this many times what the language's own texts do
START_BITS = 64  # that any text may cost besides, so that short ones aren't judged by a few bytes


def pieces(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Four-byte strings of the texts in chunks: (strings, where each piece begins, text of each piece).

    A text starts as if three spaces stood before it.  Long texts span several
    pieces, each with the bytes before it as context.
    """
    parts, owners, held = [], [], 0
    for i, text in enumerate(texts):
        text = b" " * ORDER + (text or b"")
        for at in range(ORDER, len(text), CHUNK):
            parts.append(text[at - ORDER:at + CHUNK])
            owners.append(i)
            held += len(parts[-1])
            if held >= CHUNK:
                yield _strings(parts, owners)
                parts, owners, held = [], [], 0
    if parts:
        yield _strings(parts, owners)


def _strings(parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    strings = data[ORDER:].copy()
    for back in range(1, ORDER + 1):
        strings |= data[ORDER - back:len(data) - back] << np.uint32(8 * back)
    ends = np.cumsum([len(p) for p in parts])
    inside = np.ones(len(strings), bool)
    inside[(ends[:-1, None] - np.arange(1, ORDER + 1)).ravel()] = False  # strings that would span two pieces
    starts = np.concatenate([[0], ends[:-1]]) - ORDER * np.arange(len(parts))
    return strings[inside], starts, np.array(owners)


class ContextTree:
    """Frozen PPM statistics of one language, for contexts of ``ORDER`` bytes down to none.

    Per order: the strings (context and byte) with their counts; the contexts
    with their total count, their number of distinct bytes, and ``shared``, the
    count those bytes have in the next shorter context, which an escape excludes.
    """

    def __init__(self, strings: np.ndarray, counts: np.ndarray):
        self.orders = []
        strings, counts = strings.astype(np.uint64), counts.astype(np.float64)
        for order in range(ORDER + 1):
            keys, at = np.unique(strings & last_bytes(order + 1), return_inverse=True)
            seen = np.bincount(at, counts, len(keys))
            contexts, at = np.unique(keys >> np.uint64(8), return_inverse=True)
            shared = np.zeros(len(contexts))
            if order:
                _, shorter_keys, shorter_seen, *_ = self.orders[-1]
                shared = np.bincount(at, shorter_seen[np.searchsorted(shorter_keys, keys & last_bytes(order))])
            kinds = np.bincount(at).astype(float)
            self.orders.append((order, keys, seen, contexts, np.bincount(at, seen), kinds, shared))

    def bits(self, strings: np.ndarray) -> np.ndarray:
        """Code length of each string's last byte after the bytes before it."""
        strings = strings.astype(np.uint64)
        cost, excluded, excluded_kinds = np.zeros((3, len(strings)))
        uncoded = np.ones(len(strings), bool)
        for order, keys, seen, contexts, totals, kinds, shared in reversed(self.orders):
            context = strings >> np.uint64(8) & last_bytes(order)
            c = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = uncoded & (contexts[c] == context)
            key = strings & last_bytes(order + 1)
            k = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            coded = known & (keys[k] == key)
            fresh = kinds[c] - excluded_kinds  # bytes that longer contexts haven't seen; the escape's count
            total = totals[c] - excluded + fresh
            cost[coded] -= np.log2(seen[k[coded]] / total[coded])
            escaped = known & ~coded & (fresh > 0)
            cost[escaped] -= np.log2(fresh[escaped] / total[escaped])
            uncoded &= ~coded
            excluded, excluded_kinds = np.where(known, shared[c], 0), np.where(known, kinds[c], 0)
        cost[uncoded] += np.log2(256 - excluded_kinds[uncoded])
        return cost


def last_bytes(n: int) -> np.uint64:
    """Mask of an integer's last ``n`` bytes."""
    return np.uint64((1 << 8 * n) - 1)


class Pricer:
    """Code lengths of four-byte strings under every language; remembers those already priced."""

    def __init__(self, trees: list[ContextTree]):
        self.trees = trees
        self.strings, self.costs = np.zeros(0, np.uint32), np.zeros((0, len(trees)))

    def prices(self, strings: np.ndarray) -> np.ndarray:
        """One row per string, one column per language."""
        new = np.setdiff1d(strings, self.strings, assume_unique=True)
        if len(new):
            if len(self.strings) > 2_000_000:
                self.strings, self.costs, new = self.strings[:0], self.costs[:0], np.sort(strings)
            known = np.concatenate([self.strings, new])
            costs = np.concatenate([self.costs, np.stack([t.bits(new) for t in self.trees], axis=1)])
            order = np.argsort(known)
            self.strings, self.costs = known[order], costs[order]
        return self.costs[np.searchsorted(self.strings, strings)]

    def lengths(self, texts: list[bytes | None]) -> np.ndarray:
        """Code length in bits of each whole text under each language."""
        found = np.zeros((len(texts), len(self.trees)))
        for strings, starts, owners in pieces(texts):
            codes, distinct = pd.factorize(strings)
            costs = self.prices(distinct)
            for i in range(len(self.trees)):
                np.add.at(found[:, i], owners, np.add.reduceat(costs[codes, i], starts))
        return found


def train(labelled: DataFrame, train_docs: int = TRAIN_DOCS, lang_col: str = "lang", text_col: str = "text",
          id_col: str = "doc_id") -> dict[str, ContextTree]:
    """A context tree per language from about ``train_docs`` whole texts of each.

    The texts are those whose hashed identifier falls below the language's
    sampling rate, so every run learns from the same ones.
    """
    spark = labelled.sparkSession
    labelled = labelled.filter(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    rates = {r[0]: train_docs / r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not rates:
        return {}
    rate = F.element_at(F.create_map(*(F.lit(x) for pair in rates.items() for x in pair)), F.col(lang_col))
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / 1_000_003
    schema = "lang string, string long, n long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts = np.array(batch.column(0).to_pylist(), object), utf8(batch.column(1))
            for lang in set(langs):
                for strings, _, _ in pieces([texts[i] for i in np.flatnonzero(langs == lang)]):
                    codes, distinct = pd.factorize(strings)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(distinct), pa.string()),
                        "string": distinct.astype(np.int64), "n": np.bincount(codes),
                    })

    top = Window.partitionBy("lang").orderBy(F.desc("n"), "string")
    counts = (
        labelled.filter(draw < rate).select(lang_col, text_col).mapInArrow(count, schema)
        .groupBy("lang", "string").agg(F.sum("n").alias("n"))
        .withColumn("rank", F.row_number().over(top)).filter(F.col("rank") <= TREE_STRINGS)
        .select("lang", "string", "n").toPandas()
    )
    return {
        lang: ContextTree(own["string"].to_numpy(), own["n"].to_numpy())
        for lang, own in sorted(counts.groupby("lang"), key=lambda x: x[0])
    }


def identify(docs: DataFrame, trees: dict[str, ContextTree], id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per document: its identifier, lang_pred and score.

    ``score`` is the winner's posterior probability if all languages are equally
    likely beforehand.  Null texts, texts without a letter, and all texts if no
    language was learned, are ``und`` with score 0.  Ties go to the language
    first in the alphabet.  Repeated rows are each answered.
    """
    return priced(docs, trees, F.lit(None), id_col, text_col).select(id_col, "lang_pred", "score")


def priced(docs: DataFrame, trees: dict[str, ContextTree], label: Column, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """``identify`` with each document's ``label``, its code length in bits under lang_pred, and its bytes."""
    schema = T.StructType([
        docs.schema[id_col], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
        T.StructField("label", T.StringType()), T.StructField("bits", T.DoubleType()), T.StructField("n_bytes", T.LongType()),
    ])
    names = np.array([*trees, NONE], object)
    shared = docs.sparkSession.sparkContext.broadcast(list(trees.values()))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pricer = Pricer(shared.value)
        for batch in batches:
            readable = batch.column(2).to_numpy(zero_copy_only=False).astype(bool) & (len(names) > 1)
            best, score = np.full(len(readable), len(names) - 1), np.zeros(len(readable))
            spent = np.zeros(len(readable))
            if readable.any():
                bits = pricer.lengths(utf8(batch.column(1)))[readable]
                best[readable], spent[readable] = bits.argmin(axis=1), bits.min(axis=1)
                score[readable] = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[best], pa.string()), pa.array(score), batch.column(3), pa.array(spent), batch.column(4)],
                names=schema.names,
            )

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.select(
        id_col, text_col, has_letter.alias("readable"), label.cast("string").alias("label"),
        F.octet_length(text_col).cast("long").alias("n_bytes"),
    ).mapInArrow(predict, schema)


def in_known_language(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents, columns unchanged, that read like the labelled texts of some language.

    A text is dropped if even its best language needs ``FAR`` times the bits a
    byte of that language's median labelled text, or if it has no letter.
    Without any label, all texts with a letter stay.
    """
    trees = train(docs, lang_col=lang_col, text_col=text_col, id_col=id_col)
    if not trees:
        return docs.filter(F.col(text_col).rlike(r"\p{L}"))
    found = stored(priced(docs, trees, F.col(lang_col), id_col, text_col), "languages").filter(F.col("lang_pred") != NONE)
    usual = found.filter("label = lang_pred").groupBy("lang_pred").agg(F.percentile_approx(F.col("bits") / F.col("n_bytes"), 0.5).alias("usual"))
    near = F.col("bits") <= START_BITS + FAR * F.col("usual") * F.col("n_bytes")
    return keep_rows(docs, found.join(F.broadcast(usual), "lang_pred", "left").filter(F.coalesce(near, F.lit(True))), id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """The quarter of documents that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = identify(docs, train(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
