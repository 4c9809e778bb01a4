"""Scores whole documents with a recurrent language model trained on the corpus.

Word counts come from every training document.  The most frequent words form the
network's vocabulary; it learns from all training documents: every task trains
on its own share from a common start, and the results are averaged.  The network predicts each word or
that a rarer one follows; a rare word's own probability is its share of the rare
words' counts, with room for unseen ones.

Counts of rare words are never gathered in one place.  They lie in slices by
word hash, and every batch of documents sends each slice the words it asks for.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.llm import recurrent
from pagetide.llm.shingles import CHUNK, word_hashes
from pagetide.llm.texts import stored, utf8
from pagetide.session import table_path

VOCABULARY = 32_768  # words the network knows at most, the end of a text included
FIRST_DOCS = 300  # expected number of documents for the common start
BATCH = 3_000_000  # words scored together
END = np.uint64(1)  # stands for the end of a text
RATE = 0.02  # step size of learning


def batches_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, pa.DataType, np.ndarray, np.ndarray]]:
    """From (identifier, text) rows: identifiers, their type, word hashes with an end per text, and texts' lengths."""
    ids, words, lengths, held, kind = [], [], [], 0, None
    for batch in batches:
        kind, texts, at = batch.column(0).type, [t or b"" for t in utf8(batch.column(1))], 0
        ids.extend(batch.column(0).to_pylist())
        while at < len(texts):
            until, size = at, 0
            while until < len(texts) and (size == 0 or size + len(texts[until]) < CHUNK):
                size += len(texts[until]) + 1
                until += 1
            found, counts = word_hashes(texts[at:until])
            words.append(np.insert(found, np.cumsum(counts), END))
            lengths.append(counts + 1)
            held += len(words[-1])
            at = until
            if held > BATCH:
                done = sum(map(len, lengths))
                yield ids[:done], kind, np.concatenate(words), np.concatenate(lengths)
                ids, words, lengths, held = ids[done:], [], [], 0
    if ids:
        yield ids, kind, np.concatenate(words), np.concatenate(lengths)


def sliced(words: np.ndarray, values: np.ndarray, slices: int) -> Iterator[tuple[int, bytes, bytes]]:
    """(slice, words, values) by word hash."""
    part = (words % np.uint64(slices)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(slices + 1))
    for i in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[i]:cuts[i + 1]]
        yield int(i), words[own].tobytes(), values[own].tobytes()


def merged(words: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words in order and their summed counts."""
    found, at = np.unique(np.frombuffer(b"".join(words), np.uint64), return_inverse=True)
    return found, np.bincount(at, np.frombuffer(b"".join(counts), np.int64), len(found)).astype(np.int64)


def word_counts(docs: DataFrame, slices: int, id_col: str, text_col: str) -> DataFrame:
    """Counts of all words by slice, with each slice's most frequent words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words, _ in batches_of_words(batches):
            part, found, counts = zip(*sliced(*np.unique(words, return_counts=True), slices), strict=True)
            yield pa.RecordBatch.from_pydict({"slice": pa.array(part, pa.int64()), "words": found, "counts": counts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words, counts = None, [], []

        def total() -> pa.RecordBatch:
            found, n = merged(words, counts)
            top = np.lexsort((found, -n))[:VOCABULARY]
            return pa.RecordBatch.from_pydict({
                "slice": [last], "words": [found.tobytes()], "counts": [n.tobytes()], "kinds": [len(n)], "total": [int(n.sum())],
                "top": pa.array([found[top].astype(np.int64)]), "top_counts": pa.array([n[top]]),
            })

        for batch in batches:
            for part, found, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != last and words:
                    yield total()
                    words, counts = [], []
                last = part
                words.append(found)
                counts.append(n)
        if words:
            yield total()

    return (
        docs.select(id_col, text_col).mapInArrow(count, "slice long, words binary, counts binary")
        .repartition("slice").sortWithinPartitions("slice").mapInArrow(
            add, "slice long, words binary, counts binary, kinds long, total long, top array<long>, top_counts array<long>")
    )


class Numbering:
    """Numbers of the network's words: 0 ends a text, the rest follow by frequency, and all others share the last."""

    def __init__(self, words: np.ndarray, size: int):
        self.size = size
        self.order = np.argsort(words)
        self.words = words[self.order]

    def numbers(self, words: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.order[at], self.size)


def trained(docs: DataFrame, start: recurrent.Weights, numbering: Numbering, rate: float,
            id_col: str, text_col: str) -> recurrent.Weights:
    """The average of what tasks learn from their documents, weighted by words."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = start, 0
        for _, _, words, lengths in batches_of_words(batches):
            weights = recurrent.learn(weights, numbering.numbers(words), lengths, 0, rate)
            seen += len(words)
        if seen:
            total = pickle.dumps({k: v * np.float32(seen) for k, v in weights.items()})
            yield pa.RecordBatch.from_pydict({"lot": [TaskContext.get().partitionId() % 16], "words": [seen], "weights": [total]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = 0, None
        for batch in batches:
            for n, own in zip(batch.column(1).to_pylist(), map(pickle.loads, batch.column(2).to_pylist()), strict=True):
                total = own if total is None else {k: total[k] + own[k] for k in own}
                seen += n
        if seen:
            yield pa.RecordBatch.from_pydict({"lot": [0], "words": [seen], "weights": [pickle.dumps(total)]})

    schema = "lot long, words long, weights binary"
    lots = docs.select(id_col, text_col).mapInArrow(learn, schema).repartition(16, "lot").mapInArrow(add, schema)
    found = lots.repartition(1).mapInArrow(add, schema).first()  # the driver gets one set of weights
    if not found:
        return start
    return {k: (v / found.words).astype(np.float32) for k, v in pickle.loads(found.weights).items()}


def score_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the network's log10 probability of the whole text and its end,
    ``base_score`` that of add-one word frequencies.  A null text counts as
    empty: its end alone is scored.  Repeated rows are scored each; other
    columns are ignored; without training documents all words are equally new.
    """
    spark = docs.sparkSession
    slices = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    counts = stored(word_counts(training, slices, id_col, text_col), "lm-scores")
    tokens, kinds = (x or 0 for x in counts.agg(F.sum("total"), F.sum("kinds")).first())
    pairs = F.arrays_zip("top", "top_counts")
    top = counts.select(F.inline(pairs)).orderBy(F.desc("top_counts"), "top").limit(VOCABULARY).collect()
    frequent = {np.uint64(r.top % 2**64): r.top_counts for r in top if r.top != int(END)}
    ended = next((r.top_counts for r in top if r.top == int(END)), 0)
    frequent = dict([(END, ended), *frequent.items()][:VOCABULARY])
    numbers = np.array([*frequent.values()], np.int64)
    numbering = Numbering(np.array([*frequent], np.uint64), len(numbers))
    rare_tokens, rare_kinds = tokens - int(numbers.sum()), kinds - int((numbers > 0).sum())

    weights = recurrent.initial(numbers, rare_tokens)
    if tokens:
        first = FIRST_DOCS / max(ended, 1)
        drawn = F.pmod(F.xxhash64(F.lit(7), id_col), F.lit(1_000_003)) < first * 1_000_003
        common = training.select(id_col, text_col).filter(drawn).repartition(1).sortWithinPartitions(id_col, text_col)
        weights = trained(common, weights, numbering, RATE, id_col, text_col)
        weights = trained(training, weights, numbering, RATE, id_col, text_col)
    model = spark.sparkContext.broadcast((weights, numbering, numbers))

    kind = T.ArrayType(docs.schema[id_col].dataType)
    schema = T.StructType([
        T.StructField("slice", T.LongType()), T.StructField("batch", T.LongType()), T.StructField("ids", kind),
        T.StructField("words", T.BinaryType()), T.StructField("numbers", T.BinaryType()),
    ])

    def row(part: int, batch: int, ids: pa.Array, words: bytes | None, values: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int64()), pa.array([batch], pa.int64()), ids, pa.array([words], pa.binary()),
            pa.array([values], pa.binary()),
        ], names=schema.names)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a row per batch with identifiers and what is known so far, and one per slice with its rare words
        weights, numbering, numbers = model.value
        batch = TaskContext.get().partitionId() << 32
        seen = np.append(numbers, 0)
        is_seen, log_seen = (seen > 0).astype(float), np.log10(seen + 1.0)
        for ids, kind, words, lengths in batches_of_words(batches):
            own = numbering.numbers(words)
            begin, rare = np.cumsum(lengths) - lengths, own == numbering.size
            known = np.array([
                lengths, np.add.reduceat(is_seen[own], begin), np.add.reduceat(log_seen[own], begin),
                recurrent.score(weights, own, lengths, 0) / np.log(10), np.add.reduceat(rare.astype(float), begin),
            ])
            batch += 1
            yield row(batch % slices, batch, pa.array([ids], pa.list_(kind)), None, known.tobytes())
            documents = np.repeat(np.arange(len(lengths), dtype=np.uint32), lengths)
            for part, asked, where in sliced(words[rare], documents[rare], slices):
                yield row(part, batch, pa.nulls(1, pa.list_(kind)), asked, where)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, words, counts = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for rows in batches:
            for i, (part, batch, asked, values) in enumerate(
                zip(*(rows.column(c).to_pylist() for c in (0, 1, 3, 4)), strict=True)
            ):
                if part != last:
                    last, words, counts = part, np.zeros(0, np.uint64), np.zeros(0, np.int64)
                if batch < 0:  # the slice's counts come first
                    words, counts = np.frombuffer(asked, np.uint64), np.frombuffer(values, np.int64)
                elif asked is None:
                    yield rows.slice(i, 1)
                else:
                    asked, where = np.frombuffer(asked, np.uint64), np.frombuffer(values, np.uint32)
                    seen = np.zeros(len(asked), np.int64)
                    if len(words):
                        at = np.minimum(np.searchsorted(words, asked), len(words) - 1)
                        seen = np.where(words[at] == asked, counts[at], 0)
                    found = np.array([np.bincount(where, seen > 0), np.bincount(where, np.log10(seen + 1.0))])
                    yield row(part, batch, pa.nulls(1, rows.column(2).type), b"", found.tobytes())

    result = T.StructType([docs.schema[id_col], *(
        T.StructField(n, t) for n, t in (("n_tokens", T.LongType()), ("n_known", T.LongType()), ("train_tokens", T.LongType()),
                                         ("base_score", T.DoubleType()), ("score", T.DoubleType())))])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ids, known, rare = None, None, None, None

        def done() -> pa.RecordBatch:
            total, frequent_known, logs, score, n_rare = known
            return pa.RecordBatch.from_arrays([
                ids, pa.array(total.astype(np.int64)), pa.array((frequent_known + rare[0]).astype(np.int64)),
                pa.array(np.full(len(total), tokens, np.int64)), pa.array(logs + rare[1] - total * np.log10(tokens + kinds + 1)),
                pa.array(score + rare[1] - n_rare * np.log10(rare_tokens + rare_kinds + 1)),
            ], names=result.names)

        for rows in batches:
            for i, (batch, words, values) in enumerate(zip(*(rows.column(c).to_pylist() for c in (1, 3, 4)), strict=True)):
                values = np.frombuffer(values, np.float64)
                if batch != last:  # the row with identifiers comes first
                    if last is not None:
                        yield done()
                    last, ids, known = batch, rows.column(2).slice(i, 1).flatten(), values.reshape(5, -1)
                    rare = np.zeros((2, known.shape[1]))
                else:
                    values = values.reshape(2, -1)
                    rare[:, :values.shape[1]] += values
        if last is not None:
            yield done()

    known = counts.select("slice", F.lit(-1).cast("long").alias("batch"), F.lit(None).cast(kind).alias("ids"), "words",
                          F.col("counts").alias("numbers"))
    asked = docs.select(id_col, text_col).mapInArrow(ask, schema)
    answered = known.union(asked).repartition("slice").sortWithinPartitions("slice", "batch").mapInArrow(answer, schema)
    return answered.repartition("batch").sortWithinPartitions("batch", F.col("ids").isNull()).mapInArrow(finish, result)


def held_out(id_col: str = "doc_id") -> Column:
    """The seventh of the documents that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 7 == 2


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of six sevenths of the corpus."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = score_documents(docs, docs.filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), *found.columns[1:])
