"""Drops documents of poor quality: fixed rules on words, symbols and repeats, then a trained classifier.

The classifier is a logistic regression on hashed n-grams, one for good quality
and one for toxic language.  Words show what a text says; runs of three bytes,
with case and punctuation, show how it looks.  Margins are calibrated on
labelled rows that the weights were not fitted to, so both thresholds are
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetide.llm.shingles import word_hashes
from pagetide.llm.texts import utf8
from pagetide.session import table_path

MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in three-word windows that occur again
MIN_QUALITY = 0.5  # least probability of good quality
MAX_TOXIC = 0.5  # largest probability of toxic language
TRAIN_ROWS = 8_000  # labelled documents to learn from, about

BITS = 18  # words are hashed to 2^18 weights, and runs of three bytes to as many
GROUP_BYTES = 1_000_000  # text scored at a time; longer texts are scored on their own
EPOCHS, RATE = 8, 0.7
SHAPE = 10.0  # weight of how a text looks against what it says

_SPACES = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_NO_CHARACTER = _SPACES + bytes(range(0x80, 0xC0))  # white space, and bytes that continue a character


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that the text holds at least twice."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)
    _, windows, uses = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    again, covered = uses[windows] > 1, np.zeros(len(words), bool)
    for i in range(3):
        covered[i:len(words) - 2 + i] |= again
    return int(np.count_nonzero(covered))


def measures(text: bytes) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, repeated words) of a text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _NO_CHARACTER)), len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, in groups of about a megabyte."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= GROUP_BYTES:
            yield group
            group, held = [], 0
    if group:
        yield group


def said(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, weight index, value) of each text's distinct words; a text's values have length one."""
    words, counts = word_hashes(texts)
    owners = np.repeat(np.arange(len(texts)), counts)
    index = np.unique(owners << BITS | (words >> np.uint64(64 - BITS)).astype(np.int64))
    owners = index >> BITS
    return owners, index & (1 << BITS) - 1, 1 / np.sqrt(np.bincount(owners, minlength=len(texts)))[owners]


def looks(texts: list[bytes]) -> np.ndarray:
    """Weight index of every three bytes in a row of the joined texts, each followed by two spaces."""
    data = np.frombuffer(b"  ".join([*texts, b""]), np.uint8).astype(np.uint32)
    runs = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    return (runs * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype(np.int64) + (1 << BITS)


@dataclass
class Classifier:
    """Probability that a text has a label."""

    weights: np.ndarray
    slope: float
    offset: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One probability per text."""
        found = []
        for group in groups(texts):
            owners, index, values = said(group)
            margins = np.bincount(owners, self.weights[index] * values, minlength=len(group))
            sums = np.concatenate([[0.0], np.cumsum(self.weights[looks(group)], dtype=float)])
            ends = np.cumsum([len(t) + 2 for t in group])
            starts = ends - [len(t) + 2 for t in group]
            lengths = np.maximum(ends - starts - 4, 0)
            margins += SHAPE * (sums[starts + lengths] - sums[starts]) / np.maximum(lengths, 1)
            found.append(chance(self.slope * margins + self.offset))
        return np.concatenate(found) if found else np.zeros(0)


def chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method with light damping."""
    x, theta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = chance(x @ theta)
        slope = x.T @ (labels - p) - 0.1 * (theta - [1, 0])
        theta += np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope), -2, 2)
    return float(theta[0]), float(theta[1])


def fit(texts: list[bytes], labels: np.ndarray) -> Classifier:
    """Logistic regression by stochastic gradients with a step size per weight.

    Four of five texts set the weights, the fifth calibrates their margins.
    """
    rows = []
    for text in texts:
        _, words, values = said([text])
        runs, counts = np.unique(looks([text])[:max(len(text) - 2, 0)], return_counts=True)
        rows.append((np.concatenate([words, runs]), np.concatenate([values, SHAPE * counts / max(counts.sum(), 1)])))
    weights, seen, draw = np.zeros(2 << BITS), np.full(2 << BITS, 1e-3), np.random.default_rng(1)
    order = draw.permutation(len(rows))
    apart, fitted = np.split(order, [len(rows) // 5])
    for _ in range(EPOCHS):
        for i in draw.permutation(fitted):
            index, values = rows[i]
            step = (labels[i] - chance(weights[index] @ values)) * values
            seen[index] += step * step
            weights[index] += RATE * step / np.sqrt(seen[index])
    margins = np.array([weights[rows[i][0]] @ rows[i][1] for i in apart])
    return Classifier(weights.astype(np.float32), *calibration(margins, labels[apart].astype(float)))


def train(docs: DataFrame, labels: DataFrame, names: tuple[str, ...] = ("quality", "toxic"), train_rows: int = TRAIN_ROWS,
          id_col: str = "doc_id", text_col: str = "text") -> dict[str, Classifier]:
    """A classifier per label column of ``labels`` (0 or 1), from about ``train_rows`` labelled whole texts.

    The texts are chosen by their hashed identifier, so every run learns from the
    same ones.  Null labels are left out; a column without labels has no classifier.
    """
    rate = train_rows / max(labels.count(), 1)
    chosen = labels.filter(F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) < rate * 1_000_003)
    values = F.inline(F.array(*(F.struct(F.lit(n).alias("label"), F.col(n).cast("int").alias("value")) for n in names)))
    chosen = chosen.select(F.col(id_col).alias("_labelled"), values).filter(F.col("value").isNotNull())
    sample = docs.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col("_id") == F.col("_labelled")).select("id", "text", "label", "value")

    def learn(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("id", "ascending"), ("value", "ascending")]).combine_chunks()
        found = fit([t or b"" for t in utf8(rows["text"])], rows["value"].to_numpy())
        return pa.table({"label": [rows["label"][0].as_py()], "weights": [found.weights.tobytes()],
                         "slope": [found.slope], "offset": [found.offset]})

    fitted = sample.groupBy("label").applyInArrow(learn, "label string, weights binary, slope double, offset double")
    return {r.label: Classifier(np.frombuffer(r.weights, np.float32), r.slope, r.offset) for r in fitted.collect()}


def judge(docs: DataFrame, classifiers: dict[str, Classifier], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its identifier, measures, base_failed, both probabilities and kept.

    A text fails the base rules with fewer than ``MIN_WORDS`` words or if more than
    ``MAX_REPEATED`` percent of its words lie in repeated three-word windows.  Of the
    others, those stay whose ``quality`` is at least ``MIN_QUALITY`` and whose ``toxic``
    is at most ``MAX_TOXIC``.  Without a classifier its probability is null and
    doesn't count.  A null text has no words.  Repeated rows are each judged.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    schema = T.StructType([
        docs.schema[id_col], *(T.StructField(c, T.LongType()) for c in counts),
        T.StructField("quality", T.DoubleType()), T.StructField("toxic", T.DoubleType()),
    ])
    shared = docs.sparkSession.sparkContext.broadcast(classifiers)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in utf8(batch.column(1))]
            measured = np.array([measures(t) for t in texts], np.int64).reshape(-1, len(counts))
            chances = [
                pa.array(shared.value[name].probabilities(texts)) if name in shared.value else pa.nulls(len(texts), pa.float64())
                for name in ("quality", "toxic")
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, measured.T), *chances], names=schema.names)

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    good = (F.coalesce("quality", F.lit(1.0)) >= MIN_QUALITY) & (F.coalesce("toxic", F.lit(0.0)) <= MAX_TOXIC)
    scored = docs.select(id_col, text_col).mapInArrow(score, schema)
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & good)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document judged by classifiers trained on the labelled ones."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return judge(docs, train(docs, spark.read.parquet(table_path(tables_dir, "labels"))))
