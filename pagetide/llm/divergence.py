"""Audits how the word use of each source differs from the other sources of its language.

Texts are indexed in a single pass: a task counts the terms of a block of texts
in memory and hands them on as a run sorted by term.  Runs meet in the hash shard of
their terms, where Spark's external sort merges them and one walk over the
merged rows yields each term's frequencies.

Two sources are compared over all terms, but most terms are missing in most
sources.  So the sum for a pair starts from what two missing terms contribute,
is corrected for terms that one of them uses (by their distinct shares), and
for terms that both use, which are streamed from the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.llm.texts import stored, utf8
from pagetide.session import table_path

# What each byte of a text is in a term: A-Z lower-cased, a-z and all bytes of other alphabets as they are, 0 outside terms.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 0 for b in range(256)], np.uint8)
MIN_DOCUMENTS = 10
BLOCK_ENTRIES = 4_000_000  # (language, source, term) entries that the texts of a run may have at most, if each has two bytes
PAIRS = 500_000  # pairs of sources compared at a time
SCALE = 1_000_000_000

RUN = "lang string, term string, source string, n long, docs long"
POSTINGS = "lang string, term string, source array<string>, n array<long>"


def _terms(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All terms of some texts, lower-cased, and the number of the text that each is from."""
    data = LETTERS[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    edges = np.flatnonzero(np.diff(data > 0, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.append(0, np.cumsum(ends - starts))
    terms = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[data > 0])])
    return terms, np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")


def _run(texts: list[bytes], owners: list[tuple[str, str]]) -> pa.RecordBatch:
    """(lang, term, source) of some texts, uses and the documents that hold it, sorted by term."""
    terms, document = _terms(texts)
    terms = terms.dictionary_encode()
    order = pc.sort_indices(terms.dictionary).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    groups = sorted(set(owners))
    numbers = {own: i for i, own in enumerate(groups)}
    group = np.array([numbers[own] for own in owners], np.int64)
    held, uses = np.unique(document * len(order) + place[terms.indices.to_numpy()], return_counts=True)
    document, term = np.divmod(held, max(len(order), 1))
    entry = term * len(groups) + group[document]
    by_entry = np.argsort(entry, kind="stable")
    entry, first, docs = np.unique(entry[by_entry], return_index=True, return_counts=True)
    uses = np.add.reduceat(uses[by_entry], first) if len(first) else uses
    term, own = np.divmod(entry, max(len(groups), 1))
    lang, source = (pa.array([g[i] for g in groups], pa.string()).take(pa.array(own)) for i in (0, 1))
    names = terms.dictionary.take(pa.array(order[term])).cast(pa.binary()).view(pa.string())
    return pa.RecordBatch.from_arrays([lang, names, source, pa.array(uses), pa.array(docs)], names=["lang", "term", "source", "n", "docs"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one task, each counted from a block of its texts."""
    texts, owners, held = [], [], 0
    for batch in batches:
        for text, *own in zip(utf8(batch.column(0)), *(c.to_pylist() for c in batch.columns[1:]), strict=True):
            texts.append(text)
            owners.append(tuple(own))
            held += len(text) // 2 + 1
            if held >= BLOCK_ENTRIES:
                yield _run(texts, owners)
                texts, owners, held = [], [], 0
    if texts:
        yield _run(texts, owners)


def _merged(min_documents: int):
    """Merges sorted run entries into one row per term that enough documents hold."""

    def finished(entries: pa.Table) -> pa.RecordBatch:
        terms = entries.group_by(["lang", "term"], use_threads=False).aggregate([("source", "list"), ("n", "list"), ("docs", "sum")])
        kept = terms.filter(pc.greater_equal(terms["docs_sum"], min_documents)).combine_chunks()
        columns = [kept[c].combine_chunks() for c in ("lang", "term", "source_list", "n_list")]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "term", "source", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if held is None else pa.concat_tables([held, rows])
            summed = rows.group_by(["lang", "term", "source"], use_threads=False).aggregate([("n", "sum"), ("docs", "sum")])
            summed = summed.rename_columns(["lang", "term", "source", "n", "docs"])
            last = pc.and_(pc.equal(summed["lang"], rows["lang"][-1]), pc.equal(summed["term"], rows["term"][-1]))
            held = summed.filter(last)  # the last term may go on in the next batch
            yield finished(summed.filter(pc.invert(last)))
        if held is not None:
            yield finished(held)

    return merge


def index(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The terms that at least ``min_documents`` documents of a language hold, with their uses by source.

    ``docs`` has the columns text, lang and source, without nulls.
    """
    runs = docs.select("text", "lang", "source").mapInArrow(_runs, RUN)
    return runs.repartition("lang", "term").sortWithinPartitions("term", "lang").mapInArrow(_merged(min_documents), POSTINGS)


def _share(n: str, total: str) -> Column:
    """A smoothed share in billionths, as a whole number."""
    return F.expr(f"1 + ({SCALE}BD * ({n} + 2)) div ({total} + 2 * terms)")


def _distance(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _both_use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for the terms of a batch that both sources of a pair use, summed by pair."""

    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    for batch in batches:
        sizes = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)
        if not sizes.sum():
            continue
        uses = batch.column(1).flatten()
        names = uses.field(0).dictionary_encode()
        source, share, missing = names.indices.to_numpy(), uses.field(1).to_numpy(), uses.field(2).to_numpy()
        langs = batch.column(0).dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy(), sizes).astype(np.int64)
        first, partners = np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)
        ends, at = np.cumsum(partners), 0
        while at < len(partners):
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + PAIRS, "right")))
            n = partners[at:end]
            left = np.repeat(np.arange(at, end), n)
            right = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:end], n)
            left, right = left[left != right], right[left != right]
            p, q, no_p, no_q = share[left], share[right], missing[left], missing[right]
            value = distance(p, q) - distance(p, no_q) - distance(no_p, q) + distance(no_p, no_q)
            pair, place = np.unique((lang[left] * len(names.dictionary) + source[left]) * len(names.dictionary) + source[right],
                                    return_inverse=True)
            sums = np.zeros(len(pair), np.int64)
            np.add.at(sums, place, value)
            pair, item = np.divmod(pair, len(names.dictionary))
            own_lang, own = np.divmod(pair, len(names.dictionary))
            yield pa.RecordBatch.from_arrays([
                langs.dictionary.take(pa.array(own_lang)), names.dictionary.take(pa.array(own)),
                names.dictionary.take(pa.array(item)), pa.array(sums),
            ], names=["lang", "source", "item", "value"])
            at = end


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = 10, lang_col: str = "lang",
                      source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How far each source is from the others of its language, and the terms it favours.

    Rows with part ``pair`` give every other source of the language; ``value``
    sums, over the language's terms, the squared difference of both shares
    divided by their sum.  Rows with part ``term`` give the ``top_terms`` terms
    that the source uses more than its language does, by the same measure.
    ``rank`` orders each part from the largest value.  Shares count billionths
    and all arithmetic is exact.  Null texts, languages and sources count as
    empty strings.  A language without terms has pairs with value 0.
    """
    text, lang, source = (F.coalesce(F.col(c), F.lit("")) for c in (text_col, lang_col, source_col))
    docs = docs.select(text.alias("text"), lang.alias("lang"), source.alias("source"))
    postings = stored(index(docs, min_documents), "source-divergence")
    uses = postings.select(
        "lang", "term", F.aggregate("n", F.lit(0).cast("long"), lambda a, b: a + b).alias("lang_n"),
        F.inline(F.arrays_zip("source", "n")))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = postings.groupBy("lang").agg(F.count("*").alias("terms")).join(
        totals.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang")
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "lang_total"]).withColumn(
        "missing", F.when(F.col("terms") > 0, _share("0L", "total")).otherwise(1))
    groups = stored(groups, "source-divergence")

    shares = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "missing", _share("n", "total").alias("p"), _share("lang_n", "lang_total").alias("q"))
    favoured = shares.filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))

    others = groups.select("lang", F.col("source").alias("item"), F.col("missing").alias("item_missing"))
    base = groups.join(others, "lang").filter("source != item").select(
        "lang", "source", "item", (F.col("terms") * _distance("missing", "item_missing")).alias("value"))
    alone = shares.groupBy("lang", "source", "missing", "p").count().join(others, "lang").filter("source != item")
    correction = _distance("p", "item_missing") - _distance("missing", "item_missing")
    alone = alone.groupBy("lang", "source", "item").agg(F.sum(F.col("count") * correction).alias("value"))
    mirrored = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    both = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "missing")).alias("uses")).select(
        "lang", "uses").mapInArrow(_both_use, "lang string, source string, item string, value long")
    pairs = base.union(alone).union(mirrored).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def ranked(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.withColumn("rank", F.row_number().over(order))

    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return ranked(pairs).union(ranked(favoured).filter(F.col("rank") <= top_terms))


def document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit over all documents."""
    return source_divergence(spark.read.parquet(table_path(tables_dir, "documents")))
