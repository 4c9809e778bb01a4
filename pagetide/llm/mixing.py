"""Mixes a corpus to target weights by iterative proportional fitting (raking).

Tokens are counted per cell, a combination of source, language and topic.  The
cells are raked until their totals meet the target share of every source, every
language and every topic, and documents are then sampled with their cell's
calibrated probability.  Only cells, never documents, reach the driver; values
without a target share one cell value, so targets bound the number of cells.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.texts import stored
from pagetide.session import table_path

MOST = {"source": 0.25, "lang": 0.5, "topic": 1.0}  # largest share of the tokens for any one value
LEAST_KEPT = 0.8  # share of all tokens that stays even if a value then exceeds its largest share
ROUNDS = 200
NAMED = 1000  # values per column with a target of their own; the rest share one
REST = "\x00rest"

Targets = Mapping[str, Mapping[str, float]]


def token_count(text: Column) -> Column:
    """Number of words between ASCII white space; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_topic(text: Column) -> Column:
    """A coarse topic from a text's form: tables, licences, credentials, symbols, or prose.

    Forms say nothing about worth, so by default each keeps its observed share.
    """
    return (
        F.when(text.isNull() | (F.length(text) == 0), "empty")
        .when(text.contains(" | "), "tables")
        .when(text.contains("License"), "licences")
        .when(text.contains("password=") | text.contains("token ="), "credentials")
        .when(text.contains("%%%") | text.contains("###"), "symbols")
        .otherwise("prose")
    )


def capped_targets(cells: DataFrame, most: Mapping[str, float]) -> tuple[dict[str, dict[str, float]], float]:
    """Target shares per column, and the share of all tokens to keep.

    Values above ``most`` are cut down to it while the others stay whole, as far
    as ``LEAST_KEPT`` allows.  No target exceeds what its value can supply.
    """
    totals = {}
    for column in most:
        found = cells.groupBy(F.coalesce(F.col(column), F.lit(REST)).alias("v")).agg(F.sum("tokens").alias("n"))
        found = found.filter("n > 0")
        top = {r.v: float(r.n) for r in found.orderBy(F.desc("n"), "v").limit(NAMED).collect()}
        rest = float(found.agg(F.sum("n")).first()[0] or 0) - sum(top.values())
        if rest > 0:
            top[REST] = top.get(REST, 0.0) + rest
        totals[column] = top
    weights = {column: np.array([*top.values()]) for column, top in totals.items()}
    share = max(LEAST_KEPT, min((kept_share(weights[c], limit) for c, limit in most.items()), default=1.0))
    return {
        c: dict(zip(totals[c], capped(weights[c], reachable(weights[c], limit, share)).tolist(), strict=True))
        for c, limit in most.items()
    }, share


def below_largest(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For k = 1, 2, ...: k, and the share of all but the k largest weights."""
    shares = np.sort(weights)[::-1] / max(weights.sum(), 1)
    return np.arange(1, len(shares) + 1), np.append(np.cumsum(shares[::-1])[::-1][1:], 0.0)[:len(shares)]


def kept_share(weights: np.ndarray, most: float) -> float:
    """The share left once no value exceeds ``most`` (or an equal share, if larger) and smaller ones stay whole."""
    k, tail = below_largest(weights)
    room = 1 - k * max(most, 1 / max(len(k), 1))
    return float((tail[room > 1e-9] / room[room > 1e-9]).min(initial=1.0))


def reachable(weights: np.ndarray, most: float, share: float) -> float:
    """``most``, or the smallest limit above it at which the values can supply ``share`` of all tokens."""
    k, tail = below_largest(weights)
    return float(((1 - tail / share) / k).max(initial=most))


def capped(weights: np.ndarray, most: float) -> np.ndarray:
    """Shares proportional to ``weights`` but at most ``most``, or equal ones if that can't be."""
    shares = weights / max(weights.sum(), 1)
    if most * len(shares) <= 1:
        return np.full(len(shares), 1 / max(len(shares), 1))
    full = np.zeros(len(shares), bool)
    while (shares > most + 1e-12).any():
        full |= shares > most
        shares = np.where(full, most, weights * (1 - most * full.sum()) / weights[~full].sum())
    return shares


def rake(tokens: np.ndarray, margins: Sequence[np.ndarray], share: float | None = None) -> np.ndarray:
    """Keep probability of each cell of the table ``tokens`` so that expected totals meet the margins' shares.

    ``share`` of all tokens is kept; by default as much as lets every value
    reach its target.  No document can be kept more than once: probabilities
    stay at most 1, and other cells make up for those at the limit.
    """
    others = [tuple(i for i in range(tokens.ndim) if i != axis) for axis in range(tokens.ndim)]
    if share is None:
        there = [tokens.sum(axis=o) / max(tokens.sum(), 1) for o in others]
        share = min((t[m > 0] / m[m > 0]).min(initial=1.0) for t, m in zip(there, margins, strict=True))
    goal, kept = share * tokens.sum(), tokens * share
    for _ in range(ROUNDS):
        before = kept
        for margin, other in zip(margins, others, strict=True):
            total = kept.sum(axis=other, keepdims=True)
            wanted = (goal * margin).reshape(total.shape)
            kept = np.minimum(tokens, kept * np.divide(wanted, total, out=np.zeros_like(total), where=total > 0))
        if np.abs(kept - before).max(initial=0) <= 1e-9 * max(goal, 1):
            break
    return np.divide(kept, tokens, out=np.zeros_like(kept), where=tokens > 0)


def calibrated(docs: DataFrame, columns: Mapping[str, Column], tokens: Column, targets: Targets | None = None,
               share: float | None = None) -> Column:
    """The keep probability of each document as an expression over ``docs``.

    ``columns`` gives the value of each marginal; without ``targets``, observed
    shares are limited to ``MOST`` as far as ``LEAST_KEPT`` allows.  A null value counts with those that have no
    target.  Cells without tokens keep everything.
    """
    names = list(columns)
    cells = docs.select(*(c.cast("string").alias(n) for n, c in columns.items()), tokens.alias("tokens"))
    cells = stored(cells.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "mixing")
    if not targets:
        targets, usual = capped_targets(cells, {n: MOST[n] for n in names})
        share = usual if share is None else share
    values = [list(dict.fromkeys([*targets[n], REST])) for n in names]
    known = [F.when(F.col(n).isin(*v), F.col(n)).otherwise(REST).alias(n) for n, v in zip(names, values, strict=True)]
    table = np.zeros([len(v) for v in values])
    for *cell, n in cells.select(*known, "tokens").groupBy(*names).agg(F.sum("tokens")).collect():
        table[tuple(v.index(x) for v, x in zip(values, cell, strict=True))] = n
    margins = [np.array([targets[n].get(x, 0.0) for x in v]) for n, v in zip(names, values, strict=True)]
    odds = np.where(table > 0, rake(table, margins, share), 1.0)
    # a cell's place in the flattened table: each value's position times the size of the columns after it
    places = []
    for i, (column, own) in enumerate(zip(columns.values(), values, strict=True)):
        found = F.array_position(F.lit(own), column.cast("string"))
        place = F.when(F.coalesce(found, F.lit(0)) > 0, found - 1).otherwise(own.index(REST))
        places.append(place * reduce(mul, table.shape[i + 1:], 1))
    return F.element_at(F.lit(odds.ravel().tolist()), (sum(places[1:], places[0]) + 1).cast("int"))


def marginals() -> dict[str, Column]:
    """The values by which documents are balanced."""
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": text_topic(F.col("text"))}


def drawn(id_col: str, text_col: str, seed: int = 0) -> Column:
    """A uniform number from 0 to 1 that depends only on the document and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 40)) / (1 << 40)


def mix_documents(docs: DataFrame, targets: Targets | None = None, share: float | None = None) -> DataFrame:
    """The sampled documents, columns unchanged.

    Marginals are source, lang and topic.  The draw depends on identifier and
    text alone: reruns keep the same documents, and repeated rows stay or go
    together.  Nulls anywhere count as a value without a target; empty texts
    have no tokens and are kept with their cell; an empty table stays empty.
    """
    chance = calibrated(docs, marginals(), token_count(F.col("text")), targets, share)
    return docs.filter(drawn("doc_id", "text") < chance)


def document_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its cell, tokens, calibrated keep probability, and whether the sample keeps it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    tokens = token_count(F.col("text"))
    chance = calibrated(docs, marginals(), tokens)
    return docs.select(
        "doc_id", *(c.alias(n) for n, c in marginals().items()), tokens.alias("tokens"), chance.alias("keep_probability"),
        (drawn("doc_id", "text") < chance).alias("kept"),
    )
