"""Quality rules, source divergence and infilling on small rows made up for the tests, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagetide.llm import divergence, infilling, quality

COLUMNS = "doc_id long, text string, lang string, source string, n long, form string, value string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé", k=draw.randint(1, 3))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, nulls in every column, copies, one very long text, and columns with clashing names."""
    texts = [None, "", " \n", "<P>marked", "é", "Zwölf Boxkämpfer 漢字 <jagen>!", "a" * 200_000, "漢" * 50_000, "a b " * 300]
    texts += [" ".join(words(99, 60_000)), "same line\n\nsame line\n \nsame line\nother\n same line"] * 2
    texts += [" ".join(words(i, 30 + i)).capitalize() + ". It's " for i in range(60)]
    rows = [(i, t, None if i % 11 == 3 else ("aa", "bb")[i % 2], None if i % 7 == 1 else f"s{i % 5}", None, "x", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def test_infilling_restores_every_text(docs):
    found = infilling.fill_in_middle(docs).withColumn("again", infilling.restored(F.col("output"), F.col("form")))
    texts, forms = {r.doc_id: r.text or "" for r in docs.collect()}, Counter()
    for r in found.collect():
        text = texts[r.doc_id]
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        assert r.again == text and r.n == len(units)
        forms[r.form] += 1
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
        else:
            ends = {0, *np.cumsum([len(u) for u in units]).tolist()}
            assert {r.prefix_chars, r.prefix_chars + r.middle_chars} <= ends
            start = {"psm": "<P>" + text[:r.prefix_chars] + "<S>", "spm": "<S>" + text[r.prefix_chars + r.middle_chars:] + "<P>"}
            assert r.output.startswith(start[r.form])
    assert set(forms) == {"plain", "psm", "spm"} and sum(forms.values()) == len(texts)


def test_shared_passages_share_chunks():
    shared = " ".join(words(5, 5000)).encode()
    one, other = (set(infilling.chunk_bounds(front + shared)) for front in (b"", b"another start "))
    moved = {end - len(b"another start ") for end in other}
    assert len(one & moved) > 0.8 * len(one)


def test_full_chunk_cache_changes_nothing():
    text = " ".join(words(6, 3000)).encode()
    assert infilling.ChunkCounts(cache_bytes=100).cuts(text, (777, 123456)) == infilling.ChunkCounts().cuts(text, (777, 123456))


def brute_divergence(rows, min_documents: int, top: int) -> set:
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]
        uses[r.lang or "", r.source or ""].update(terms)
        holders[r.lang or ""].update(set(terms))
    found = set()
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= min_documents]
        own = {source: c for (own_lang, source), c in uses.items() if own_lang == lang}
        own[None] = sum(own.values(), Counter())
        share = {}
        for source, c in own.items():
            total = sum(c[t] for t in kept)
            share[source] = [1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept]
        for source in set(own) - {None}:
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(share[source], share[s], strict=True)), s)
                     for s in own if s not in (source, None)]
            terms = [(-((p - q) ** 2 // (p + q)), t) for t, p, q in zip(kept, share[source], share[None], strict=True)
                     if own[source][t] and p > q]
            found |= {(lang, source, "pair", s, -v, i) for i, (v, s) in enumerate(sorted(pairs), 1)}
            found |= {(lang, source, "term", t, -v, i) for i, (v, t) in enumerate(sorted(terms)[:top], 1)}
    return found


@pytest.mark.parametrize("block, pairs", [(300_000, 500_000), (50, 3)])
def test_divergence_equals_brute_force(docs, monkeypatch, block, pairs):
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", block)
    monkeypatch.setattr(divergence, "PAIRS", pairs)
    for min_documents in (3, 1000):
        found = divergence.source_divergence(docs, min_documents).collect()
        want = brute_divergence(docs.collect(), min_documents, 10)
        assert len(found) == len(want) and set(map(tuple, found)) == want


def test_texts_with_many_terms_share_a_run():
    text = " ".join(map("".join, islice(product("abcdefghij", repeat=6), 310_000)))
    batch = pa.RecordBatch.from_pydict({"text": [text, text.upper()], "lang": ["en"] * 2, "source": ["web"] * 2})
    (run,) = divergence._runs(iter([batch]))
    assert run.num_rows == 310_000 and set(run["n"].to_pylist()) == set(run["docs"].to_pylist()) == {2}


def brute_measures(text: str) -> tuple:
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(found, found[1:], found[2:], strict=False))
    covered = {i + j for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force(docs):
    for r in docs.collect():
        assert quality.measures((r.text or "").encode()) == brute_measures(r.text or "")


def test_quality_is_learned_from_labels(spark):
    rows, labels = [], []
    for i in range(1600):
        text = words(i, 80)
        poor, rude = i % 4 == 0, i % 5 == 0
        if rude:
            text[i % 80] = ("dolt", "oaf")[i % 2]  # made-up insults of this test
        rows.append((i, " ".join(w + "##" if poor else w for w in text)))
        if i < 1400:
            labels.append((i, int(not poor), int(rude)))
    docs = spark.createDataFrame([*rows, (2000, None), (2001, "few words"), (2002, "on and on " * 50)], "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (3, None, None)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality.judge(docs, quality.train(docs, labels)).collect()}
    assert len(found) == 1603 and all(found[i].base_failed and not found[i].kept for i in (2000, 2001, 2002))
    right = [found[i].kept == (i % 4 != 0 and i % 5 != 0) for i in range(1400, 1600)]
    assert np.mean(right) > 0.9


def test_quality_without_labels_and_without_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = quality.judge(docs, quality.train(docs, labels)).collect()
    assert all(r.kept != r.base_failed and r.quality is None for r in found) and len(found) == docs.count()
    empty = docs.limit(0)
    for made in (quality.judge(empty, {}), infilling.fill_in_middle(empty), divergence.source_divergence(empty)):
        assert made.collect() == []
