"""Each training-data operator on small rows made up for the tests, against brute force, and on odd tables."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.llm import (
    exact_dedup, langid, lm_scores, main_text, mixing, neighbours, packing, pseudonyms, recurrent, url_lists,
)
from pagetide.operators.components import components

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, length string, key string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls in every column, blank, short and long texts, and columns with clashing names."""
    base = words(1, 300)
    texts = [None, "", " \n", "one two", "One  two", "one\ttwo", "12 34 .", "a" * 300_000, " ".join(words(9, 30_000))]
    texts += [" ".join(base), " ".join(base) + "\n", " ".join([*base[:-2], "x", "y"]), " ".join([*base[:150], *words(2, 150)])]
    texts += [" ".join(words(i, 20 + i)) + ". Né à Zürich!" for i in range(20, 50)]
    rows = [(i, t, None if i % 7 == 3 else ("aa", "bb")[i % 2], None if i % 5 == 1 else f"s{i % 3}", None, "x", None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.default_tokenizer()


def test_packing_round_trip(docs, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer, pieces, filled = Tokenizer.from_file(tokenizer_file), defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, tokenizer_file, window=128, block_tokens=2000).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        filled[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        whole = [i for _, ids in sorted(pieces[r.doc_id]) for i in ids]
        assert whole == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 128


def test_packing_words_like_whole_texts(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer, encoder, draw = Tokenizer.from_file(tokenizer_file), packing.WordEncoder(tokenizer_file), random.Random(5)
    for _ in range(300):
        text = "".join(draw.choices("aBcİΣσéß'sdt.,%#12 \n |<>-_ñ漢", k=40)) + " it's <|endoftext|> ΑΣ. foo.'s"
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_window():
    ids, offsets, used = packing.best_fit_decreasing([6, 7, 3, 4, 10], 10)
    assert used == 3 and ids[0] == ids[3] and ids[1] == ids[2] and offsets[3] == 6 and offsets[2] == 7


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
    want = {(i, min(ids), len(ids), i == min(ids), sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert set(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want


def test_repeated_rows_keep_one(docs):
    loaded_twice = docs.union(docs).union(docs.filter("doc_id < 12").withColumn("doc_id", F.lit(None).cast("long")))
    rows = exact_dedup.exact_duplicates(loaded_twice).collect()
    kept = [r.text_sha256 for r in rows if r.kept]
    assert len(rows) == loaded_twice.count() and len(kept) == len(set(kept)) and set(kept) == {r.text_sha256 for r in rows}
    left = exact_dedup.distinct_documents(loaded_twice)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in rows if r.kept)
    unnamed = docs.filter("doc_id = 3").withColumn("doc_id", F.lit(None).cast("long"))
    assert exact_dedup.distinct_documents(unnamed.union(unnamed)).count() == 1


def test_distinct_documents_are_shuffled_once(spark):
    left = exact_dedup.distinct_documents(spark.range(9).selectExpr("id AS doc_id", "string(id % 4) AS text"))
    assert left._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 3]


def test_trie_keeps_all_strings():
    trie, want, draw = exact_dedup.PatriciaTrie(), {}, random.Random(3)
    for i in range(2000):
        text = bytes(draw.choices(b"ab", k=draw.randint(0, 9)))
        trie.insert(text, i)
        first, n = want.get(text, (i, 0))
        want[text] = (min(first, i), n + 1)
    assert {t: (o, n) for t, o, n in trie.take()} == want


def shingles(text: str | None) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (95, 90)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((80, 90, 95), 80)


def test_language_id(docs):
    german, english = "der die und nicht ein schön über straße ", "the and of with that this hence water "
    spark = docs.sparkSession
    rows = [(i, (german if i % 2 else english) * (1 + i % 3), "de" if i % 2 else "en") for i in range(40)]
    trees = langid.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    probe = spark.createDataFrame([(1, "und die straße"), (2, "with the water"), (3, "12 !"), (4, None), (4, None)], "doc_id long, text string")
    found = langid.identify(probe, trees).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["de", "en", "und", "und", "und"]
    assert langid.identify(docs, {}).filter("lang_pred = 'und'").count() == docs.count()


def test_only_known_languages_stay(spark):
    # texts 100 to 102 are made up: letters at random, a language without labelled texts, and no letters
    german, english = "der die und nicht ein schön über straße ", "the and of with that this hence water "
    rows = [(i, (german if i % 2 else english) * (1 + i % 3), "de" if i % 2 else "en") for i in range(40)]
    rows += [(100, "xkqj zvwq pfgh qqzx jkwv bnmz xcvq " * 3, None), (101, "привет мир как дела сегодня " * 3, None), (102, "12 !", "en")]
    texts = spark.createDataFrame([*rows, (103, "the water", None)], "doc_id long, text string, lang string")
    left = langid.in_known_language(texts)
    assert left.columns == texts.columns and sorted(r.doc_id for r in left.collect()) == [*range(40), 103]
    unlabelled = texts.withColumn("lang", F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in langid.in_known_language(unlabelled).collect()) == [*range(40), 100, 101, 103]


def test_context_tree_is_a_probability():
    strings = next(langid.pieces([b"abracadabra abracadabra banana"]))[0]
    tree = langid.ContextTree(*np.unique(strings, return_counts=True))
    for context in (b"abr", b"xab", b"xyz"):
        prefix = int.from_bytes(context, "big") << 8
        assert np.exp2(-tree.bits(prefix + np.arange(256, dtype=np.uint32))).sum() == pytest.approx(1)


def test_raking_meets_its_targets():
    tokens = np.random.default_rng(0).uniform(50, 100, (3, 4))
    margins = [np.array([0.3, 0.3, 0.4]), np.array([0.25, 0.25, 0.2, 0.3])]
    kept = tokens * mixing.rake(tokens, margins, share=0.5)
    assert kept.sum() == pytest.approx(tokens.sum() / 2)
    assert np.allclose(kept.sum(axis=1) / kept.sum(), margins[0]) and np.allclose(kept.sum(axis=0) / kept.sum(), margins[1])


def test_rare_values_stay_whole_and_shrink_nothing(spark):
    rows = [(i, "word " * 100 + ("###" if i % 100 == 7 else ""), "bb" if i % 500 == 0 else "aa", f"s{i % 4}") for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    chance = mixing.calibrated(table, mixing.marginals(), mixing.token_count(F.col("text")))
    found = table.select("lang", F.col("text").contains("###").alias("symbols"), chance.alias("p")).collect()
    assert np.mean([r.p for r in found]) == pytest.approx(mixing.LEAST_KEPT, abs=0.01)
    assert min(r.p for r in found if r.lang == "bb") > 0.99
    assert np.mean([r.p for r in found if r.symbols]) == pytest.approx(np.mean([r.p for r in found if not r.symbols]), abs=0.01)


def test_default_targets_can_be_supplied():
    draw = np.random.default_rng(6)
    for n in (1, 2, 3, 5, 30):
        weights = draw.pareto(0.7, n) + 0.01
        for most in (0.25, 0.5, 1.0):
            share = max(mixing.LEAST_KEPT, mixing.kept_share(weights, most))
            targets = mixing.capped(weights, mixing.reachable(weights, most, share))
            assert targets.sum() == pytest.approx(1) and (share * targets <= weights / weights.sum() + 1e-9).all()


def test_mixing_keeps_columns_and_repeats(docs):
    first = mixing.mix_documents(docs)
    assert first.columns == docs.columns and 0 < first.count() < docs.count()
    assert {r.doc_id for r in first.collect()} == {r.doc_id for r in mixing.mix_documents(docs).collect()}


def test_url_lists_at_fetch_time(spark):
    entries = spark.createDataFrame(
        [("spam", "Bad.example", "add", "2025-01-10"), ("spam", "bad.example", "remove", "2025-02-01"),
         ("spam", "bad.example", "add", "2025-03-01"), ("ads", "x.bad.example", "add", "2025-01-20"), ("ads", None, "add", None)],
        "list string, domain string, action string, d string").withColumn("entry_date", F.col("d").cast("timestamp"))
    captures = [("http://x.bad.example/a", "2025-01-15"), ("https://u@X.bad.example.:80/", "2025-01-25"), ("//bad.example", "2025-02-01"),
                ("http://notbad.example", "2025-03-05"), (None, "2025-03-05"), ("http://bad.example", None), ("http://bad.example?q", "2025-03-05")]
    rows = spark.createDataFrame([(i, u, t) for i, (u, t) in enumerate(captures)], "id int, url string, t string")
    found = url_lists.judge_captures(rows.withColumn("fetched_at", F.col("t").cast("timestamp")), entries).orderBy("id").collect()
    assert [sorted(x["list"] for x in r.listed_by) for r in found] == [["spam"], ["ads", "spam"], [], [], [], [], ["spam"]]


def test_pseudonyms_keep_format_and_links(spark):
    # all values are made up for the test
    text = "a.b7@mail.example, 4111 1111 1111 1111; +1 (202) 555-0143 from 10.0.200.3 on 2024-02-29"
    same = "31/02/2024 999.1.1.1 4111 1111 1111 1112 v1.2"
    rows = spark.createDataFrame([(text,), ("x " + text,), (same,), (None,), ("",)], "text string")
    new = [r.text for r in pseudonyms.pseudonymise(rows, "k").collect()]
    shape = re.compile(r"[a-z]\.[a-z]\d@mail\.example, \d{4} \d{4} \d{4} \d{4}; \+1 \(2\d\d\) 5\d\d-\d{4} from [\d.]+ on \d{4}-\d\d-\d\d")
    assert shape.fullmatch(new[0]) and new[0] != text and new[1] == "x " + new[0] and new[2:] == [same, None, ""]
    many = spark.range(3000).select(F.col("id").alias("n")).select(F.expr(pseudonyms.permuted_number("n", 8, "k")).alias("p"),
                                                                 F.expr(pseudonyms.permuted("lpad(n, 4, '0')", "k")).alias("q"))
    assert many.select("p").distinct().count() == many.select("q").distinct().count() == 3000


def test_cards_among_other_numbers(spark):
    # all values are made up for the test; the card is a well-known test number
    card = "4111 1111 1111 1111"
    texts = [card, f"{card} 123", f"7 {card}", f"1 2 3 4 {card}", f"12 34 56 {card} 12/27", f"{card} {card} 9", f"{card} 1b",
             f"{card} 10.0.200.3", f"{card} 202-555-0143", "7 4111111111111111", "1 2 3 4 5 6 7 8 9 10 11 12 " * 2000]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    new = [r.text for r in pseudonyms.pseudonymise(rows, "k").orderBy("n").collect()]
    other = new[0]
    assert other != card and re.fullmatch(r"4\d{3} \d{4} \d{4} \d{4}", other)
    assert new[1:7] == [t.replace(card, other) for t in texts[1:7]]
    for i, neighbour in ((7, "10.0.200.3"), (8, "202-555-0143")):
        assert new[i].startswith(other + " ") and neighbour not in new[i]
    assert new[9] == "7 " + other.replace(" ", "")
    assert len(new[10]) == len(texts[10])


def test_neighbours_are_exact_at_full_reach(spark):
    draw = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in draw.normal(size=6) * (1 + i % 3)]) for i in range(1500)]
    odd = [(2000, None), (2001, [0.0] * 6), (2002, [float("nan")] * 6), (2003, [None] * 6), (2004, vectors[0][1])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in neighbours.nearest(table, table.filter("vec_id % 100 = 0"), 5, reach=1.0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    usable = dict([*vectors, odd[-1]])
    for q in range(0, 1500, 100):
        scores = sorted((-float(np.dot(usable[q], v)), i) for i, v in usable.items() if i != q)
        assert got[q] == [i for _, i in scores[:5]]
    assert set(got) == set(range(0, 1500, 100))


def test_main_text(spark):
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul></nav>"
            "<article><h1>Title {0}</h1><p>First &amp; long   sentence number {0}.<p>Second <b>one</b>, with more words.</article>"
            "<script>var x='<p>no</p>'</script><footer>Imprint</footer></body></html>")
    rows = [(i, page.format(i), "u") for i in range(60)] + [(60, None, None), (61, "", None), (62, "<p", "u"), (0, page.format(0), "u")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = {r.page_id: r.html for r in main_text.extract(pages, main_text.train(pages)).collect()}
    assert found[7] == "Title 7\n\nFirst & long sentence number 7.\n\nSecond one, with more words."
    assert found[60] == found[61] == ""


def test_recurrent_gradients_and_scores():
    weights = {k: v.astype(float) for k, v in recurrent.initial(np.arange(64), 9).items()}
    draw = np.random.default_rng(1)
    weights = {k: v + draw.normal(0, 0.2, v.shape) for k, v in weights.items()}
    window, state = draw.integers(0, 65, (4, 3)), draw.normal(size=(3, recurrent.HIDDEN))
    slopes = recurrent.gradients(weights, window, state, 0)[2]
    every = np.zeros_like(weights["word_in"])
    every[np.unique(window)] = slopes["word_in"]  # given for the window's words alone
    slopes["word_in"] = every
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        losses = []
        for change in (1e-4, -1e-4):
            moved = {k: v.copy() for k, v in weights.items()}
            moved[name][at] += change
            losses.append(recurrent.gradients(moved, window, state, 0)[0])
        assert slope[at] == pytest.approx((losses[0] - losses[1]) / 2e-4, rel=1e-2)
    one = np.array([5, 64, 7, 0])
    together = recurrent.score(weights, np.concatenate([one, [3, 0], one]), np.array([4, 2, 4]), 0)
    assert together[0] == pytest.approx(together[2]) == pytest.approx(recurrent.score(weights, one, np.array([4]), 0)[0])


@pytest.mark.parametrize("size", [1, 30])
def test_softmax_block_by_block_equals_the_whole(size):
    draw = np.random.default_rng(2)
    states, weights = draw.normal(0, size, (recurrent.ROWS * 2 + 5, 17)), draw.normal(size=(40, 17))
    slopes = np.empty_like(weights)
    with np.errstate(over="ignore"):
        logs, back = recurrent.softmax(states, weights, slopes)
    odds = states @ weights.T
    top = odds.max(axis=1, keepdims=True)
    shares = np.exp(odds - top)
    total = shares.sum(axis=1, keepdims=True)
    shares /= total
    assert np.allclose(logs, (top + np.log(total)).ravel())
    assert np.allclose(slopes, shares.T @ states) and np.allclose(back, shares @ weights)


def test_softmax_by_groups_with_odds_beyond_single_precision():
    draw = np.random.default_rng(3)
    states, weights = draw.normal(0, 1, (50, 17)).astype(np.float32), draw.normal(size=(40, 17)).astype(np.float32)
    states[30] = weights[25] * 5.5  # e to the power of about 90 overflows
    cuts, starts, slopes = np.array([0, 20, 20, 50]), np.array([0, 10, 15, 40]), np.zeros_like(weights)
    with np.errstate(over="ignore", invalid="ignore"):
        logs, back = recurrent.softmax(states, weights, slopes, cuts, starts)
    assert np.isfinite(logs).all() and np.isfinite(back).all() and np.isfinite(slopes).all()
    assert not slopes[10:15].any()  # no state meets these
    for rows, members in ((slice(0, 20), slice(0, 10)), (slice(20, 50), slice(15, 40))):
        odds = np.exp(np.minimum(states[rows].astype(float) @ weights[members].T.astype(float), 80))
        total = odds.sum(axis=1, keepdims=True)
        assert np.allclose(logs[rows], np.log(total).ravel(), atol=1e-4)
        assert np.allclose(slopes[members], (odds / total).T @ states[rows], atol=1e-3)
        assert np.allclose(back[rows], odds / total @ weights[members], atol=1e-3)


def test_documents_of_many_lengths_are_rated_together(monkeypatch):
    calls, predict = [], recurrent.predict
    monkeypatch.setattr(recurrent, "predict", lambda w, words, *rest: calls.append(len(words)) or predict(w, words, *rest))
    lengths = np.arange(1, 200)
    words = np.random.default_rng(4).integers(1, 65, lengths.sum())
    words[np.cumsum(lengths) - 1] = 0
    found = recurrent.score(recurrent.initial(np.arange(64), 9), words, lengths, 0)
    assert calls == [len(words)]  # although the lanes of words end one after another
    assert len(found) == len(lengths) and (found < 0).all()


def test_lm_counts(docs):
    rows = lm_scores.score_documents(docs, docs.filter("doc_id % 2 = 0")).collect()
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")), None] for r in docs.collect()}
    counts = defaultdict(int)
    for i, own in tokens.items():
        for w in own if i % 2 == 0 else []:
            counts[w] += 1
    total, kinds = sum(counts.values()), len(counts)
    assert len(rows) == len(tokens)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts.get(w, 0) > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (total + kinds + 1)) for w in own))
        assert r.score < 0


def test_lm_learns_from_context_beyond_frequent_words(spark):
    # every text draws on one half of 4,000 equally frequent words, so its first words tell which half follows
    draw = np.random.default_rng(8)
    rows = [(i, " ".join(f"w{x}" for x in draw.integers(0, 2000, 60) * 2 + i % 2)) for i in range(6000)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    found = lm_scores.score_documents(texts.filter("doc_id < 200"), texts.filter("doc_id >= 200"))
    gain = found.agg((F.sum("score") - F.sum("base_score")) / F.sum("n_tokens")).first()[0]
    assert gain > 0.15  # knowing the half is worth 0.3
