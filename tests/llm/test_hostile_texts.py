"""Texts made up to be slow or fatal for parsers end quickly with the right result."""

from __future__ import annotations

import time

from pagetide.llm import main_text, pseudonyms


def test_endless_mail_domains(spark):
    texts = ["x@" + "b." * 20_000, "write to ann@mail.example.com now", "x@" + "bb." * 100 + "com"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in pseudonyms.pseudonymise(docs, "key").orderBy("doc_id").collect()]
    assert found[0] == texts[0] and found[2] != texts[2]
    assert found[1].startswith("write to ") and found[1].endswith("@mail.example.com now") and "ann@" not in found[1]


def test_unclosed_tags_and_stray_ends():
    start = time.process_time()
    assert main_text.parse("<" + "a" * 1_000_000)[-1].text is not None
    deep = main_text.parse("<div>" * 20_000 + "</section>" * 20_000 + "text")
    assert deep[-1].text == "text" and time.process_time() - start < 20


def test_pages_that_mark_no_article(spark, tmp_path):
    def page(i: int) -> str:
        story = f"Story {i} tells in plain and simple words what happened there on that long day."
        return (f"<html><body><div class='menu'><ul><li><a href='/'>Home</a></li><li><a href='/x'>Topic {i}</a></li></ul></div>"
                f"<div class='story'><p>{story}</p><p>{story} It ended well.</p></div><div class='footer'>All rights {i}</div></body></html>")

    spark.createDataFrame([(i, f"u{i}", page(i)) for i in range(40)], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet")
    for r in main_text.page_texts(spark, str(tmp_path)).collect():
        assert r.text.startswith(f"Story {r.page_id} tells") and r.text.endswith("It ended well.") and r.text.count("\n\n") == 1
