"""Benchmark passages against a search that compares every window."""

from __future__ import annotations

import hashlib
import random
import re

from matchmart.llm.decontaminate import contamination_report, find_passages, remove_passages

# Items and documents here are made up for the test.
ITEMS = [
    (1, "One two three four five six seven eight nine ten eleven twelve"),
    (2, "short item here"),
    (10, "two three four five six seven eight nine ten eleven and more of it"),
    (3, None),
    (4, " .,; "),
    (5, "a a a a a a a a a a a a"),
]
DOCS = [
    (1, "Before: ONE two, three-four five six seven eight nine ten eleven twelve! After all this there are several more words here."),
    (2, "this short item here is whole; short item is not"),
    (3, None),
    (4, ""),
    (5, "a " * 30),
    (6, "nothing to see"),
    (7, "eins two three four five six seven eight nine ten"),
    (8, "été " * 2000 + "two three four five six seven eight nine ten eleven"),
]
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, window=10):
    rows = {}
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            own = words_of(item)
            size = min(window, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if own and tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(item_id)
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        rows[doc_id] = (len(words), len(hit), len(found), digest, bool(hit))
    return rows


def report(spark, docs, items, **settings):
    found = find_passages(
        spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), **settings
    )
    return {r[0]: tuple(r[1:]) for r in contamination_report(found).collect()}


def test_report_matches_window_search(spark):
    assert report(spark, DOCS, ITEMS) == expected(DOCS, ITEMS)


def test_blocks_give_the_same_result(spark):
    assert report(spark, DOCS, ITEMS, max_bytes=60) == expected(DOCS, ITEMS)


def test_random_texts_of_few_words(spark):
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choices("abc", k=n))
    items = [(i, text(rng.randint(1, 14))) for i in range(12)]
    docs = [(i, text(rng.randint(0, 60))) for i in range(40)]
    assert report(spark, docs, items, window=6) == expected(docs, items, 6)


def test_empty_benchmark(spark):
    assert report(spark, DOCS, []) == expected(DOCS, [])


def test_removal_keeps_other_text_and_columns(spark):
    docs = spark.createDataFrame([(i, t, "s") for i, t in DOCS], "doc_id long, text string, passages string")
    clean = remove_passages(spark, docs, spark.createDataFrame(ITEMS, "item_id long, text string"), max_coverage=0.6)
    assert clean.schema == docs.schema
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert texts[1] == "Before: ! After all this there are several more words here."
    assert texts[2] == "this  is whole; short item is not"
    assert 5 not in texts
    assert {k: texts[k] for k in (3, 4, 6, 7)} == {k: dict(DOCS)[k] for k in (3, 4, 6, 7)}
