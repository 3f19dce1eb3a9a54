"""Language identification: held-out accuracy, a plain parser, odd rows."""

from __future__ import annotations

import random

import numpy as np

from matchmart.llm.common import read_columns, remainder
from matchmart.llm.language import Parser, _symbols, identify_languages, relabel, sample_texts, train

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "eng", "ölt", "und"]}


def sample(lang: str, words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def slow_phrases(text: str, sample_text: str) -> int:
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end <= len(text) and text[start:end] in sample_text:
            end += 1
        count, start = count + 1, max(end - 1, start + 1)
    return count


def test_phrases_are_the_longest_matches():
    samples = {lang: sample(lang, 60, 1) for lang in SYLLABLES}
    parser = Parser(train(samples))
    texts = [sample("aa", 20, 2), sample("bb", 9, 3), "k", "katoto kaka"]
    found = parser.phrases([_symbols(t, parser.table) for t in texts])
    expected = [[slow_phrases(t, samples[lang]) for t in texts] for lang in sorted(samples)]
    known = np.array([[set(t) <= set(samples[lang]) for t in texts] for lang in sorted(samples)])
    assert (found[known] == np.array(expected)[known]).all()


def test_large_alphabets_keep_every_letter():
    rng = random.Random(4)
    scripts = {"low": range(0x4E00, 0x4E00 + 900), "high": range(0x5E00, 0x5E00 + 900), "few": range(0x3B1, 0x3BA)}
    words = {lang: ["".join(map(chr, rng.choices(letters, k=3))) for _ in range(400)] for lang, letters in scripts.items()}
    write = lambda lang, size: "".join(rng.choices(words[lang], k=size))
    samples = {lang: "".join(map(chr, scripts[lang])) + write(lang, 1500) for lang in scripts}
    parser = Parser(train(samples))
    texts = [write(lang, 60) for lang in scripts for _ in range(5)]
    assert parser.identify(texts)[0] == [lang for lang in scripts for _ in range(5)]
    found = parser.phrases([_symbols(t, parser.table) for t in texts])
    own = sorted(samples).index("low")
    assert found[own][:5].tolist() == [slow_phrases(t, samples["low"]) for t in texts[:5]]


def test_samples_come_from_all_parts_of_a_text(spark):
    rows = [("aa", f"{i} " + "start " * 200 + "later " * 2000) for i in range(20)]
    found = sample_texts(spark.createDataFrame(rows, "lang string, text string"), 20_000)["aa"]
    assert found.count("later") > 3 * found.count("start")


def test_odd_texts(spark):
    labelled = [(lang, sample(lang, 50, i)) for i in range(5) for lang in SYLLABLES] + [(None, "x"), ("aa", None)]
    learned = spark.createDataFrame(labelled, "lang string, text string")
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, sample("aa", 8, 9)), (5, sample("bb", 30_000, 9)), (6, "漢字"), (6, "漢字")]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, score string")
    found = [tuple(r) for r in identify_languages(spark, docs, learned).orderBy("doc_id").collect()]
    assert [f[1] for f in found[:5]] == ["und", "und", "und", "aa", "bb"]
    assert [f[2] for f in found[:3]] == [0, 0, 0] and found[3][2] > 0.5 and found[5] == found[6] != "und"
    nothing = identify_languages(spark, docs, learned.limit(0)).collect()
    assert {r["lang_pred"] for r in nothing} == {"und"}


def test_relabel_drops_only_texts_without_a_language(spark):
    rows = [(i, sample(lang, 30, i), lang, i) for i in range(8) for lang in SYLLABLES] + [(9, "12", "aa", 1), (10, None, "aa", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int")
    kept = relabel(spark, docs)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == sorted(rows[:-2])


def test_held_out_accuracy(spark, sf001):
    docs = read_columns(spark, sf001, "documents", "doc_id", "text", "lang")
    found = identify_languages(spark, docs, docs.where(remainder("doc_id", 4) != 2))
    held_out = docs.where(remainder("doc_id", 4) == 2).join(found, "doc_id").select("lang", "lang_pred").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) > 0.95 * len(held_out)
