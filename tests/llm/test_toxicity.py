"""Toxicity scoring and the recurrent layer. Texts and insults are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from matchmart.llm import gru
from matchmart.llm.toxicity import STRIDE, WINDOW, _triples, sample_labelled, score_toxicity, windows


def text(seed: int, toxic: bool, size: int = 80) -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(["ba", "lo", "mi", "ter", "sun"], k=2)) for _ in range(size)]
    if toxic:
        for place in rng.sample(range(size), 3):
            words[place] = rng.choice(["grobnik", "fulzig", "snarfle"])
    return " ".join(words)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    inputs, weights, state = rng.normal(size=(5, 3, 12)), rng.normal(size=(4, 12)), np.zeros((3, 4))
    pull = rng.normal(size=(5, 3, 4))
    loss = lambda: float((gru.run(inputs, weights, state) * pull).sum())
    _, d_inputs, d_weights = gru.run_back(inputs, weights, state, lambda _: pull)
    for array, gradient in ((inputs, d_inputs), (weights, d_weights)):
        for place in [tuple(rng.integers(n) for n in array.shape) for _ in range(20)]:
            array[place] += 1e-6
            more = loss()
            array[place] -= 2e-6
            assert abs((more - loss()) / 2e-6 - gradient[place]) < 1e-5
            array[place] += 1e-6


def test_windows_cover_every_word_and_overlap():
    for size in (0, 1, WINDOW, WINDOW + 1, 200):
        found = windows(np.arange(1, size + 1))
        assert set(found.ravel()) - {0} == set(range(1, size + 1))
        assert all(found[i + 1][0] == found[i][0] + STRIDE for i in range(len(found) - 1))


def test_triples_of_a_word_do_not_depend_on_its_neighbours():
    alone, _ = _triples([b"word"])
    among, starts = _triples([b"a", b"word", b"xyz"])
    assert list(among[starts[1] : starts[2]]) == list(alone) and len(alone) == 4


def test_held_out_texts(spark):
    rows = [(i, text(i, i % 4 == 0), "x") for i in range(400)]
    rows += [(900, None, "x"), (901, "", "x"), (902, text(902, False, 20_000), "x"), (903, text(903, False, 5000) + " grobnik fulzig", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5000, 1), (7, None)], "doc_id long, label int")
    found = {r["doc_id"]: r["score"] for r in score_toxicity(spark, docs, labels).collect()}
    assert len(found) == len(rows) and all(0 <= score <= 1 for score in found.values())
    held_out = range(300, 400)
    assert sum((found[i] >= 0.3) == (i % 4 == 0) for i in held_out) >= 97
    assert found[903] > 0.3 > found[902] and found[900] == found[901] < 0.3
    same = {r["score"] for r in score_toxicity(spark, docs, labels.where("label = 0")).collect()}
    assert max(same) < 0.1


def test_samples_hold_whole_texts_and_repeat(spark):
    docs = spark.createDataFrame([(i, "mild " * 3000 + f"end{i}") for i in range(30)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, label int")
    texts, found = sample_labelled(docs, labels, max_texts=10, max_characters=70_000)
    assert found.tolist() == [0] * 5 + [1] * 5
    assert all(b"end" in text for text in texts)
    assert sample_labelled(docs.repartition(7), labels.repartition(5), 10, 70_000)[0] == texts
    assert len(sample_labelled(docs, labels, 3, 10**9)[0]) == 6
