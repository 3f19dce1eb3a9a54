"""Likelihoods: exact counts, a proper distribution, and held-out texts. Texts are made up."""

from __future__ import annotations

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from matchmart.llm.language_model import score_documents


def text(seed: int) -> str:
    rng = random.Random(seed)
    own = ["red", "green", "blue"] if seed % 2 else ["eins", "zwei", "drei"]
    return " ".join(rng.choice(own) + rng.choice(["", "", "", str(rng.randint(0, 500))]) for _ in range(60))


def test_counts_are_exact_and_the_model_beats_them(spark):
    rows = [(i, text(i)) for i in range(300)] + [(300, None), (301, ""), (302, "Red RED\tred\x0bnew"), (302, "red " * 15_000), (None, "blue")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    training = docs.where("doc_id < 200")
    found = score_documents(spark, docs, training, frequent=40)
    counts = Counter(word for _, t in rows[:200] for word in [*t.split(), ""])
    total = sum(counts.values())
    expected = Counter()
    for doc_id, value in rows:
        words = [*(value or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        expected[doc_id, len(words), sum(counts[w] > 0 for w in words), total, round(base, 4)] += 1
    got = found.collect()
    assert Counter((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in got) == expected
    held_out = [r for r in got if r["doc_id"] is not None and 200 <= r["doc_id"] < 300]
    assert all(r["score"] > r["base_score"] for r in held_out) and all(r["score"] < 0 for r in got)


def test_the_model_learns_from_the_ends_of_long_texts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["red", "green", "blue"], k=600)) + " ping pong" * 300 for _ in range(200)]
    docs = spark.createDataFrame([(1, "ping pong " * 100)], "doc_id long, text string")
    row = score_documents(spark, docs, spark.createDataFrame([(t,) for t in texts], "text string")).first()
    assert row["score"] > 0.5 * row["base_score"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = score_documents(spark, docs, docs.where(F.lit(False))).collect()
    assert [(r["n_known"], r["train_tokens"], r["base_score"]) for r in found] == [(0, 0, 0.0)] * 2
