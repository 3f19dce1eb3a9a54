"""Periodic runs against a search through all periods."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np

from matchmart.llm.periodic import collapse_runs, find_runs, runs_of, runs_report
from matchmart.llm.suffix_tree import SuffixTree


def slow_runs(words: list, least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, least_periods * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def texts(rng: random.Random):
    for _ in range(300):
        parts = []
        for _ in range(rng.randrange(4)):
            unit = [rng.choice("abcd") for _ in range(rng.randrange(1, 6))]
            parts += (unit * rng.randrange(1, 9))[: rng.randrange(1, 40)] + [rng.choice("abx") for _ in range(rng.randrange(3))]
        yield parts


def test_runs_match_a_search_through_all_periods():
    for words in texts(random.Random(1)):
        assert find_runs([w.encode() for w in words]) == slow_runs(words), words
        if words:
            assert runs_of(np.array([ord(w) for w in words])) == slow_runs(words), words


def test_common_extensions_and_ranks():
    rng = random.Random(2)
    for _ in range(30):
        symbols = [rng.randrange(1, 4) for _ in range(rng.randrange(2, 40))]
        tree = SuffixTree(symbols)
        pairs = [(a, b) for a in range(len(symbols) + 1) for b in range(len(symbols) + 1) if a != b]
        a, b = np.array(pairs).T
        shared = [next((n for n, (x, y) in enumerate(zip(symbols[i:], symbols[j:])) if x != y), len(symbols) - max(i, j)) for i, j in pairs]
        assert tree.common(a, b).tolist() == shared
        for reverse, sign in ((False, 1), (True, -1)):
            order = sorted(range(len(symbols) + 1), key=lambda i: [sign * s for s in symbols[i:]])
            assert np.argsort(tree.ranks(reverse)).tolist() == order


def test_report_of_odd_rows(spark):
    laugh = "well " + "ha " * 9 + "ho"
    rows = [(1, None, 0), (2, "", 0), (3, "one two", 0), (4, laugh, 0), (4, laugh, 0), (None, "\t".join("ab" * 3000) + "\n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int")
    found = {r["doc_id"]: r.asDict() for r in runs_report(collapse_runs(docs)).collect()}
    empty = sha256(b"").hexdigest()
    nothing = {"n_runs": 0, "start": None, "length": None, "period": None, "exponent_milli": None, "runs_sha256": empty}
    assert found[1] == {"doc_id": 1, **nothing, "collapsed_sha256": empty}
    assert found[3] == {"doc_id": 3, **nothing, "collapsed_sha256": sha256(b"one two").hexdigest()}
    assert found[4] == {
        "doc_id": 4, "n_runs": 1, "start": 1, "length": 9, "period": 1, "exponent_milli": 9000,
        "runs_sha256": sha256(b"1,9,1\n").hexdigest(), "collapsed_sha256": sha256(b"well ha ho").hexdigest(),
    }
    assert (found[None]["length"], found[None]["period"]) == (6000, 2)
    assert runs_report(collapse_runs(docs)).count() == len(rows)
    assert collapse_runs(docs.limit(0)).count() == 0
