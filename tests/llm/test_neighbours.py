"""Nearest neighbours against brute force."""

from __future__ import annotations

import numpy as np

from matchmart.llm.neighbours import nearest_neighbours, probes

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, k):
    ids = np.array([r[0] for r in rows])
    vectors = np.array([r[1] for r in rows], float)
    norms = np.sqrt((vectors**2).sum(axis=1))
    result = {}
    for query in np.flatnonzero(ids % 50 == 0):
        scores = (vectors * vectors[query]).sum(axis=1) / (norms * norms[query])
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:k]
        result[int(ids[query])] = [(int(ids[i]), float(scores[i])) for i in order]
    return result


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, np.float32(rng.normal(size=16)).tolist(), 1) for i in range(1500)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(120)]
    odd = [(3000, None, 1), (3050, [0.0] * 16, 1), (3100, [float("nan")] * 16, 1), (3101, [None] + [1.0] * 15, 1), (3102, [float("inf")] * 16, 1)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    found = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), group_rows=200).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    expected = brute_force(rows, 5)
    assert found.keys() == expected.keys()
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * 5 * len(expected)
    # Equal vectors: exact, smaller ids first, never the query itself.
    for query in (0, 2000, 2050, 2100):
        assert [v for v, _ in found[query]] == [v for v, _ in expected[query]]


def test_few_rows(spark):
    vectors = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0, 0.1], 1), (2, [0.9, 0.0], 1)], SCHEMA)
    found = [tuple(r)[:3] for r in nearest_neighbours(vectors, vectors.where("vec_id = 0")).orderBy("rank").collect()]
    assert found == [(0, 1, 2), (0, 2, 1)]
    assert nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_queries_alone_in_their_buckets_and_vectors_of_other_lengths(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [-1.0, 0.01], 1), (2, [-1.0, -0.01], 1), (3, [0.01, 1.0], 1), (50, [0.0, -1.0], 1)]
    vectors = spark.createDataFrame(rows + [(100, [1.0, 2.0, 3.0], 1), (101, [1.0], 1)], SCHEMA)
    for group_rows in (2, 50_000):
        found = {}
        for r in nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), group_rows=group_rows).orderBy("query_id", "rank").collect():
            found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert found == {query: [v for v, _ in own] for query, own in brute_force(rows, 5).items()}


def test_probes_come_in_order_of_their_cost():
    place = np.array([0.1, 0.6, 2.45])
    found = [np.frombuffer(b, "<i2") for b in probes(place, 20)]
    assert len({b.tobytes() for b in found}) == 20 and list(found[0]) == [0, 0, 2]
    inside = place - np.floor(place)
    cost = lambda b: sum(((i if d < 0 else 1 - i) ** 2) for d, i in zip(b - np.floor(place), inside) if d)
    costs = [cost(b) for b in found]
    assert costs == sorted(costs)
