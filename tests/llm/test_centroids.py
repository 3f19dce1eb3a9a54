"""Clusters against plain Python loops over all vectors and centroids."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from matchmart.llm.centroids import cluster_vectors, nearest_centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def slow_clusters(rows, clusters: int, rounds: int) -> dict[int, tuple]:
    vectors = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    first = sorted(vectors, key=lambda r: sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[v for _, v in vectors if nearest(v)[1] == number] for number in range(len(centroids))]
        centroids = [[sum(x) // len(own) for x in zip(*own)] if own else c for own, c in zip(members, centroids)]
    found = {i: nearest(v) for i, v in vectors}
    return {
        i: (number, distance, sum(d for d, n in found.values() if n == number), sum(d for d, _ in found.values()),
            sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
        for i, (distance, number) in found.items()
    }


@pytest.mark.parametrize("spread", [1.0, 0.01])
def test_clusters_match_plain_loops(spark, spread):
    rng = random.Random(7)
    rows = [(i, [rng.choice((-1, 0, 1)) + rng.gauss(0, spread) for _ in range(4)]) for i in range(150)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 0.0, 0.0]), (903, [math.nan] * 4), (904, [math.inf] * 4), (905, [])]
    vectors = spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA).repartition(3)
    found = {r["vec_id"]: tuple(r)[1:] for r in cluster_vectors(spark, vectors, clusters=12, rounds=3, dimensions=4).collect()}
    assert found == slow_clusters(rows, 12, 3)


def test_the_walk_finds_the_smallest_number_among_ties():
    rng = np.random.default_rng(5)
    for _ in range(50):
        centroids, vectors = rng.integers(-3, 4, (9, 2)), rng.integers(-3, 4, (60, 2))
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest, distance = nearest_centroids(vectors, centroids)
        assert (nearest == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_few_repeated_and_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5], None), (1, [0.5, 0.5], None), (None, [0.5, 1.0], None)], SCHEMA)
    found = cluster_vectors(spark, vectors, clusters=40, dimensions=2).collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in found) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert cluster_vectors(spark, vectors.limit(0), dimensions=2).count() == 0
