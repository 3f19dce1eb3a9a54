"""Clusters of vectors around centroids, found by Orchard's search through neighbouring centroids.

Every centroid has a list of the others, nearest first. A vector walks the list of the closest
centroid known so far and jumps to a closer one's list as soon as it meets it. By the triangle
inequality it may stop once the listed centroids lie beyond twice its current distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.common import map_slices, stored

#: Components up to this size keep squared distances exact in 64 bits.
_LARGEST = 1 << 27


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid and the squared distance to it, all in integers.

    Among equally near centroids the smallest number wins, so only centroids strictly beyond
    twice the current distance end a walk.
    """
    count = len(centroids)
    apart = ((centroids[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)
    neighbours = np.argsort(apart, axis=1, kind="stable")
    apart = np.take_along_axis(apart, neighbours, axis=1)

    nearest = np.zeros(len(vectors), np.int64)
    distance = ((vectors - centroids[0]) ** 2).sum(axis=1)
    visited = np.zeros((len(vectors), count), bool)
    visited[:, 0] = True
    walking, place = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
    while len(walking):
        here = nearest[walking]
        near = apart[here, place] <= 4 * distance[walking]
        walking, place, here = walking[near], place[near], here[near]
        met = neighbours[here, place]
        new = ~visited[walking, met]
        rows, met = walking[new], met[new]
        visited[rows, met] = True
        found = ((vectors[rows] - centroids[met]) ** 2).sum(axis=1)
        closer = (found < distance[rows]) | ((found == distance[rows]) & (met < nearest[rows]))
        nearest[rows[closer]], distance[rows[closer]] = met[closer], found[closer]
        place += 1
        jumped = np.flatnonzero(new)[closer]
        place[jumped] = 0
        walking, place = walking[place < count], place[place < count]
    return nearest, distance


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``v``: every complete, finite vector, each component as ``floor(scale * x)``.

    Vectors that are NULL, have another length or hold a NULL or non-finite component are left
    out. Components beyond 2^27 after scaling raise an error, as their distances would overflow.
    """
    x = F.col("embedding").cast("array<double>")
    complete = (F.size(x) == dimensions) & F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = F.transform(x, lambda c: F.when(F.abs(c * scale) < _LARGEST, F.floor(c * scale)).otherwise(F.raise_error(F.lit("vector component too large"))))
    return vectors.where(complete).select(F.col("vec_id").cast("long"), whole.cast("array<long>").alias("v"))


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, dimensions)


def _moved(vectors: DataFrame, centroids: Broadcast) -> np.ndarray:
    """The centroids after one round: every non-empty one at the floor of its vectors' mean.

    Each task sums its own vectors, so only one row per task and centroid is shuffled, and one
    per centroid reaches the driver.
    """
    count, dimensions = centroids.value.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, size = np.zeros((count, dimensions), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            values = _matrix(batch, dimensions)
            nearest, _ = nearest_centroids(values, centroids.value)
            np.add.at(total, nearest, values)
            size += np.bincount(nearest, minlength=count)
        used = np.flatnonzero(size)
        columns = [pa.array(used), pa.array(size[used]), pa.array(list(total[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "size", "total"])

    parts = vectors.select("v").mapInArrow(sums, "cluster long, size long, total array<long>")
    components = F.array(*[F.sum(F.col("total")[i]) for i in range(dimensions)])
    moved = centroids.value.copy()
    for row in parts.groupBy("cluster").agg(F.sum("size").alias("size"), components.alias("total")).collect():
        moved[row["cluster"]] = [component // row["size"] for component in row["total"]]
    return moved


def cluster_vectors(
    spark: SparkSession, vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Assign every vector (``vec_id``, ``embedding``) to the nearest of ``clusters`` centroids.

    The centroids start as the vectors with the smallest SHA-256 of ``seed:vec_id`` and move
    ``rounds`` times. Returns ``vec_id``, ``cluster``, the squared ``distance``, its sum over the
    cluster (``cluster_inertia``) and over all vectors (``inertia``), and ``centroid_sha256``, a digest
    of the centroid's components. Vectors are scaled to integers, so results do not depend on
    how they are spread over tasks. Repeated rows count each time; with fewer vectors than
    ``clusters`` each starts a centroid, and without any the result is empty. A NULL ``vec_id`` is
    kept but starts a centroid only after all others.
    """
    whole = stored(spark, whole_vectors(vectors, dimensions, scale), "whole-vectors")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(rank.asc_nulls_last(), "v").limit(clusters).collect()
    centroids = np.array([row["v"] for row in first], np.int64).reshape(len(first), dimensions)
    if len(first):
        for _ in range(rounds):
            centroids = _moved(whole, spark.sparkContext.broadcast(centroids))
    shared = spark.sparkContext.broadcast(centroids)

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        nearest, distance = nearest_centroids(_matrix(batch, dimensions), shared.value)
        columns = [batch.column("vec_id"), pa.array(nearest.astype(np.int32)), pa.array(distance)]
        return pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    assigned = stored(spark, map_slices(whole, assign, "vec_id long, cluster int, distance long"), "clustered-vectors")
    # One row per centroid, whose number is a parameter.
    sums = {row["cluster"]: row["n"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    about = [(number, sums.get(number, 0), sum(sums.values()), ",".join(map(str, c))) for number, c in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, components string")
    return assigned.join(F.broadcast(digests), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
