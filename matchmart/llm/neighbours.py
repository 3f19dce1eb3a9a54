"""Approximate nearest neighbours by multiprobe p-stable hashing.

Random projections cut into intervals give every vector a bucket in each of several tables.
A query visits its own bucket and those next to it, most promising first, and the vectors
found there are ranked by their exact distance.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchmart.llm.common import stored


class Projections:
    """The hash functions of all tables: ``hashes`` projections each, cut every ``width``."""

    def __init__(self, dimensions: int, tables: int, hashes: int, width: float, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.directions = rng.normal(size=(tables, dimensions, hashes)) / width
        self.shifts = rng.uniform(size=(tables, 1, hashes))

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Position of each unit vector along the projections, by table, in interval widths."""
        return vectors @ self.directions + self.shifts


def probes(place: np.ndarray, count: int) -> list[bytes]:
    """Buckets around a position in order of the chance that a neighbour is there.

    The chance falls with the squared distances to the interval borders crossed, so sets of
    crossings are taken from a heap by their sum (the query's own bucket first).
    """
    home = np.floor(place)
    inside = place - home
    size = len(place)
    costs = np.concatenate([inside, 1 - inside]) ** 2
    order = np.argsort(costs, kind="stable")
    costs = costs[order]
    found, heap = [home], [(costs[0], (0,))]
    while heap and len(found) < count:
        cost, crossings = heappop(heap)
        last = crossings[-1]
        if last + 1 < 2 * size:
            heappush(heap, (cost + costs[last + 1], (*crossings, last + 1)))
            heappush(heap, (cost - costs[last] + costs[last + 1], (*crossings[:-1], last + 1)))
        moved = order[list(crossings)]
        if len(set(moved % size)) == len(moved):
            bucket = home.copy()
            bucket[moved % size] += np.where(moved < size, -1, 1)
            found.append(bucket)
    return [bucket.astype("<i2").tobytes() for bucket in found]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.to_numpy(zero_copy_only=False)
    return np.stack(rows).astype(float) if len(rows) else np.zeros((0, 0))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has a direction: no NULL or non-finite component, not all zero."""
    return vectors.where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)"
    )


def _buckets(vectors: DataFrame, projections: Projections, count: int, key: str) -> DataFrame:
    """One row per vector and visited bucket: ``bucket`` (with its table), the key, the embedding."""

    def hashed(batches):
        for batch in batches:
            vectors = _matrix(batch.column("embedding"))
            if len(vectors):
                places = projections.places(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
                rows, buckets = [], []
                for table, own in enumerate(places):
                    for row, place in enumerate(own):
                        visited = probes(place, count) if count > 1 else [np.floor(place).astype("<i2").tobytes()]
                        buckets += [bytes([table]) + bucket for bucket in visited]
                        rows += [row] * len(visited)
                found = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.binary()), *found.columns], ["bucket", key, "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select(key, "embedding").mapInArrow(hashed, f"bucket binary, {key} long, embedding {kind}")


def _nearest_in_bucket(k: int):
    def ranked(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            ids = rows.column("vec_id").to_numpy()
            vectors = _matrix(rows.column("embedding"))
            norms = np.linalg.norm(vectors, axis=1)
            for start in range(0, queries.num_rows, 256):
                part = queries.slice(start, 256)
                own = _matrix(part.column("embedding"))
                cosines = own @ vectors.T / norms / np.linalg.norm(own, axis=1)[:, None]
                bound = -np.partition(-cosines, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                for query, vector, near in zip(part.column("query_key").to_pylist(), own, cosines >= bound[:, None] - 1e-9):
                    # Again pair by pair, so equal vectors get equal scores.
                    scores = (vectors[near] * vector).sum(axis=1) / (norms[near] * np.sqrt((vector * vector).sum()))
                    best = np.lexsort((ids[near], -scores))[:k]
                    found += zip([query] * len(best), ids[near][best].tolist(), scores[best].tolist())
        columns = zip(*found) if found else [[]] * 3
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_key", "vec_id", "score"])

    return ranked


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    tables: int = 3,
    hashes: int = 5,
    width: float = 2.0,
    visited: int = 40,
    group_rows: int = 50_000,
) -> DataFrame:
    """The ``k`` vectors of largest cosine found for each query, never the query's own row.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores go to the smaller id. Vectors that are NULL, zero
    or hold a NULL or non-finite component take no part. ``visited`` buckets of each table
    are searched; more of them, or wider intervals, find more neighbours at more cost. Of
    equal vectors only the ``k + 1`` smallest ids are indexed, since no others can be among
    the nearest, and equal queries are searched once. Buckets of more than ``group_rows``
    vectors are split over tasks. Queries whose buckets hold fewer than ``k`` others are compared with
    all vectors, in blocks of ``group_rows``. Repeated ids count as one row, and vectors of another
    length than most take no part.
    """
    vectors, queries = (
        usable(df.select(F.col("vec_id").cast("long"), "embedding")).where("vec_id is not null").distinct()
        for df in (vectors, queries)
    )
    lengths = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    length = lengths["n"] if lengths else 1
    vectors, queries = (df.where(F.size("embedding") == length) for df in (vectors, queries))
    projections = Projections(length, tables, hashes, width)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    index = _buckets(indexed, projections, 1, "vec_id")
    asked = queries.groupBy("embedding").agg(F.min("vec_id").alias("query_key"))
    parts = index.groupBy("bucket").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("parts"))
    rows = index.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts").cast("int"))
    visits = (
        _buckets(asked, projections, visited, "query_key")
        .join(parts, "bucket")
        .select("bucket", "query_key", "embedding", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .toDF("visited", "query_key", "embedding", "visited_part")
    )
    result = "query_key long, vec_id long, score double"
    found = visits.groupBy("visited", "visited_part").cogroup(rows.groupBy("bucket", "part")).applyInArrow(_nearest_in_bucket(k + 1), result)
    found = stored(vectors.sparkSession, found.distinct(), "found-neighbours")

    candidates = indexed.count()
    counts = found.groupBy("query_key").count()
    short = asked.join(counts, "query_key", "left").where(F.coalesce("count", F.lit(0)) < min(k + 1, candidates)).select("query_key", "embedding")
    if not short.isEmpty():
        blocks = -(-candidates // group_rows)
        everywhere = short.withColumn("asked_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        blocked = indexed.select("vec_id", F.col("embedding").alias("embedding"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
        rest = everywhere.groupBy("asked_block").cogroup(blocked.groupBy("block")).applyInArrow(_nearest_in_bucket(k + 1), result)
        found = found.unionByName(rest).distinct()
    best = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
    nearest = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answered = queries.join(asked, "embedding").select(F.col("vec_id").alias("query_id"), "query_key").join(nearest, "query_key")
    ranks = Window.partitionBy("query_id").orderBy("place")
    return (
        answered.where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranks))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
