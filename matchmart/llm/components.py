"""Connected components of an edge table, as repeated joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.common import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _to_smallest(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    smallest = links.groupBy("node").agg(F.min("root").alias("smallest"))
    return links.join(smallest, "node"), smallest


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (two columns of numbers) with the smallest node it reaches.

    Returns ``node`` and ``root`` for all nodes but the roots themselves. Alternates two
    steps until nothing changes: a node hands its larger neighbours, then its smaller
    ones, to its smallest neighbour. The number of rounds grows with the logarithm of the
    largest component. NULL ends and self-links are ignored; no edges give no rows.
    """
    a, b = (F.col(name) for name in edges.columns[:2])
    links = edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    links = stored(spark, links, "component-links")
    before, now = None, _signature(links)
    while now != before:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        joined, _ = _to_smallest(both)
        larger = joined.where("root > node").select(
            F.col("root").alias("node"), F.least("node", "smallest").alias("root")
        ).distinct()
        joined, smallest = _to_smallest(larger)
        smaller = joined.where("root != smallest").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
        links = smaller.unionByName(smallest.select("node", F.col("smallest").alias("root"))).distinct()
        links = stored(spark, links, "component-links")
        before, now = now, _signature(links)
    return links
