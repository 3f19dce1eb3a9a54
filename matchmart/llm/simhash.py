"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Every distinct fingerprint emits all variants within half the allowed distance. Two
fingerprints are close enough exactly when they share a variant, so one shuffle on the
variants finds every pair without comparing documents with each other.
"""

from __future__ import annotations

from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_digest

from matchmart.llm.common import map_slices, stored, utf8
from matchmart.llm.components import connected_components

SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the lower-cased word shingles of a text, as a signed 64-bit number.

    A bit is 1 if it is set in over half the shingles' hashes. A text of fewer words is one
    shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(word) + 1 for word in words))
    shingles = [joined[a : b - 1] for a, b in zip([0, *ends], ends[shingle_words - 1 :])] or [joined]
    digests = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8)
    ones = np.unpackbits(digests.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(shingles)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits`` (signed fingerprint) of every row of ``docs``."""

    def hashed(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = [fingerprint(text, shingle_words) for text in utf8(batch, "text")]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), hashed, "doc_id long, bits long")


def _ball(radius: int) -> list[int]:
    """All signed 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (column ``bits``) differing in at most ``max_bits``.

    Within one variant the fingerprints are chained in order rather than paired with each
    other: the chain connects the same fingerprints, and its length is the group's size.
    For an odd distance, the variants reach half of it rounded up and the chain may hold
    links that are too long, so then each fingerprint is linked to all later ones of the
    variant, which a ball's size bounds, and the distance check decides.
    """
    near = distinct.select(
        "bits", F.explode(F.array(*[F.col("bits").bitwiseXOR(F.lit(m)) for m in _ball((max_bits + 1) // 2)])).alias("variant")
    )
    by_variant = Window.partitionBy("variant").orderBy("bits")
    if max_bits % 2 == 0:
        pairs = near.select(F.lag("bits").over(by_variant).alias("a"), F.col("bits").alias("b")).where("a is not null")
    else:
        later = F.collect_list("bits").over(by_variant.rowsBetween(1, Window.unboundedFollowing))
        pairs = near.select(F.col("bits").alias("a"), later.alias("later")).select("a", F.explode("later").alias("b"))
    return pairs.distinct().where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links. NULL and wordless texts
    share fingerprint zero and are linked like any other. A NULL ``doc_id`` keeps its row
    and never names a group that has another document. Repeated rows stay.
    """
    prints = stored(spark, fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(spark, close_pairs(distinct.select("bits"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(named, "root").select("bits", "component_id")
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents whose ``doc_id`` names their near-duplicate group, with all their columns.

    Of repeated rows with the same ``doc_id`` all stay when that document is kept; rows
    without a ``doc_id`` stay, as nothing can name them.
    """
    groups = near_duplicate_groups(spark, docs, shingle_words, max_bits)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")
