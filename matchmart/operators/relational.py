"""General relational operators over whole tables: checks of columns, unions, keyed
deduplication, first value per key, top-k, counts and shares."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions.values import ratio_half_up


BROADCAST_BYTES = 64 << 20


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether the values of ``df`` take at most ``max_bytes`` bytes, 16 more for each counted.

    One aggregate, combined in the tasks that read the rows.
    """
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns), F.lit(0))
    return (df.agg(F.sum(size)).first()[0] or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if it fits in ``max_bytes``; a larger table keeps the
    shuffle join that Spark plans for it."""
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def require_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Raise ``ValueError`` naming every missing column; extra columns pass. Runs no job."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by an explicit map after checking that every mapped column exists."""
    require_columns(df, mapping)
    return df.withColumnsRenamed(dict(mapping))


def union_feeds(frames: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Bag union of feeds that share one ordered column list; raises if any list differs."""
    if not frames:
        raise ValueError("no feeds to union")
    expected = list(columns) if columns is not None else frames[0].columns
    for i, frame in enumerate(frames):
        if frame.columns != expected:
            raise ValueError(f"feed {i} has columns {frame.columns}, expected {expected}")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the row that sorts first by ``order_by`` (ascending, NULLs last), the
    remaining columns breaking ties.

    Written as a grouped ``min`` over a struct, so Spark combines each key's rows on the map
    side before the shuffle and a very frequent key never gathers in one task.
    """
    others = [c for c in df.columns if c not in keys]
    rank_fields = []
    for i, c in enumerate(order_by):
        rank_fields.append(c.isNull().alias(f"_n{i}"))
        rank_fields.append(c.alias(f"_v{i}"))
    for c in others:
        rank_fields.append(F.col(c).isNull().alias(f"_null_{c}"))
        rank_fields.append(F.col(c).alias(c))
    best = df.groupBy(*keys).agg(F.min(F.struct(*rank_fields)).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in others]).select(*df.columns)


def first_per_key(df: DataFrame, key: str, value: str, order_by: str) -> DataFrame:
    """The ``value`` on the row with the smallest ``order_by`` of each ``key``."""
    return df.groupBy(key).agg(F.min_by(value, order_by).alias(value))


def most_frequent_per_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """The non-NULL ``value`` that each ``key`` has most often; ties go to the smallest.

    Counts per (key, value) are combined in the tasks that read the rows, so a very frequent
    key is never gathered."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(F.min(F.struct(-F.col("_n"), F.col(value).alias("_value")))["_value"].alias(value))


def top_k(df: DataFrame, by: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``by`` order; callers give a total order so ties at the cut are
    resolved the same way every time. Planned as a per-partition top-k and a final merge."""
    return df.orderBy(*by).limit(k)


def value_counts(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per group, the NULL group included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def share_of_total(counts: DataFrame, count_col: str, name: str = "pct", scale: int = 2) -> DataFrame:
    """Add each group's percentage of the total, rounded half away from zero after exact
    integer arithmetic. The total is a one-row aggregate, joined back by broadcast."""
    total = counts.agg(F.sum(count_col).alias("_total")).withColumn("_one", F.lit(1))
    joined = counts.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    pct = ratio_half_up(F.col(count_col) * 100, F.col("_total"), scale)
    return joined.select(*counts.columns, pct.alias(name))


def pivot_counts(df: DataFrame, key: str | Column, col: str, values: Sequence[str]) -> DataFrame:
    """Rows per ``key`` and per listed value of ``col``, one column per value (0 when absent).

    The value list is fixed, so this is one aggregate with a conditional count per value and
    needs no pass to discover the values."""
    return df.groupBy(key).agg(*[F.count_if(F.col(col) == F.lit(v)).alias(v) for v in values])


def unmatched_rows(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key has no row in ``right``; a NULL key never matches.

    The keys of ``right`` are made distinct first, so a key that most rows share is reduced
    in the tasks that read it."""
    return left.join(right.select(*on).distinct(), list(on), "left_anti")
