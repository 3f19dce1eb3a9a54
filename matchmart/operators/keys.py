"""Gap-free surrogate keys in a global sort order, without a single-partition window.

``number_rows`` range-partitions and sorts the rows on the sort key, then writes them to the
reliable checkpoint folder so that every later pass sees the same partitions in the same
order. The row counts per partition (and per group, when numbering restarts per group) give
each partition its offset, and the position of a row inside its partition comes from
``monotonically_increasing_id``. Work and memory per task stay bounded by one range partition;
the only values collected are those counts, joined back as a small table.

``number_by_unique_key`` serves a unique integer key such as a line number without any
checkpoint: buckets of the key range are deterministic, so the plan can stay lazy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmart.session import checkpoint_dir

#: Unique keys that span more than this many times their number are sorted rather than bucketed.
SPARSE = 8


def _as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows_counted(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    group_by: Sequence[str] = (),
    split_ties: bool = False,
    keep: Sequence[str] | None = None,
) -> tuple[DataFrame, int]:
    """Add ``name`` = 1..n in ``order_by`` order, restarting at 1 in each ``group_by`` group,
    and return the row count with it (known from the partition counts).

    ``order_by`` holds column names (ascending, NULLs first) or sort Columns; ``group_by``
    names text columns. With ``split_ties``, rows that tie on the whole sort key may be
    numbered in any order, so a very large tie group is still spread over several range
    partitions. With ``keep``, only those columns are stored and returned; it must hold the
    groups.

    The rows are sorted by group, then by the sort key, so each group occupies a contiguous run
    of every partition. One count per (partition, group) is collected; from those, each row's
    number is a base looked up by (partition, group) plus its position in the partition.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(g).asc_nulls_last() for g in group_by] + [_as_column(c) for c in order_by]
    keep = list(keep or df.columns)
    if split_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        keys.append(F.col("_tie"))
    ordered = df.orderBy(*keys).select(*keep).checkpoint(eager=True)

    pid = F.spark_partition_id()
    counted = ordered.groupBy(pid.alias("_pid"), *group_by).count().collect()
    total = sum(r["count"] for r in counted)
    if total == 0:
        return ordered.withColumn(name, F.lit(None).cast("bigint")), 0

    def group_of(row) -> tuple:
        return tuple(row[g] for g in group_by)

    def sort_key(group: tuple) -> tuple:
        return tuple((v is None, v or "") for v in group)

    by_partition: dict[int, list] = {}
    for r in counted:
        by_partition.setdefault(r["_pid"], []).append((group_of(r), r["count"]))
    seen: dict[tuple, int] = {}
    bases: dict[tuple, int] = {}
    for p in sorted(by_partition):
        start = 0
        for group, n in sorted(by_partition[p], key=lambda item: sort_key(item[0])):
            bases[p, group] = seen.get(group, 0) - start
            seen[group] = seen.get(group, 0) + n
            start += n

    # One row per (partition, group), joined rather than spelled out in the plan.
    keys = [f"_key{i}" for i in range(len(group_by))]
    fields = ", ".join(["_pid int", "_base long", *[f"{k} string" for k in keys]])
    offsets = df.sparkSession.createDataFrame([(p, base, *group) for (p, group), base in bases.items()], fields)
    placed = ordered.withColumns({"_pid": pid, "_place": F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)})
    same = placed["_pid"] == offsets["_pid"]
    for group, key in zip(group_by, keys):
        same = same & placed[group].eqNullSafe(offsets[key])
    numbered = placed.join(F.broadcast(offsets), same)
    return numbered.select(*[placed[c] for c in ordered.columns], (F.col("_base") + F.col("_place") + 1).alias(name)), total


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    name: str,
    group_by: Sequence[str] = (),
    split_ties: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``number_rows_counted`` without the count."""
    return number_rows_counted(df, order_by, name, group_by, split_ties, keep)[0]


def number_by_unique_key(df: DataFrame, key: str, name: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``name`` = 1..n in ascending order of ``key``, a non-NULL integer that no two rows
    share (such as a line number).

    One small aggregate job reads the key's range and the row count. Rows then fall into
    order-preserving buckets of the key range, about ``rows_per_bucket`` rows each when keys
    are dense; a bucket's offset is the running sum of the smaller buckets' counts (a table of
    one row per bucket), and ``row_number`` runs inside each bucket. Every step is a
    deterministic function of the data, so a recomputed task gets the same ids, and a query
    that never reads ``name`` skips the window.

    As keys are unique, a bucket holds at most ``SPARSE`` times its share. Where the keys are
    sparser than that, as after one outlying number, ``number_rows`` sorts the rows instead.
    """
    lo, hi, n = df.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    if not n:
        return df.withColumn(name, F.lit(None).cast("bigint"))
    if n > rows_per_bucket and hi - lo >= SPARSE * n:
        return number_rows(df, [key], name)
    # Enough buckets to bound each one's rows, and at least one per core so the numbering
    # window runs on every core.
    buckets = max(1, -(-n // rows_per_bucket), df.sparkSession.sparkContext.defaultParallelism)
    buckets = min(buckets, n)
    span = hi - lo + 1
    bucket = F.floor((F.col(key) - F.lit(lo)).cast("decimal(38,0)") * F.lit(buckets) / F.lit(span)).cast("long")
    keyed = df.withColumn("_bucket", bucket)
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"))
    # At most ``buckets`` rows, a bound fixed by the row count read above.
    numbered = keyed.join(F.broadcast(offsets), "_bucket")
    within = Window.partitionBy("_bucket").orderBy(F.col(key))
    return numbered.withColumn(name, F.col("_offset") + F.row_number().over(within)).select(*df.columns, name)
