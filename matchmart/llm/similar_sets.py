"""Documents that share most of their word shingles, as an exact similarity join of sets.

Two documents link when the Jaccard similarity of their sets of word shingles is 0.8 or more.
Every set posts its rarest fifth of shingles to an index; two linked sets always meet in one of
its lists. Two relations between sets keep the work small:

* Lists are ordered by set size and then by the shingle's position in its set. Positions that leave
  too few shingles behind them are skipped together, a block of equal sizes at a time.
* A set is first compared with its leader, the set that it shares most of its posted shingles with. If they
  link, it takes over the leader's answers, and only sets outside the group found so far are compared
  with it. Two sets with one leader are found and compared by their few differences from it, not as a
  whole: edited copies of one text share most of that text, but seldom an edit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.common import map_slices, stored, utf8, word_hashes
from matchmart.llm.components import connected_components
from matchmart.operators.relational import bounded_broadcast

#: Odd multipliers that make a shingle's hash depend on the order of its words.
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, n, 2**64)) for n in range(1, 65)]
#: Counts are estimated from one in so many shingles of a slice, and all that it repeats so often.
_DRAWN = 64
#: At most so many frequent shingles are ordered by their counts, a table of 16 MB.
_FREQUENT = 1 << 20
#: Linked sets meet in so many lists at least, if both post enough shingles.
_MEETINGS = 32
#: A set in a list of so many is compared with a leader even if they share few posted shingles.
_LONG = 256
_POSTING = "shingle long, node long, size int, place int"


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct hashes of a text's shingles of lower-cased words, sorted.

    A text of fewer words is one shingle; a text without words has none.
    """
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashes = word_hashes(found)
    size = min(words, len(found))
    last = len(hashes) - size + 1
    shingles = hashes[:last] * _FACTORS[0]
    for i in range(1, size):
        shingles += hashes[i : last + i] * _FACTORS[i]
    shingles ^= shingles >> np.uint64(32)
    shingles *= _FACTORS[0] ^ np.uint64(2 * (words - size))
    shingles ^= shingles >> np.uint64(29)
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def _texts_with_node(docs: DataFrame, *columns: str) -> DataFrame:
    """``node``, a hash that equal texts share, beside the text."""
    return docs.select(*columns, F.xxhash64("text").alias("node"), "text")


def _sizes(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``node`` and ``size`` of every document, with counts of a draw of shingles."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [shingle_set(text, words) for text in utf8(batch, "text")]
        values, counts = np.unique(np.concatenate(sets), return_counts=True)
        # The draw differs from slice to slice, so that a shingle of many slices is surely drawn in some.
        salt = values[0] if len(values) else np.uint64(0)
        drawn = (values ^ salt) * _FACTORS[1] >> np.uint64(58) < counts.astype(np.uint64)
        first = [values[drawn].view(np.int64)] + [None] * (len(sets) - 1)
        weights = [np.maximum(counts[drawn], _DRAWN)] + [None] * (len(sets) - 1)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("node"), pa.array(map(len, sets), pa.int32()),
             pa.array(first, pa.list_(pa.int64())), pa.array(weights, pa.list_(pa.int64()))],
            ["doc_id", "node", "size", "drawn", "weights"],
        )

    schema = "doc_id long, node long, size int, drawn array<long>, weights array<long>"
    return map_slices(_texts_with_node(docs, "doc_id"), measure, schema)


def _frequent(sizes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and the magnitude of their estimated counts."""
    drawn = sizes.where("drawn is not null").select(F.inline(F.arrays_zip("drawn", "weights")))
    counts = drawn.groupBy("drawn").agg(F.sum("weights").alias("n")).where(F.col("n") >= 4 * _DRAWN)
    rows = counts.orderBy(F.desc("n"), "drawn").limit(_FREQUENT).toPandas()
    values = rows["drawn"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], np.log2(np.maximum(rows["n"].to_numpy(np.float64), 1))[order].astype(np.uint8)


def _rarest_first(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Sorted shingles in the order that all sets use: rare ones by their hash, then frequent ones by count."""
    values, levels = frequent
    if not len(values):
        return shingles
    at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
    level = np.where(values[at] == shingles, levels[at], 0)
    return shingles[np.argsort(level, kind="stable")] if level.any() else shingles


def _postings(spark: SparkSession, docs: DataFrame, words: int, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The rarest fifth of every set's shingles, with the set's size and their place in its order.

    The order decides only how long the lists are, not what is found.
    """
    shared = spark.sparkContext.broadcast(frequent)

    def post(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts, nodes, sizes, seen = [], [], [], set()
        for node, text in zip(batch.column("node").to_pylist(), utf8(batch, "text")):
            if node in seen:
                continue
            seen.add(node)
            shingles = shingle_set(text, words)
            if not len(shingles):
                continue
            parts.append(_rarest_first(shingles, shared.value)[: len(shingles) // 5 + 1])
            nodes.append(node)
            sizes.append(len(shingles))
        lengths = np.array([len(p) for p in parts], np.int64)
        places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        columns = [
            np.concatenate(parts).view(np.int64) if parts else np.zeros(0, np.int64),
            np.repeat(np.array(nodes, np.int64), lengths),
            np.repeat(np.array(sizes, np.int32), lengths),
            places.astype(np.int32),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "node", "size", "place"])

    return map_slices(_texts_with_node(docs), post, _POSTING)


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of sorted postings, cut only between lists."""
    rest: dict[str, np.ndarray] = {}
    for batch in batches:
        if not batch.num_rows:
            continue
        new = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        rest = {name: np.concatenate((rest[name], new[name])) for name in new} if rest else new
        cut = np.searchsorted(rest["shingle"], rest["shingle"][-1])
        if cut:
            yield {name: column[:cut] for name, column in rest.items()}
            rest = {name: column[cut:] for name, column in rest.items()}
    if rest:
        yield rest


def _shared_lists(postings: DataFrame) -> DataFrame:
    """The postings of shingles that several sets post, each set once in a list."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lists in _whole_lists(batches):
            shingle, node = lists["shingle"], lists["node"]
            new = np.append(True, (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1]))
            lists = {name: column[new] for name, column in lists.items()}
            starts = np.flatnonzero(np.append(True, lists["shingle"][1:] != lists["shingle"][:-1]))
            lengths = np.diff(np.append(starts, len(lists["shingle"])))
            several = np.repeat(lengths > 1, lengths)
            yield pa.RecordBatch.from_arrays([pa.array(c[several]) for c in lists.values()], list(lists))

    dealt = postings.repartition("shingle").sortWithinPartitions("shingle", "node")
    return dealt.mapInArrow(keep, _POSTING)


def _meetings(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many shingles two linked sets of these sizes share at least, and in how many lists they meet.

    A set that shares ``least`` shingles lacks at most ``size - least`` of the other's, so among its first
    ``size - least + lists`` ones at least ``lists`` are shared. Of the two sets, take the one where these
    end first in the common order: the other posts the same shingles among its own first ones.
    """
    least = -(-4 * (a + b) // 9)
    posted = np.minimum(a // 5 - a, b // 5 - b) + 1 + least
    return least, np.minimum(posted, _MEETINGS)


def _closest_leads(lists: DataFrame) -> DataFrame:
    """For each set, the list leader that it shares most posted shingles with.

    They share at least a quarter of them, or a long list. A list's leader is the set whose posted
    shingles most often occur in others too: among edited copies that is the text they come from, or
    the least edited one. Gives ``a`` and ``b``.
    """
    posted = F.floor(F.col("size") / 5) + 1
    known = lists.groupBy("node", "size").agg((F.count("*") / posted).alias("known")).select("node", "known")
    leads = lists.join(known, "node").groupBy("shingle").agg(F.max(F.struct("known", "node"))["node"].alias("lead"), F.count("*").alias("sets"))
    met = lists.join(leads, "shingle").where("node != lead").groupBy("node", "lead", "size").agg(F.count("*").alias("lists"), F.max("sets").alias("sets"))
    met = met.where((4 * F.col("lists") >= posted) | (F.col("sets") >= _LONG))
    return met.groupBy(F.col("node").alias("a")).agg(F.max(F.struct("lists", "lead"))["lead"].alias("b"))


def _pairs_between_groups(lists: DataFrame) -> DataFrame:
    """Pairs of sets that meet in a list, are in different groups (``root``) and families, and can still link.

    Each set runs a cursor through the larger sets of its list. Once a shingle stands so late in
    them that too few follow, the cursor jumps to the next size; once they are too large, it stops.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lists in _whole_lists(batches):
            shingle, node, root, family = (lists[name] for name in ("shingle", "node", "root", "family"))
            size, place = lists["size"].astype(np.int64), lists["place"].astype(np.int64)
            starts = np.flatnonzero(np.append(True, (shingle[1:] != shingle[:-1]) | (size[1:] != size[:-1])))
            next_size = np.repeat(np.append(starts[1:], len(size)), np.diff(np.append(starts, len(size))))
            row, cursor = np.arange(len(size) - 1), np.arange(1, len(size))
            while len(row):
                going = (shingle[row] == shingle[cursor]) & (5 * size[row] >= 4 * size[cursor])
                row, cursor = row[going], cursor[going]
                least, times = _meetings(size[row], size[cursor])
                late = size[cursor] - place[cursor] <= least - times
                fits = ~late & (size[row] - place[row] > least - times)
                fits &= (root[row] != root[cursor]) & (family[row] != family[cursor])
                a, b = row[fits], cursor[fits]
                if len(a):
                    swap = node[a] > node[b]
                    a, b = np.where(swap, b, a), np.where(swap, a, b)
                    columns = [node[a], node[b], times[fits].astype(np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "times"])
                cursor = np.where(late, next_size[cursor], cursor + 1)
                row, cursor = row[cursor < len(size)], cursor[cursor < len(size)]

    dealt = lists.repartition("shingle").sortWithinPartitions("shingle", "size", "place")
    met = dealt.mapInArrow(meet, "a long, b long, times int")
    return met.groupBy("a", "b", "times").agg(F.count("*").alias("lists")).where("lists >= times").select("a", "b")


def _differing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """What only one of two sorted sets holds, sorted."""
    both = np.concatenate((left, right))
    both.sort(kind="stable")
    new = np.concatenate(([True], both[1:] != both[:-1], [True]))
    return both[new[1:] & new[:-1]]


def _similar(sizes: int, differing: int) -> bool:
    """Whether two sets link, by the sum of their sizes and how many shingles only one holds."""
    common = (sizes - differing) // 2
    return 100 * common >= 80 * (sizes - common)


_COMPARED = "a long, b long, size_a int, size_b int, linked boolean, difference binary"


def _compared(spark: SparkSession, docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """Compare the whole sets of every pair (``a``, ``b``).

    Adds their sizes, whether they are ``linked``, and the shingles that only one of them has, NULL if
    these are more than ``a`` has.
    """
    pairs = stored(spark, pairs, "set-pairs")
    needed = bounded_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())

    def build(batch: pa.RecordBatch) -> pa.RecordBatch:
        first = {node: at for at, node in reversed(list(enumerate(batch.column("node").to_pylist())))}
        texts = utf8(batch, "text")
        sets = [shingle_set(texts[at], words).tobytes() for at in first.values()]
        return pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])

    wanted = _texts_with_node(docs).join(needed, "node", "left_semi")
    sets = map_slices(wanted, build, "node long, shingles binary").groupBy("node").agg(F.first("shingles").alias("shingles"))
    sets = stored(spark, sets, "shingle-sets")

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for left, right in zip(batch.column("left").to_pylist(), batch.column("right").to_pylist()):
            left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            difference = _differing(left, right)
            linked = _similar(len(left) + len(right), len(difference))
            rows.append((len(left), len(right), linked, difference.tobytes() if len(difference) <= len(left) else None))
        types = [pa.int32(), pa.int32(), pa.bool_(), pa.binary()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, types)]
        return pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *columns], ["a", "b", "size_a", "size_b", "linked", "difference"])

    both = pairs.join(sets.withColumnsRenamed({"node": "a", "shingles": "left"}), "a")
    both = both.join(sets.withColumnsRenamed({"node": "b", "shingles": "right"}), "b")
    return stored(spark, map_slices(both, compare, _COMPARED, rows=200), "compared-sets")


def _families(spark: SparkSession, known: DataFrame) -> DataFrame:
    """``node``, ``size``, ``lead`` and the ``difference`` from it, for all leaders and the sets compared with them.

    Where a leader has a leader itself, its followers move up to that one, and the two differences
    combine to a new one. Leaders are ordered, so they end at one without a leader; each round
    halves the way there.
    """

    def combine(batch: pa.RecordBatch) -> pa.RecordBatch:
        own, step = ([np.frombuffer(d, np.uint64) for d in batch.column(name).to_pylist()] for name in ("difference", "step"))
        combined = pa.array([_differing(*both).tobytes() for both in zip(own, step)], pa.binary())
        return pa.RecordBatch.from_arrays([batch.column("node"), batch.column("size"), batch.column("lead"), combined], names)

    names = ["node", "size", "lead", "difference"]
    schema = "node long, size int, lead long, difference binary"
    leaders = known.groupBy(F.col("b").alias("node")).agg(F.first("size_b").alias("size")).join(known.select(F.col("a").alias("node")), "node", "left_anti")
    alone = leaders.select("node", "size", F.col("node").alias("lead"), F.lit(b"").alias("difference"))
    families = known.select(F.col("a").alias("node"), F.col("size_a").alias("size"), F.col("b").alias("lead"), "difference").unionByName(alone)
    while True:
        families = stored(spark, families, "set-families")
        above = families.where("node != lead").select(F.col("node").alias("lead"), F.col("lead").alias("above"), F.col("difference").alias("step"))
        moving = families.join(above, "lead").select("node", "size", F.col("above").alias("lead"), "difference", "step")
        if moving.isEmpty():
            return families
        families = map_slices(moving, combine, schema).unionByName(families.join(above, "lead", "left_anti").select(*names))


def _members(families: DataFrame) -> DataFrame:
    """The sets that differ from their leader by no more shingles than they have, with ``lead_size`` and ``close``.

    A set is ``close`` if it links to its leader.
    """
    leads = families.where("node = lead").select("lead", F.col("size").alias("lead_size"))
    members = families.withColumn("differing", (F.length("difference") / 8).cast("int")).where("differing <= size").join(leads, "lead")
    return members.withColumn("close", 9 * F.col("differing") <= F.col("size") + F.col("lead_size"))


def _pairs_in_families(spark: SparkSession, members: DataFrame, frequent: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Pairs of sets with one leader that are in different groups (``root``) and can still link.

    Two sets link if at most a ninth of their summed sizes is in one of them only. If one of them is not
    close to the leader, they can only link if their differences from it overlap. So each set posts
    its rarest differences, as many as must hold one of the shared ones. Those that
    only a close partner makes necessary are ``deep``; two sets never need to meet there.
    """
    shared = spark.sparkContext.broadcast(frequent)

    def post(batch: pa.RecordBatch) -> pa.RecordBatch:
        size, lead_size, differing = (batch.column(name).to_numpy().astype(np.int64) for name in ("size", "lead_size", "differing"))
        close = batch.column("close").to_numpy(zero_copy_only=False)
        # The least overlap with partners that are not close, and with close ones.
        first = differing + 1 + (size - lead_size - 1 - 9 * differing) // 18
        last = np.where(close, first, differing + 1 + (size + lead_size - 9 * differing) // 18)
        posted = np.clip(np.maximum(first, last), 0, differing)
        parts = [_rarest_first(np.frombuffer(d, np.uint64), shared.value)[:n] for d, n in zip(batch.column("difference").to_pylist(), posted)]
        rows = np.repeat(np.arange(len(parts)), posted)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(posted) - posted, posted)
        shingle = np.concatenate([*parts, np.zeros(0, np.uint64)]).view(np.int64)
        kept = batch.select(["lead", "node", "root", "size", "differing", "close"]).take(pa.array(rows))
        columns = [*kept.columns, pa.array(shingle), pa.array((differing[rows] - place).astype(np.int32)), pa.array(place >= first[rows])]
        return pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "shingle", "left", "deep"])

    schema = "lead long, node long, root long, size int, differing int, close boolean, shingle long, left int, deep boolean"
    posted = stored(spark, map_slices(members, post, schema), "set-differences")
    other = posted.select("lead", "shingle", *(F.col(name).alias(f"other_{name}") for name in ("node", "root", "size", "differing", "close", "left", "deep")))
    far = posted.where("not close")
    needed = 9 * (F.col("differing") + F.col("other_differing")) - F.col("size") - F.col("other_size")
    can_link = (F.col("root") != F.col("other_root")) & (needed <= 18 * F.least("left", "other_left"))
    with_close = far.join(other.where("other_close"), ["lead", "shingle"]).where(can_link)
    with_far = far.where("not deep").join(other.where("not other_close and not other_deep"), ["lead", "shingle"]).where(can_link & (F.col("node") < F.col("other_node")))
    return with_close.unionByName(with_far).select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct()


def _derived(pairs: DataFrame, families: DataFrame) -> DataFrame:
    """The linked ones among pairs of sets with the same leader, by how each of them differs from it.

    What only one of the two holds is what only one of their differences from the leader holds,
    so their whole sets are not needed.
    """

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        left, right = ([np.frombuffer(d, np.uint64) for d in batch.column(name).to_pylist()] for name in ("left", "right"))
        linked = [_similar(size, len(_differing(*sides))) for size, *sides in zip(batch.column("sizes").to_pylist(), left, right)]
        return pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left = families.select(F.col("node").alias("a"), F.col("size").alias("size_a"), F.col("difference").alias("left"))
    right = families.select(F.col("node").alias("b"), F.col("size").alias("size_b"), F.col("difference").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "left", "right")
    return map_slices(both, compare, "a long, b long")


def similar_documents(spark: SparkSession, docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

    Returns one row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest ``doc_id`` reachable over links. Texts with fewer words are one
    shingle; NULL, empty and wordless texts have none and stay alone. Equal texts always share a
    group. A NULL ``doc_id`` keeps its row and never names a group that has another document.
    Texts and shingles are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sizes = stored(spark, _sizes(docs, shingle_words), "set-sizes")
    frequent = _frequent(sizes)
    lists = stored(spark, _shared_lists(_postings(spark, docs, shingle_words, frequent)), "shingle-lists")

    known = _compared(spark, docs, _closest_leads(lists), shingle_words)
    families = _families(spark, known.where("difference is not null"))
    members = stored(spark, _members(families), "family-members")
    near = known.where("linked").select("a", "b").unionByName(members.where("close").select(F.col("node").alias("a"), F.col("lead").alias("b")))
    groups = connected_components(spark, near)
    root = F.coalesce("root", "node")
    grouped = lists.join(groups, "node", "left").withColumn("root", root)
    grouped = grouped.join(members.select("node", F.col("lead").alias("family")), "node", "left").withColumn("family", F.coalesce("family", "node"))
    related = _pairs_in_families(spark, members.join(groups, "node", "left").withColumn("root", root), frequent)
    compared = _compared(spark, docs, _pairs_between_groups(grouped), shingle_words)
    links = near.unionByName(_derived(related, members)).unionByName(compared.where("linked").select("a", "b"))
    roots = connected_components(spark, links)

    rooted = sizes.select("doc_id", "node", "size").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("smallest"))
    return rooted.join(named, "root", "left").select(
        "doc_id",
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"),
    )
