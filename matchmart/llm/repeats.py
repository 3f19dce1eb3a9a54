"""Removal of byte passages that occur earlier in the corpus.

Each window of ``LENGTH`` bytes is filed under the smallest hash among the short grams inside
it, so equal windows meet under one key. Neighbouring windows with one key form a segment.
Segments with the same key and the same hash are copies, known without their text; only where
a key has different segments is one of each fetched. Those are compared by merging
Burrows-Wheeler transforms: the interleaving of two
sorted shards is refined one character at a time until rows that still share a class have
``LENGTH`` characters in common, without sorting the shards' suffixes together.
Keys with more text than a task should hold are cut into single windows, which meet under
their own hashes in any number of tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, compress, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchmart.llm.common import map_slices, utf8

LENGTH = 100
GRAM = 24
#: Window starts handled at once; a place within them fits the hashes' low bits.
_STRETCH = 1 << 20
_PLACE = np.uint64((1 << 23) - 1)
#: Base of the segments' polynomial hash, modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
#: Text of whole keys compared at once; small enough for the processor's caches.
_CHUNK = 1 << 16
#: Text of whole keys searched at once for segments worth comparing.
_READ = 1 << 20
#: What a window holds at least on one side of a gram inside it.
_REACH = (LENGTH - GRAM) // 2
#: Key of windows already known to start earlier; their hashes only spread them over the tasks.
_KNOWN = -(2**63)


def _hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every gram of the text."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
    count, hashes = len(text) - GRAM + 1, np.uint64(1)
    for start in range(0, GRAM, 8):
        hashes = (hashes ^ words[start : start + count]) * np.uint64(_BASE)
        hashes ^= hashes >> np.uint64(32)
    return hashes


@cache
def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64 for every place of a stretch."""
    powers = np.full(_STRETCH + LENGTH, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _segment_hashes(grams: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Hash of each segment of ``windows`` windows, from the hashes of the grams inside it."""
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(grams * _powers(_BASE)[: len(grams)], out=sums[1:])
    return (sums[starts + windows + LENGTH - GRAM] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64))[starts]


def window_runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows as runs of neighbours with one key: (key, segment's hash, first start, windows)."""
    found = [(np.zeros(0, np.int64),) * 4]
    for start in range(0, len(text) - LENGTH + 1, _STRETCH):
        part = text[start : start + _STRETCH + LENGTH - 1]
        hashes = _hashes(part)
        least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        grams, span = LENGTH - GRAM + 1, 1
        while 2 * span <= grams:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        windows = len(part) - LENGTH + 1
        least = np.minimum(least[:windows], least[grams - span :][:windows])
        places = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        sizes = np.diff(first, append=windows)
        segments = _segment_hashes(hashes, first, sizes)
        found.append((hashes[places[first]].view(np.int64), segments.view(np.int64), first + start, sizes))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def transform(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a shard and the suffix of each row, sorted by 128 characters."""
    ranks = text.astype(np.int64) + 1
    order = np.argsort(ranks, kind="stable")
    for step in (1, 2, 4, 8, 16, 32, 64):
        after = np.zeros_like(ranks)
        after[:-step or None] = ranks[step:]
        pairs = ranks * (len(text) + 258) + after
        order = np.argsort(pairs, kind="stable")
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(np.diff(pairs[order], prepend=pairs[order[:1]]) != 0) + 1
    return text[order - 1], order


def merged_classes(first: np.ndarray, second: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave two transforms: which rows come from the second, and the rows' classes.

    Rows of one class share their suffixes' first ``depth`` characters.
    """
    origin = np.repeat([False, True], [len(first), len(second)])
    classes = np.zeros(len(origin), np.int32)
    symbols = np.empty(len(origin), np.uint8)
    for _ in range(depth):
        symbols[~origin], symbols[origin] = first, second
        order = np.argsort(symbols, kind="stable")
        origin, classes, sorted_symbols = origin[order], classes[order], symbols[order]
        borders = np.zeros(len(order), bool)
        borders[1:] = (classes[1:] != classes[:-1]) | (sorted_symbols[1:] != sorted_symbols[:-1])
        classes = np.cumsum(borders, dtype=np.int32)
    return origin, classes


def repeated_windows(segments: list[bytes], docs: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Ranges of windows that start earlier in another place: (segment, first window, end).

    ``docs`` orders the segments' documents, ``starts`` are their places there.
    """
    half = max(1, len(segments) // 2)
    sizes = np.array([len(segment) + 1 for segment in segments])
    shards = [np.frombuffer(b"\0".join([*part, b""]), np.uint8) for part in (segments[:half], segments[half:]) if part]
    if len(shards) < 2:
        shards.append(np.zeros(0, np.uint8))
    (first, first_rows), (second, second_rows) = (transform(s) if len(s) else (s, np.zeros(0, np.int64)) for s in shards)
    origin, classes = merged_classes(first, second, LENGTH)
    places = np.empty(len(origin), np.int64)
    places[~origin], places[origin] = first_rows, second_rows + len(first)
    borders = np.concatenate([[0], np.cumsum(sizes)])
    owners = np.searchsorted(borders, places, side="right") - 1
    inside = places - borders[owners]
    rows = np.flatnonzero(inside <= sizes[owners] - 1 - LENGTH)
    owners, inside, classes = owners[rows], inside[rows], classes[rows]
    where = starts[owners] + inside
    order = np.lexsort((where, docs[owners], classes))
    owners, inside, classes, where = owners[order], inside[order], classes[order], where[order]
    leads = np.diff(classes, prepend=-1) != 0
    lead = np.maximum.accumulate(np.where(leads, np.arange(len(leads)), 0))
    later = (docs[owners] != docs[owners[lead]]) | (where != where[lead])
    found = np.unique(borders[owners[later]] + inside[later])
    for run in np.split(found, np.flatnonzero(np.diff(found) != 1) + 1):
        if len(run):
            owner = int(np.searchsorted(borders, run[0], side="right") - 1)
            yield owner, int(run[0] - borders[owner]), int(run[-1] - borders[owner]) + 1


_SPAN = "row long, start long, size long"


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _known(docs: np.ndarray, starts: np.ndarray, keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which places, ordered by document and start, hold a copy of an earlier one: same key and hash."""
    order = np.argsort(hashes, kind="stable")
    leads = (np.diff(hashes[order], prepend=0) != 0) | (np.diff(keys[order], prepend=0) != 0)
    lead = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
    known = np.zeros(len(order), bool)
    known[order] = (docs[order] != docs[lead]) | (starts[order] != starts[lead])
    return known


def _find_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Runs of all texts; those that already start earlier in the same batch are marked ``known``.

    A passage that very many documents share so leaves one run a batch under its key. Known
    runs get keys of their own, which spread them over the tasks.
    """
    batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending")], null_placement="at_start"))
    found = [window_runs(text) for text in utf8(batch, "text")]
    owners = np.repeat(np.arange(len(found)), [len(own[0]) for own in found])
    docs, rows = (batch.column(name).take(pa.array(owners)) for name in ("doc_id", "row"))
    keys, hashes, starts, windows = (np.concatenate(parts) for parts in zip(*found))
    known = _known(docs.fill_null(-(2**63)).to_numpy(), starts, keys, hashes)
    keys = np.where(known, rows.to_numpy() + starts, keys)
    columns = [docs, rows, *map(pa.array, (keys, hashes, starts, windows, known))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "key", "hash", "start", "windows", "known"])


def _cut_windows(runs: list[tuple]) -> Iterator[tuple]:
    """Single windows of (key, document, start, row, segment); copies within ``runs`` as known ranges."""
    runs = sorted(runs, key=lambda run: (run[1] is not None, run[1] or 0, run[2]))
    keys, docs, starts, rows, segments = zip(*runs)
    sizes = np.array([len(segment) - LENGTH + 1 for segment in segments])
    inside = [np.arange(size) for size in sizes]
    hashes = [_segment_hashes(_hashes(segment), own, np.ones_like(own)) for segment, own in zip(segments, inside)]
    ordered = [-(2**63) if doc_id is None else doc_id for doc_id in docs]
    keys, ordered, firsts, rows = (np.repeat(np.array(column, np.int64), sizes) for column in (keys, ordered, starts, rows))
    owners, starts, hashes = np.repeat(np.arange(len(runs)), sizes), firsts + np.concatenate(inside), np.concatenate(hashes).view(np.int64)
    known = _known(ordered, starts, keys, hashes)
    for i in np.flatnonzero(~known).tolist():
        yield int(keys[i]), int(hashes[i]), docs[owners[i]], int(starts[i]), int(rows[i]), 1, None
    places = np.flatnonzero(known)
    breaks = (np.diff(places) != 1) | (np.diff(owners[places]) != 0)
    for part in np.split(places, np.flatnonzero(breaks) + 1):
        if len(part):
            yield _KNOWN, int(hashes[part[0]] ^ rows[part[0]]), docs[owners[part[0]]], int(starts[part[0]]), int(rows[part[0]]), len(part), None


_SEGMENT = "key long, hash long, doc_id long, start long, row long, windows long, segment binary"


def _cut_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The text of each wanted run, or its single windows where the key is large."""
    rows, large = [], []
    for doc_id, row, runs, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "row", "runs")), utf8(batch, "text")):
        for run in runs:
            key, start, windows = run["key"], run["start"], run["windows"]
            segment = text[start : start + windows + LENGTH - 1]
            if run["large"]:
                large.append((key, doc_id, start, row, segment))
            else:
                rows.append((key, None, doc_id, start, row, windows, segment))
    if large:
        rows.extend(_cut_windows(large))
    return _batch(rows, [field.split()[0] for field in _SEGMENT.split(", ")], [*[pa.int64()] * 6, pa.binary()])


def _may_repeat(keys: np.ndarray, segments: list[bytes]) -> np.ndarray:
    """Which segments could hold a window of another one with the same key.

    All windows of a segment hold the gram that gave the key, and reach at least ``_REACH``
    bytes beyond it on one side. Segments that share neither side with another are out.
    """
    sizes = np.array([len(segment) for segment in segments])
    ends, hashes = np.cumsum(sizes), _hashes(b"".join(segments))
    places = np.flatnonzero(hashes == np.repeat(keys, sizes)[: len(hashes)])
    grams = places[np.searchsorted(places, ends - LENGTH)]
    shared = np.zeros(len(segments), bool)
    for reach, fits in ((-_REACH, grams - _REACH >= ends - sizes), (_REACH, grams + GRAM + _REACH <= ends)):
        rows = np.flatnonzero(fits)
        sides = (hashes[grams[rows] + reach // 2] * np.uint64(_BASE) + hashes[grams[rows] + reach]) ^ keys[rows]
        _, groups, counts = np.unique(sides, return_inverse=True, return_counts=True)
        shared[rows] |= counts[groups] > 1
    return shared


def _whole_keys(rows: Iterable[tuple], size: int) -> Iterator[list[tuple]]:
    """Group rows sorted by key into lists of whole keys with about ``size`` bytes of segments."""
    part, held = [], 0
    for row in rows:
        if held > size and row[0] != part[-1][0]:
            yield part
            part, held = [], 0
        part.append(row)
        held += len(row[-1])
    if part:
        yield part


def _later_windows(rows: Iterable[tuple]) -> Iterator[tuple[int, int, int]]:
    """Spans of the windows, sorted by key, hash and place, that are known or not their hash's first."""
    lead = None
    for key, own, doc_id, start, row, windows, _ in rows:
        if key != _KNOWN and (lead is None or lead[:2] != (key, own)):
            lead = key, own, doc_id, start
        elif key == _KNOWN or lead[2:] != (doc_id, start):
            yield row, start, windows + LENGTH - 1


def _compare_segments(rows: Iterable[tuple]) -> Iterator[list[tuple[int, int, int]]]:
    """Spans that start earlier in another segment of the key, a chunk of whole keys at a time."""

    def likely() -> Iterator[tuple]:
        for part in _whole_keys(rows, _READ):
            keys = np.array([row[0] for row in part]).view(np.uint64)
            yield from compress(part, _may_repeat(keys, [row[-1] for row in part]))

    for part in _whole_keys(likely(), _CHUNK):
        _, _, docs, starts, owners, _, segments = zip(*part)
        ordered = np.array([-(2**63) if doc_id is None else doc_id for doc_id in docs])
        found = repeated_windows(list(segments), ordered, np.array(starts))
        yield [(owners[own], starts[own] + a, b - a + LENGTH - 1) for own, a, b in found]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans among the segments and single windows of each key."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    once = (row for row, _ in groupby(rows))  # the same document in two equal rows
    for single, part in groupby(once, lambda row: row[-1] is None):
        for spans in batched(_later_windows(part), 50_000) if single else _compare_segments(part):
            yield _batch(spans, ["row", "start", "size"], [pa.int64()] * 3)


def _remove(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), utf8(batch, "text"), batch.column("spans").to_pylist()):
        kept, done, runs = [], 0, 0
        for span in sorted(spans or [], key=lambda s: s["start"]):
            if span["start"] > done or not runs:
                kept.append(text[done : span["start"]])
                runs += 1
            done = max(done, span["start"] + span["size"])
        kept.append(text[done:])
        rest = b"".join(kept)
        rows.append((doc_id, len(text), len(text) - len(rest), runs, hashlib.sha256(rest).hexdigest()))
    return _batch(rows, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"], [*[pa.int64()] * 4, pa.string()])


def remove_repeats(spark: SparkSession, docs: DataFrame, largest: int = _READ) -> DataFrame:
    """Remove from every text each byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document of smaller ``doc_id`` (NULL is smallest) or before it in the
    same one; strings are judged on the input, and overlaps count. Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept_sha256`` of the
    rest. NULL texts are empty. Equal rows are one document and are treated alike. Keys with
    more than ``largest`` bytes of different segments are compared window by window, so no
    task holds their text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.xxhash64("doc_id", "text"))
    schema = "doc_id long, row long, key long, hash long, start long, windows long, known boolean"
    alike = Window.partitionBy("key", "hash").orderBy("doc_id", "start")
    place = F.struct("doc_id", "start")
    # Partitioned by key alone, so that the second window needs no shuffle of its own.
    runs = (
        map_slices(docs, _find_runs, schema, 500)
        .repartition("key")
        .withColumns({"number": F.row_number().over(alike), "first": F.first(place).over(alike)})
    )
    copies = runs.where(F.col("known") | ~F.col("first").eqNullSafe(place)).select("row", "start", (F.col("windows") + LENGTH - 1).alias("size"))
    other = Window.partitionBy("key")
    unlike = (
        runs.where("number = 1 and not known")
        .withColumns({"segments": F.count("*").over(other), "bytes": F.sum(F.col("windows") + LENGTH - 1).over(other)})
        .where("segments > 1")
    )
    run = F.struct("key", "start", "windows", (F.col("bytes") > largest).alias("large"))
    wanted = unlike.groupBy("row").agg(F.collect_set(run).alias("runs"))
    segments = map_slices(docs.join(wanted, "row"), _cut_segments, _SEGMENT, 500)
    by_key = segments.repartition("key", "hash").sortWithinPartitions("key", "hash", "doc_id", "start", "row")
    spans = copies.unionByName(by_key.mapInArrow(_compare, _SPAN))
    removed = spans.groupBy("row").agg(F.collect_set(F.struct("start", "size")).alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return map_slices(docs.join(removed, "row", "left").select("doc_id", "text", "spans"), _remove, schema)
