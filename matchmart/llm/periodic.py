"""Stretches of text that repeat a few words over and over.

A run is a longest stretch of words with one period. Each run contains a rotation of its period that
is the longest Lyndon word at its place, in the common order of words or in its reverse. So every
place gives two candidates, and extending each in both directions finds all runs. How far a candidate
extends comes from suffix trees of the words and of their reversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.llm.common import map_slices, utf8, word_hashes
from matchmart.llm.suffix_tree import SuffixTree

#: Runs hold at least four periods and six words; each of their sequences of five words then occurs again in them.
LEAST_WORDS, LEAST_PERIODS, _REPEATED = 6, 4, 5
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, n, 2**64) for n in range(1, _REPEATED + 1)], np.uint64)


def _lyndon_ends(ranks: list[int]) -> np.ndarray:
    """End of the longest Lyndon word at every place: the next smaller suffix."""
    last = len(ranks) - 1
    ends = [last] * last
    for place in range(last - 2, -1, -1):
        rank, end = ranks[place], place + 1
        while ranks[end] > rank:
            end = ends[end]
        ends[place] = end
    return np.array(ends, np.int64)


def runs_of(symbols: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence as (start, length, period)."""
    numbers = (np.unique(symbols, return_inverse=True)[1] + 1).tolist()
    size = len(numbers)
    forward, backward = SuffixTree(numbers), SuffixTree(numbers[::-1])
    starts, found = np.arange(size), []
    for reverse in (False, True):
        ends = _lyndon_ends(forward.ranks(reverse))
        first = starts - backward.common(size - starts, size - ends)
        length, period = ends + forward.common(starts, ends) - first, ends - starts
        kept = (length >= LEAST_WORDS) & (length >= LEAST_PERIODS * period)
        found.append(np.stack((first, length, period), axis=1)[kept])
    return list(map(tuple, np.unique(np.concatenate(found), axis=0).tolist()))


def _stretches(hashes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of words that can hold runs: all their sequences of five words occur elsewhere too.

    No run reaches beyond its stretch, so it is the same there as in the whole text.
    """
    last = len(hashes) - _REPEATED + 1
    if last < 2:
        return
    keys = sum(hashes[i : last + i] * factor for i, factor in enumerate(_FACTORS))
    order = np.argsort(keys)
    same = np.append(False, keys[order[1:]] == keys[order[:-1]])
    repeated = np.zeros(last + 2, np.int8)
    repeated[order + 1] = same | np.append(same[1:], False)
    borders = np.flatnonzero(np.diff(repeated))
    for start, end in zip(borders[::2].tolist(), borders[1::2].tolist()):
        if end - start >= 2:
            yield start, end + _REPEATED - 1


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a text's words as (start, length, period), in order."""
    hashes = word_hashes(words)
    return sorted(
        (first + start, length, period)
        for start, end in _stretches(hashes)
        for first, length, period in runs_of(hashes[start:end])
    )


def without_runs(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words with only the first period of every run left."""
    if not runs:
        return words
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of every document (``doc_id``, ``text``) and cut them to one period.

    Returns one row per row of ``docs``: ``doc_id``; ``runs``, an array of (``start``, ``length``,
    ``period``) counted in words, for all runs of at least four periods and six words; and
    ``collapsed``, the remaining words joined by single spaces. A word that is the repeat of any run goes.
    NULL, empty and short texts have no runs. Words are told apart by 64-bit hashes.
    """

    def collapse(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, texts = [], []
        for text in utf8(batch, "text"):
            words = text.split()
            found = find_runs(words)
            runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
            texts.append(b" ".join(without_runs(words, found)).decode())
        run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        columns = [batch.column("doc_id"), pa.array(runs, pa.list_(run)), pa.array(texts, pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), collapse, schema, rows=500)


def runs_report(found: DataFrame) -> DataFrame:
    """Per document of ``collapse_runs``: the number of runs, the longest one (ties: smallest start, then
    period) with its exponent in thousandths, and digests of all runs and of the collapsed text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(-r["length"], r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n")))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col("_longest")[name].alias(name) for name in ("start", "length", "period")],
        F.expr("1000 * _longest.length div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
