"""Finding and removing benchmark passages in training text.

The words of all benchmark items form one suffix automaton. Each document's words stream
through it once, and the longest match that ends at each word tells which words belong to a
benchmark passage.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.automaton import SuffixAutomaton
from matchmart.llm.common import map_slices, utf8

_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
#: Capital ASCII letters become small, everything that ends a word becomes a space.
_FOLD = bytes(b if b in _WORD_BYTES else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


class PassageIndex:
    """Benchmark items by their windows of ``window`` words; a shorter item is one window."""

    def __init__(self, items: list[tuple[int, bytes]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        texts = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words_of(text)]) for item, text in items]
        self.automaton = SuffixAutomaton(words for _, words in texts)
        self.items: dict[int, set[int]] = defaultdict(set)
        self.short: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, words in texts:
            state = length = 0
            for word in words:
                state, length = self.automaton.step(state, length, word)
                if length >= window:
                    self.items[self._window_state(state)].add(item)
            if 0 < len(words) < window:
                self.short[state].append((len(words), item))

    def _window_state(self, state: int) -> int:
        """The state of the last ``window`` words of a match that is at least as long."""
        links, lengths = self.automaton.links, self.automaton.lengths
        while lengths[links[state]] >= self.window:
            state = links[state]
        return state

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Merged word ranges of ``words`` covered by windows, and the items they come from."""
        step, links, short = self.automaton.step, self.automaton.links, self.short
        spans: list[list[int]] = []
        items: set[int] = set()
        state = length = 0
        for end, word in enumerate(map(self.ids.get, words), 1):
            if word is None:
                state = length = 0
                continue
            state, length = step(state, length, word)
            reach = 0
            if length >= self.window:
                reach = self.window
                items |= self.items[self._window_state(state)]
            if short:
                suffix = state
                while suffix > 0:
                    for size, item in short.get(suffix, ()):
                        if size <= length:
                            reach = max(reach, size)
                            items.add(item)
                    suffix = links[suffix]
            if reach:
                start = end - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
        return [(a, b) for a, b in spans], items


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the given word ranges; what stands between kept words stays."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", text.translate(_FOLD))]
    kept, done = [], 0
    for first, end in spans:
        kept.append(text[done : places[first][0]])
        done = places[end - 1][1]
    return b"".join([*kept, text[done:]])


def benchmark_blocks(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split ``benchmark`` (``item_id``, ``text``) into blocks of about ``max_bytes`` of text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // max_bytes) or 1
    return [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) for block in range(blocks)]


_PASSAGES = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.int64())),
    ]
)


def find_passages(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    name: str = "passages",
    max_bytes: int = 32 << 20,
) -> DataFrame:
    """``docs`` with a column ``name`` that tells the benchmark passages in ``text``.

    The column holds ``n_words``, ``spans``, the merged word ranges (start, end) inside any
    occurrence of ``window`` consecutive words of an item, and ``items``, the ids found. An
    item of fewer words, but not none, must occur whole. NULL and wordless texts and items
    match nothing; an item without an id counts for spans only. A benchmark larger than
    ``max_bytes`` is searched in blocks of that size, one pass over the documents for each,
    so a task never holds more.
    """
    found = docs.withColumn(name, _nothing())
    for search in _searchers(spark, benchmark, window, name, max_bytes):
        found = map_slices(found, search, found.schema)
    return found


def _nothing() -> Column:
    return F.from_json(F.lit('{"n_words":0,"spans":[],"items":[]}'), "n_words long, spans array<struct<start:int,end:int>>, items array<long>")


def _searchers(spark: SparkSession, benchmark: DataFrame, window: int, name: str, max_bytes: int) -> Iterator[Callable]:
    """For each block of the benchmark, a function that adds its passages to column ``name``."""
    for block in benchmark_blocks(benchmark, max_bytes):
        rows = block.where("text is not null").select(F.col("item_id").cast("long"), F.encode("text", "UTF-8")).collect()
        yield _searcher(spark.sparkContext.broadcast(PassageIndex([(r[0], bytes(r[1])) for r in rows], window)), name)


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _ranges(passages: dict) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in passages["spans"]]


def _searcher(index: Broadcast, name: str):
    def search(batch: pa.RecordBatch) -> pa.RecordBatch:
        place, found = batch.schema.get_field_index(name), []
        for text, earlier in zip(utf8(batch, "text"), batch.column(name).to_pylist()):
            words = words_of(text)
            spans, items = index.value.find(words)
            spans = _merged([*spans, *_ranges(earlier)])
            found.append(
                {
                    "n_words": len(words),
                    "spans": [{"start": start, "end": end} for start, end in spans],
                    "items": sorted({*items, *earlier["items"]} - {None}),
                }
            )
        return batch.set_column(place, name, pa.array(found, _PASSAGES))

    return search


def _covered(passages: Column) -> Column:
    return F.aggregate(passages["spans"], F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])


def contamination_report(found: DataFrame, name: str = "passages") -> DataFrame:
    """Counts per document from :func:`find_passages`, with a digest of the items found."""
    n_hit, items = _covered(F.col(name)), F.col(name)["items"]
    listed = F.array_join(F.array_sort(F.transform(items, lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id",
        F.col(name)["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(listed.cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def remove_passages(
    spark: SparkSession,
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    max_bytes: int = 32 << 20,
) -> DataFrame:
    """``docs`` with benchmark passages cut out of ``text``.

    A document of which passages cover more than ``max_coverage`` of the words is dropped.
    All other documents and columns stay as they are; repeated rows are treated alike.
    """
    name = "_" * (1 + max(len(column) for column in docs.columns))
    found = docs.withColumn(name, _nothing())
    *others, last = _searchers(spark, benchmark, window, name, max_bytes)
    for search in others:
        found = map_slices(found, search, found.schema)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        """Search the last block and cut in one pass, so each task needs one Python worker."""
        batch = last(batch)
        passages, texts = batch.column(name).to_pylist(), batch.column("text").to_pylist()
        kept = []
        for row, own in enumerate(passages):
            spans = _ranges(own)
            if sum(end - start for start, end in spans) <= max_coverage * own["n_words"]:
                kept.append(row)
            if spans:
                texts[row] = cut_words(texts[row].encode(), spans).decode()
        place = batch.schema.get_field_index("text")
        return batch.set_column(place, "text", pa.array(texts, pa.string())).drop_columns([name]).take(pa.array(kept, pa.int64()))

    return map_slices(found, cut, docs.schema)
