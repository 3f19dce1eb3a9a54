"""Language identification by cross-parsing against labelled text.

A text is cut greedily into the longest phrases that occur in a language's sample. The
better the sample matches the text's language, the fewer phrases are needed.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchmart.llm.automaton import SuffixAutomaton
from matchmart.llm.common import map_slices

UNDETERMINED = "und"
#: Symbols: 0 for runs of anything but letters, 1 for letters that no sample holds.
SPACE, FOREIGN, FIRST = 0, 1, 2
#: A long text is parsed in stretches of this many symbols, all at once.
STRETCH = 512


class Transitions:
    """An automaton's transitions, packed into one array whatever the size of the alphabet.

    The transition of a state on a symbol lies at ``starts[state] + symbol``, if ``owners``
    names the state there. Most states have few transitions, so their rows interlock.
    """

    def __init__(self, automaton: SuffixAutomaton, symbols: int):
        rows = [(state, symbol, to) for state, row in enumerate(automaton.nexts) for symbol, to in row.items()]
        edges = np.array(rows, np.int32).reshape(-1, 3)
        states = int(edges[:, [0, 2]].max(initial=0)) + 1
        self.first = np.zeros(symbols, np.int32)
        self.first[edges[edges[:, 0] == 0, 1]] = edges[edges[:, 0] == 0, 2]
        self.starts = np.zeros(states, np.int32)
        sizes = np.bincount(edges[:, 0], minlength=states)
        begins = np.cumsum(sizes) - sizes
        free = np.ones(2 * (symbols + len(edges)), bool)
        low = symbols
        for state in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            own = edges[begins[state] : begins[state] + sizes[state], 1]
            while True:
                if low + 256 + symbols > len(free):
                    free = np.concatenate([free, np.ones(len(free), bool)])
                starts = low + np.flatnonzero(free[low : low + 256]) - own[0]
                fitting = np.flatnonzero(free[starts[:, None] + own].all(axis=1))
                if len(fitting):
                    break
                low += 128
            self.starts[state] = starts[fitting[0]]
            free[self.starts[state] + own] = False
        # A single transition fits every gap.
        single = np.flatnonzero(sizes == 1)
        free = np.concatenate([free, np.ones(len(single), bool)])
        self.starts[single] = np.flatnonzero(free[symbols:])[: len(single)] + symbols - edges[begins[single], 1]
        places = self.starts[edges[:, 0]] + edges[:, 1]
        size = max(places.max(initial=0), self.starts.max()) + symbols + 1
        self.owners, self.targets = np.full(size, -1, np.int32), np.zeros(size, np.int32)
        self.owners[places], self.targets[places] = edges[:, 0], edges[:, 2]

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states, and which phrases end before their symbol, which then starts the next one."""
        places = self.starts[states] + symbols
        ended = self.owners[places] != states
        return np.where(ended, self.first[symbols], self.targets[places]), ended


@dataclass
class LanguageModel:
    """Languages, their samples' sizes, the alphabet, and each automaton's transitions."""

    languages: list[str]
    sizes: list[int]
    alphabet: str
    transitions: list[Transitions]

    @cached_property
    def parser(self) -> Parser:
        """Made on first use, once in each worker that holds the model."""
        return Parser(self)


@cache
def _letters() -> np.ndarray:
    return np.array([unicodedata.category(chr(c))[0] == "L" for c in range(0x110000)])


def _symbol_table(alphabet: str) -> np.ndarray:
    """Symbol of every code point, capital letters as small ones."""
    table = np.where(_letters(), FOREIGN, SPACE).astype(np.int32)
    for symbol, letter in enumerate(alphabet, FIRST):
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                table[ord(form)] = symbol
    return table


def _symbols(text: str, table: np.ndarray) -> np.ndarray:
    """The text's symbols, with runs of other characters than letters as one space."""
    symbols = table[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    again = np.zeros(len(symbols), bool)
    again[1:] = (symbols[1:] == SPACE) & (symbols[:-1] == SPACE)
    return symbols[~again]


def train(samples: dict[str, str]) -> LanguageModel:
    """Build one suffix automaton per language from its sample text."""
    languages = sorted(samples)
    alphabet = "".join(sorted({letter for text in samples.values() for letter in text.lower() if letter.isalpha()}))
    table = _symbol_table(alphabet)
    symbols = [_symbols(samples[language], table) for language in languages]
    transitions = [Transitions(SuffixAutomaton([own.tolist()]), FIRST + len(alphabet)) for own in symbols]
    return LanguageModel(languages, [len(own) for own in symbols], alphabet, transitions)


class Parser:
    """Counts the phrases of many texts in all languages of a model at once."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.table = _symbol_table(model.alphabet)

    def phrases(self, stretches: list[np.ndarray]) -> np.ndarray:
        """Phrases of each stretch (columns) in each language (rows)."""
        sizes = np.array([len(s) for s in stretches])
        order = np.argsort(-sizes, kind="stable")
        grid = np.zeros((sizes.max(initial=0), len(sizes)), np.int32)
        for lane, source in enumerate(order):
            grid[: sizes[source], lane] = stretches[source]
        active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(len(grid)), side="right")
        found = np.zeros((len(self.model.transitions), len(sizes)), np.int32)
        for transitions, counts in zip(self.model.transitions, found):
            states = np.zeros(len(sizes), np.int32)
            for row, lanes in zip(grid, active):
                states, ended = transitions.follow(states[:lanes], row[:lanes])
                counts[:lanes] += ended
        result = np.empty_like(found)
        result[:, order] = found + (sizes[order] > 0)
        return result

    def identify(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score of each text."""
        stretches, owners, known = [], [], np.zeros(len(texts), bool)
        for owner, text in enumerate(texts):
            symbols = _symbols(text, self.table)
            known[owner] = (symbols != SPACE).any()
            if known[owner]:
                parts = range(0, len(symbols), STRETCH)
                stretches += [symbols[start : start + STRETCH] for start in parts]
                owners += [owner] * len(parts)
        if not self.model.languages or not stretches:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        costs = np.zeros((len(self.model.languages), len(texts)))
        # A phrase costs the logarithm of the places it can point to, so samples may differ in size.
        np.add.at(costs.T, owners, (self.phrases(stretches) * np.log2(np.array(self.model.sizes) + 2)[:, None]).T)
        best = costs.argmin(axis=0)
        lowest = costs.min(axis=0)
        second = np.partition(costs, 1, axis=0)[1] if len(costs) > 1 else np.full(len(texts), np.inf)
        scores = np.where(known, 1 - lowest / np.where(known, second + lowest, 1), 0.0)
        return [self.model.languages[b] if k else UNDETERMINED for b, k in zip(best, known)], scores.tolist()


def sample_texts(labelled: DataFrame, characters: int = 40_000, excerpt: int = 600) -> dict[str, str]:
    """A sample of about ``characters`` characters for each language of ``labelled`` (``text``, ``lang``).

    Rows are chosen by a hash of their text, at a rate set from each language's row count,
    so no language's rows are gathered or sorted. Each contributes an excerpt of at most
    ``excerpt`` characters, from a place that the hash chooses anywhere in the text. Only this
    sample reaches the driver.
    """
    place = F.pmod(F.xxhash64("text", F.lit("place")), F.greatest(F.length("text") - excerpt, F.lit(0)) + 1) + 1
    rows = labelled.where("lang is not null and text is not null").select(
        "lang", F.substring("text", place.cast("int"), excerpt).alias("text"), F.xxhash64("text").alias("hash")
    )
    sizes = {r["lang"]: r["characters"] for r in rows.groupBy("lang").agg(F.sum(F.length("text")).alias("characters")).collect()}
    if not sizes:
        return {}
    rates = F.create_map(*[F.lit(x) for lang, size in sizes.items() for x in (lang, min(1.0, 1.3 * characters / max(size, 1)))])
    chosen = rows.where(F.pmod("hash", F.lit(1_000_003)) < rates[F.col("lang")] * 1_000_003)
    first = Window.partitionBy("lang").orderBy("hash", "text").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.length("text")).over(first), F.lit(0))
    kept = chosen.distinct().withColumn("before", before).where(F.col("before") < characters)
    texts: dict[str, list[str]] = {}
    for row in kept.orderBy("lang", "hash", "text").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: " ".join(parts) for lang, parts in texts.items()}


def _predicting(spark: SparkSession, labelled: DataFrame, characters: int):
    """A function that gives languages and scores for a batch with a ``text`` column."""
    model = spark.sparkContext.broadcast(train(sample_texts(labelled, characters)))
    return lambda batch: model.value.parser.identify([t or "" for t in batch.column("text").to_pylist()])


def identify_languages(spark: SparkSession, docs: DataFrame, labelled: DataFrame, characters: int = 40_000) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row of ``docs`` (``doc_id``, ``text``).

    Learns from at most ``characters`` characters per language of ``labelled`` (``text``,
    ``lang``); whole texts are parsed. ``lang_pred`` is ``und`` with score 0 for NULL texts,
    texts without a letter, and when nothing is labelled. The score is the second-best
    language's share of the two lowest costs: 0.5 for a tie, which goes to the language
    first in order, and 1 when only one language is known.
    """
    predict = _predicting(spark, labelled, characters)

    def identified(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, scores = predict(batch)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
            ["doc_id", "lang_pred", "score"],
        )

    schema = "doc_id long, lang_pred string, score double"
    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), identified, schema, 500)


def relabel(spark: SparkSession, docs: DataFrame, characters: int = 40_000) -> DataFrame:
    """``docs`` with the language found in ``lang``, without the documents that have none.

    Learns from the labels that ``docs`` has; if it has none, every document goes. All other
    columns stay as they are.
    """
    predict = _predicting(spark, docs, characters)

    def relabelled(batch: pa.RecordBatch) -> pa.RecordBatch:
        langs, _ = predict(batch)
        return batch.set_column(batch.schema.get_field_index("lang"), "lang", pa.array(langs, pa.string()))

    return map_slices(docs, relabelled, docs.schema, 500).where(F.col("lang") != UNDETERMINED)
