"""Log-likelihood of whole documents under a gated recurrent language model.

The output is factored: first the word's class, then the word in its class. Words outside
the model's vocabulary form classes of their own, within which a word's share follows its
count in the whole training corpus, so every word has a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from copy import copy, deepcopy
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchmart.llm import gru_wide
from matchmart.llm.common import hashed_sample, stored, utf8

END = b""
#: Word classes of ``CLASS`` words each, and classes for all other words.
CLASSES, CLASS, RARE = 32, 64, 32
VOCABULARY = CLASSES * CLASS
FILLING = VOCABULARY + RARE
SIZE = 32
#: Steps between which the state is carried, forward only.
WINDOW = 32
_ASCII = bytes(range(128))


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased words and the end."""
    return [*text.lower().split(), END]


def rare_class(word: bytes) -> int:
    """Class of a word outside the vocabulary, by its first non-ASCII character or its last letter."""
    return crc32(word.translate(None, _ASCII)[:2] or word[-1:]) % RARE


def count_tokens(spark: SparkSession, docs: DataFrame, flush: int = 400_000) -> DataFrame:
    """``token``, ``rare_class`` and ``count`` over all of ``docs``; counted in the tasks first."""

    def rows(counts: Counter) -> pa.RecordBatch:
        words = list(counts)
        columns = [pa.array(words, pa.binary()), pa.array(map(rare_class, words), pa.int32()), pa.array(counts.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["token", "rare_class", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in utf8(batch, "text"):
                counts.update(tokens(text))
                if len(counts) > flush:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    partial = docs.select("text").mapInArrow(count, "token binary, rare_class int, count long")
    return stored(spark, partial.groupBy("token", "rare_class").agg(F.sum("count").alias("count")), "token-counts")


@dataclass
class CorpusCounts:
    """What scoring keeps of the counts: totals, and the most frequent tokens in order.

    ``shares`` holds the summed (count + 0.5) of each class of rare words, with one unseen word.
    """

    total: int
    distinct: int
    frequent: dict[bytes, int]
    counts: np.ndarray
    shares: np.ndarray

    @classmethod
    def collect(cls, counted: DataFrame, size: int) -> CorpusCounts:
        """Only the most frequent tokens, at most ``size``, and one row per class reach the driver.

        Equal counts stay together: the lowest count that fits is found from the number of
        tokens with each count.
        """
        equal = counted.groupBy("count").agg(F.count("*").alias("tokens"))
        above = F.sum("tokens").over(Window.orderBy(F.desc("count")))
        least = equal.withColumn("above", above).where(F.col("above") <= size).agg(F.min("count")).first()[0]
        frequent = counted.where(F.col("count") >= least if least else F.lit(False)).toArrow()
        rows = sorted(frequent.to_pylist(), key=lambda row: (-row["count"], row["token"]))
        frequent = {row["token"]: place for place, row in enumerate(rows)}
        counts = np.array([row["count"] for row in rows], np.int64)
        classes = counted.groupBy("rare_class").agg(F.sum("count").alias("total"), F.count("*").alias("distinct")).collect()
        shares = np.full(RARE, 0.5)
        for row in classes:
            shares[row["rare_class"]] += row["total"] + 0.5 * row["distinct"]
        for row in rows[:VOCABULARY]:
            shares[row["rare_class"]] -= row["count"] + 0.5
        return cls(sum(r["total"] for r in classes), sum(r["distinct"] for r in classes), frequent, counts, shares)


class LanguageModel:
    """The recurrent network over word numbers; rare words enter by their class."""

    def __init__(self, corpus: CorpusCounts, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.corpus = corpus
        self.symbols = np.arange(len(corpus.counts))
        for word, place in list(corpus.frequent.items())[VOCABULARY:]:
            self.symbols[place] = VOCABULARY + rare_class(word)
        self.logs = np.log10(corpus.counts + 0.5)
        counts = np.zeros(VOCABULARY)
        counts[: min(VOCABULARY, len(corpus.counts))] = corpus.counts[:VOCABULARY]
        counts = (counts + 0.01).reshape(CLASSES, CLASS)
        start = np.log(np.concatenate([counts.sum(axis=1), corpus.shares]))
        inside = np.log(counts / counts.sum(axis=1, keepdims=True))
        inputs = draw(FILLING + 1, 3 * SIZE)
        inputs[FILLING, SIZE : 2 * SIZE] = 30
        self.weights = {
            "inputs": gru_wide.split(inputs),
            "recurrent": gru_wide.split(draw(SIZE, 3 * SIZE)),
            # The last row of both is what is added for any state.
            "classes": np.vstack([draw(SIZE, CLASSES + RARE), start.astype(np.float32) - np.float32(start.max())]),
            "words": np.concatenate([draw(CLASSES, SIZE, CLASS), inside.astype(np.float32)[:, None]], axis=1),
        }
        self.optimizer = gru_wide.Adagrad(self.weights, 0.08)

    def learner(self) -> LanguageModel:
        """A model with the same counts and weights of its own."""
        other = copy(self)
        other.optimizer = deepcopy(self.optimizer)
        other.weights = other.optimizer.values
        return other

    def arrays(self) -> list[np.ndarray]:
        """All that learning changes."""
        return [*self.weights.values(), *self.optimizer.sums.values()]

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, Counter]:
        """Symbols, places among the frequent tokens (-1 if none), and counts of the other tokens."""
        places = np.fromiter(map(self.corpus.frequent.get, words, repeat(-1)), np.int64, len(words))
        symbols = self.symbols[places] if len(self.symbols) else places.copy()
        others = np.flatnonzero(places < 0)
        unlisted = [words[i] for i in others.tolist()]
        symbols[others] = [VOCABULARY + rare_class(word) for word in unlisted]
        return symbols, places, Counter(unlisted)

    def log_probabilities(self, states: np.ndarray, wanted: np.ndarray, gradients: dict | None = None) -> np.ndarray:
        """Natural logarithm for each wanted symbol, given the state before it; 0 for filling.

        ``gradients`` receives those of the negative sum, and of the states under ``states``.
        """
        # Rows in the order of their classes, so that each class is one stretch, and filling comes last.
        classes = np.where(wanted < VOCABULARY, wanted // CLASS, wanted - VOCABULARY + CLASSES).astype(np.int8)
        order = np.argsort(classes, kind="stable")
        borders = np.cumsum(np.bincount(classes, minlength=CLASSES + RARE + 1)).tolist()
        order, known = order[: borders[-2]], borders[CLASSES - 1]
        before, words = np.ones((len(order), SIZE + 1), np.float32), self.weights["words"]
        before[:, :SIZE] = states.take(order, axis=0)
        found, error = _log_softmax(before @ self.weights["classes"], classes[order], gradients is not None)
        if gradients is not None:
            gradients["classes"], gradients["words"] = before.T @ error, np.zeros_like(words)
            back = error @ self.weights["classes"][:SIZE].T
        stretches = [(own, *ends) for own, ends in enumerate(zip([0, *borders], borders[:CLASSES])) if ends[0] < ends[1]]
        logits = np.empty((known, CLASS), np.float32)
        for own, first, last in stretches:
            np.matmul(before[first:last], words[own], out=logits[first:last])
        inside, error = _log_softmax(logits, wanted[order[:known]] % CLASS, gradients is not None)
        found[:known] += inside
        if gradients is not None:
            for own, first, last in stretches:
                np.matmul(before[first:last].T, error[first:last], out=gradients["words"][own])
                back[first:last] += error[first:last] @ words[own, :SIZE].T
            gradients["states"] = np.zeros_like(states)
            gradients["states"][order] = back
        result = np.zeros(len(states), np.float32)
        result[order] = found
        return result

    def learn(self, texts: list[np.ndarray]) -> None:
        """One pass over texts side by side; gradients stop at the borders of windows."""
        texts = sorted(texts, key=len, reverse=True)
        sizes, grid = np.array([len(text) for text in texts]), _grid(texts)
        state, scale = np.zeros((len(texts), SIZE), np.float32), np.float32(1 / max(1, len(texts)))
        before = np.vstack([np.full((1, len(texts)), self._end()), grid[:-1]])
        before[grid == FILLING] = FILLING
        for start in range(0, len(grid), WINDOW):
            active = int((sizes > start).sum())
            symbols, targets = before[start : start + WINDOW, :active], grid[start : start + WINDOW, :active].ravel()
            gradients: dict[str, np.ndarray] = {}

            def wanted(states: np.ndarray) -> np.ndarray:
                self.log_probabilities(states.reshape(-1, SIZE), targets, gradients)
                return gradients.pop("states").reshape(states.shape)

            inputs = self.weights["inputs"].take(symbols, axis=1)
            states, d_inputs, gradients["recurrent"] = gru_wide.run_back(inputs, self.weights["recurrent"], state[:active], wanted)
            state, filled = states[-1], np.flatnonzero(targets != FILLING)
            d_inputs *= scale
            self.optimizer.update_rows("inputs", symbols.ravel()[filled], d_inputs.reshape(3, -1, SIZE)[:, filled])
            for name, gradient in gradients.items():
                gradient *= scale
                self.optimizer.update(name, gradient)

    def _end(self) -> int:
        place = self.corpus.frequent.get(END, -1)
        return int(self.symbols[place]) if place >= 0 else VOCABULARY + rare_class(END)

    def score(self, texts: list[np.ndarray], lanes: int = 128) -> np.ndarray:
        """Sum of log10 probabilities of each text's symbols, the state carried through all of it.

        Texts of like length are scored side by side, few enough for the processor's cache.
        """
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        totals = [self._score([texts[i] for i in order[start : start + lanes]]) for start in range(0, len(texts), lanes)]
        result = np.empty(len(texts))
        result[order] = np.concatenate([*totals, np.zeros(0)]) / np.log(10)
        return result

    def _score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Sums of natural logarithms for texts in falling order of length."""
        sizes = np.array([len(text) for text in texts])
        totals, state = np.zeros(len(texts)), np.zeros((len(texts), SIZE), np.float32)
        before = np.full((1, len(texts)), self._end())
        for start in range(0, sizes.max(initial=0), WINDOW):
            active = int((sizes > start).sum())
            grid = _grid([text[start : start + WINDOW] for text in texts[:active]])
            symbols = np.vstack([before[:, :active], grid[:-1]])
            states = gru_wide.run(self.weights["inputs"].take(symbols, axis=1), self.weights["recurrent"], state[:active])
            totals[:active] += self.log_probabilities(states.reshape(-1, SIZE), grid.ravel()).reshape(grid.shape).sum(axis=0, dtype=float)
            state, before = states[-1], grid[-1:]
        return totals


def _grid(texts: list[np.ndarray]) -> np.ndarray:
    grid = np.full((max(map(len, texts), default=0), len(texts)), FILLING)
    for lane, text in enumerate(texts):
        grid[: len(text), lane] = text
    return grid


def _log_softmax(logits: np.ndarray, wanted: np.ndarray, with_error: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Logarithm of each wanted entry's share, and the gradient of its negative for the logits."""
    rows = np.arange(len(logits))
    chosen = logits[rows, wanted]
    # Only large values need a shift to stay within the range of single precision.
    if max(logits.max(initial=0), -chosen.min(initial=0)) > 60:
        logits -= logits.max(axis=1, keepdims=True)
        chosen = logits[rows, wanted]
    shares = np.exp(logits, out=logits)
    sums = shares @ np.ones(shares.shape[1], shares.dtype)
    result = chosen - np.log(sums)
    if not with_error:
        return result, None
    shares *= (1 / sums)[:, None]
    shares[rows, wanted] -= 1
    return result, shares


def fit(spark: SparkSession, model: LanguageModel, docs: DataFrame, epochs: int = 1, batch: int = 64) -> LanguageModel:
    """Fit the network on every whole text of ``docs``.

    Each task learns from its own texts, starting with the weights of ``model``; the result
    is the mean of their weights, by tokens. Sums are formed in a few tasks first, so the
    driver receives equally much for any number of texts.
    """
    shared = spark.sparkContext.broadcast(model)
    schema, means = "tokens long, weights binary", 16

    def row(tokens: int, weights: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([tokens], pa.int64()), pa.array([weights.tobytes()], pa.binary())], ["tokens", "weights"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng, seen = shared.value.learner(), np.random.default_rng(0), 0
        for part in (b.slice(start, 4000) for b in batches for start in range(0, b.num_rows, 4000)):
            texts = sorted(utf8(part, "text"), key=lambda text: (len(text), text))
            encoded = sorted((own.encode(tokens(text))[0] for text in texts), key=len)
            seen += sum(map(len, encoded))
            for _ in range(epochs):
                for start in rng.permutation(range(0, len(encoded), batch)):
                    own.learn(encoded[start : start + batch])
        if seen:
            yield row(seen, np.concatenate([array.ravel() for array in own.arrays()]))

    def mean(rows: Iterator[tuple[int, bytes]]) -> tuple[int, np.ndarray]:
        seen, total = 0, np.zeros(1)
        for count, weights in rows:
            seen, total = seen + count, total + np.frombuffer(weights, np.float32) * float(count)
        return seen, (total / max(1, seen)).astype(np.float32)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        return ((n.as_py(), weights.as_py()) for b in batches for n, weights in zip(b.column("tokens"), b.column("weights")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, weights = mean(pairs(batches))
        if seen:
            yield row(seen, weights)

    learned = docs.where("text is not null").select("text").mapInArrow(learn, schema)
    seen, weights = mean((r["tokens"], bytes(r["weights"])) for r in learned.repartition(means).mapInArrow(merge, schema).collect())
    result = model.learner()
    if seen:
        arrays = result.arrays()
        for array, part in zip(arrays, np.split(weights, np.cumsum([array.size for array in arrays])[:-1])):
            array[...] = part.reshape(array.shape)
    return result


def score_documents(
    spark: SparkSession,
    docs: DataFrame,
    training: DataFrame,
    first_texts: int = 4000,
    frequent: int = 200_000,
) -> DataFrame:
    """Token counts and log10 likelihoods of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in ``training``),
    ``train_tokens``, ``base_score`` by token counts alone, and ``score`` by the recurrent
    model. Counts and the network's weights come from all of ``training``: one task starts with
    about ``first_texts`` texts, so that the others, which learn from all texts, set out from
    useful weights and their mean is one too. The counts of the ``frequent`` most frequent tokens go to
    every task; all others are joined, so the vocabulary may grow without bound. NULL and
    empty texts are an end alone. Without training texts nothing is known and ``base_score``
    is 0.
    """
    counted = count_tokens(spark, training)
    start = LanguageModel(CorpusCounts.collect(counted, frequent))
    start = fit(spark, start, hashed_sample(training.select("text"), first_texts).repartition(1), epochs=2)
    model = fit(spark, start, training)
    corpus, shared = model.corpus, spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, key = shared.value, TaskContext.get().partitionId() << 36
        shares = np.log10(model.corpus.shares)
        for batch in batches:
            for start in range(0, batch.num_rows, 4000):
                part, rows, texts = batch.slice(start, 4000), [], []
                for text in utf8(part, "text"):
                    symbols, places, others = model.encode(tokens(text))
                    logs = model.logs[places[places >= 0]]
                    rare = symbols >= VOCABULARY
                    inside = model.logs[places[rare & (places >= 0)]].sum() - shares[symbols[rare] - VOCABULARY].sum()
                    rows.append((len(symbols), len(logs), float(logs.sum()), inside, list(others.items())))
                    texts.append(symbols)
                n_tokens, n_known, base, inside, others = zip(*rows)
                columns = [
                    pa.array(range(key, key + len(rows)), pa.int64()),
                    part.column("doc_id"),
                    pa.array(n_tokens, pa.int64()),
                    pa.array(n_known, pa.int64()),
                    pa.array(base, pa.float64()),
                    pa.array(model.score(texts) + np.array(inside), pa.float64()),
                    pa.array(others, pa.map_(pa.binary(), pa.int64())),
                ]
                key += len(rows)
                yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_known", "base", "score", "others"])

    schema = "row long, doc_id long, n_tokens long, n_known long, base double, score double, others map<binary,long>"
    # Stored before it is read twice, so each row keeps its number.
    scored = stored(spark, docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema), "model-scores")
    others = (
        scored.select("row", F.explode("others").alias("token", "times"))
        .join(counted.select("token", "count"), "token", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("count").isNotNull(), F.col("times"))).alias("known"),
            F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("logs"),
        )
    )
    logs, size = F.coalesce("logs", F.lit(0.0)), float(np.log10(corpus.total + 0.5 * (corpus.distinct + 1)))
    return scored.join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(corpus.total).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * size).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
