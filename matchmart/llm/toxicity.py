"""Toxicity of whole texts by a bidirectional gated recurrent network with attention pooling.

A text is cut into overlapping windows of words. Each word enters as the sum of its own
vector and those of its character triples, so unknown spellings still carry a meaning. The
network scores every window, and the text takes the highest score.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchmart.llm import gru
from matchmart.llm.common import map_slices, utf8
from matchmart.llm.decontaminate import words_of

WINDOW, STRIDE = 32, 24
SIZE = 8
TRIPLES = 4096
#: Words of fewer labelled texts enter by their character triples alone.
MIN_TEXTS = 8
#: Words whose inputs each worker keeps; when full, all are computed anew.
CACHED_WORDS = 300_000


def _triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character triples of all words, and where each word's begin."""
    codes = np.frombuffer(b" " + b"  ".join(words) + b" ", np.uint8).astype(np.uint32)
    hashes = ((codes[:-2] * 31 + codes[1:-1]) * 131 + codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
    sizes = np.array([len(word) for word in words])
    starts = np.concatenate([[0], np.cumsum(sizes + 2)[:-1]])
    inside = np.ones(len(hashes), bool)
    # The two triples between neighbouring words belong to neither.
    gaps = starts[1:]
    inside[gaps - 1] = inside[gaps - 2] = False
    return hashes[inside].astype(np.int64), np.concatenate([[0], np.cumsum(sizes)[:-1]])


def windows(ids: np.ndarray) -> np.ndarray:
    """Overlapping windows of word numbers that cover all of them, filled up with 0."""
    count = max(1, -(-(len(ids) - (WINDOW - STRIDE)) // STRIDE))
    padded = np.zeros((count - 1) * STRIDE + WINDOW, ids.dtype)
    padded[: len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE]


class ToxicityModel:
    """The network's weights and the inputs of the words seen so far.

    Word number 0 is the filling: it leaves the recurrent state unchanged and gets no attention.
    """

    def __init__(self, vocabulary: dict[bytes, int], hints: np.ndarray, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.vocabulary = vocabulary
        self.weights = {
            "words": draw(len(vocabulary) + 1, 6 * SIZE) + hints[:, None].astype(np.float32) * draw(1, 6 * SIZE),
            "triples": draw(TRIPLES, 6 * SIZE) * np.float32(0.1),
            "ahead": draw(SIZE, 3 * SIZE),
            "back": draw(SIZE, 3 * SIZE),
            "attention": draw(2 * SIZE),
            "output": draw(2 * SIZE),
            "bias": np.full(1, -1, np.float32),
        }
        self.forget()

    def forget(self) -> None:
        """Drop the words' cached inputs, as after a change of the weights."""
        filling = np.zeros((1, 6 * SIZE), np.float32)
        filling[:, SIZE : 2 * SIZE] = filling[:, 4 * SIZE : 5 * SIZE] = 30
        self.numbers: dict[bytes, int] = {}
        self.inputs, self.used = filling, 1

    def number(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """Word numbers of each text, with inputs computed for words not seen before."""
        new = list({word for words in texts for word in words if word not in self.numbers})
        if self.used + len(new) > CACHED_WORDS and self.numbers:
            self.forget()
            return self.number(texts)
        if new:
            triples, starts = _triples(new)
            sizes = np.array([len(word) for word in new], np.float32)
            own = np.array([self.vocabulary.get(word, 0) for word in new])
            inputs = np.add.reduceat(self.weights["triples"][triples], starts) / sizes[:, None]
            inputs += self.weights["words"][own] * (own > 0)[:, None]
            if self.used + len(new) > len(self.inputs):
                grown = np.zeros((2 * (self.used + len(new)), 6 * SIZE), np.float32)
                grown[: self.used] = self.inputs[: self.used]
                self.inputs = grown
            self.inputs[self.used : self.used + len(new)] = inputs
            self.numbers.update(zip(new, range(self.used, self.used + len(new))))
            self.used += len(new)
        get = self.numbers.__getitem__
        return [np.fromiter(map(get, words), np.int32, len(words)) for words in texts]

    def _pool(self, states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention over the steps, the pooled states, and the logits."""
        marks = np.where(filled, states @ self.weights["attention"], -1e9)
        marks = np.exp(marks - marks.max(axis=0))
        attention = marks / marks.sum(axis=0)
        pooled = np.einsum("tn,tns->ns", attention, states)
        return attention, pooled, pooled @ self.weights["output"] + self.weights["bias"]

    def score_windows(self, numbers: np.ndarray) -> np.ndarray:
        """Probability for each window (windows, words)."""
        scores = np.empty(len(numbers), np.float32)
        start = np.zeros((4096, SIZE), np.float32)
        for first in range(0, len(numbers), 4096):
            part = numbers[first : first + 4096].T
            inputs = self.inputs[part]
            state = start[: part.shape[1]]
            ahead = gru.run(inputs[:, :, : 3 * SIZE], self.weights["ahead"], state)
            back = gru.run(inputs[::-1, :, 3 * SIZE :], self.weights["back"], state)[::-1]
            scores[first : first + 4096] = gru.sigmoid(self._pool(np.concatenate([ahead, back], axis=2), part > 0)[2])
        return scores

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Highest window probability of each text; a text without words is one empty window."""
        parts = [windows(numbers) for numbers in self.number([words_of(text) for text in texts])]
        starts = np.concatenate([[0], np.cumsum([len(part) for part in parts])[:-1]]).astype(int)
        return np.maximum.reduceat(self.score_windows(np.concatenate(parts)), starts) if parts else np.zeros(0)

    def learn(self, optimizer: gru.Adagrad, words: list[list[bytes]], labels: np.ndarray) -> None:
        """One step on windows given as words."""
        lanes = len(words)
        distinct = sorted({word for window in words for word in window})
        places = {word: place for place, word in enumerate(distinct, 1)}
        grid = np.zeros((WINDOW, lanes), int)
        for lane, window in enumerate(words):
            grid[: len(window), lane] = [places[word] for word in window]
        triples, starts = _triples(distinct)
        sizes = np.array([len(word) for word in distinct])
        own = np.array([self.vocabulary.get(word, 0) for word in distinct])
        vectors = np.zeros((len(distinct) + 1, 6 * SIZE), np.float32)
        vectors[0, SIZE : 2 * SIZE] = vectors[0, 4 * SIZE : 5 * SIZE] = 30
        vectors[1:] = np.add.reduceat(self.weights["triples"][triples], starts) / sizes[:, None].astype(np.float32)
        vectors[1:] += self.weights["words"][own] * (own > 0)[:, None]
        inputs, state, filled = vectors[grid], np.zeros((lanes, SIZE), np.float32), grid > 0
        back = gru.run(inputs[::-1, :, 3 * SIZE :], self.weights["back"], state)[::-1]
        passed = {}

        def wanted(ahead: np.ndarray) -> np.ndarray:
            states = np.concatenate([ahead, back], axis=2)
            attention, pooled, logits = self._pool(states, filled)
            error = ((gru.sigmoid(logits) - labels) / lanes).astype(np.float32)
            d_pooled = error[:, None] * self.weights["output"]
            d_marks = attention * ((states * d_pooled).sum(axis=2) - (pooled * d_pooled).sum(axis=1))
            passed["output"], passed["bias"] = pooled.T @ error, error.sum(keepdims=True)
            passed["attention"] = np.einsum("tn,tns->s", d_marks, states)
            passed["states"] = attention[:, :, None] * d_pooled + d_marks[:, :, None] * self.weights["attention"]
            return passed["states"][:, :, :SIZE]

        _, d_ahead, passed["ahead"] = gru.run_back(inputs[:, :, : 3 * SIZE], self.weights["ahead"], state, wanted)
        backwards = lambda _: passed["states"][::-1, :, SIZE:]
        _, d_back, passed["back"] = gru.run_back(inputs[::-1, :, 3 * SIZE :], self.weights["back"], state, backwards)
        d_inputs = np.concatenate([d_ahead, d_back[::-1]], axis=2)[filled]
        d_vectors = np.zeros((len(distinct) + 1, 6 * SIZE), np.float32)
        np.add.at(d_vectors, grid[filled], d_inputs)
        optimizer.update_rows("words", own[own > 0], d_vectors[1:][own > 0])
        optimizer.update_rows("triples", triples, np.repeat(d_vectors[1:] / sizes[:, None], sizes, axis=0))
        for name in ("ahead", "back", "attention", "output", "bias"):
            optimizer.update(name, passed[name])


def train(texts: list[bytes], labels: np.ndarray, epochs: int = 5, batch: int = 128, seed: int = 0) -> ToxicityModel:
    """Fit on labelled texts of which only some windows may be toxic.

    A toxic text is represented by its highest-scoring window, another by its three highest,
    chosen anew in every epoch. Words start from how much more often they
    occur in toxic texts.
    """
    same: dict[bytes, bytes] = {}
    split = [[same.setdefault(word, word) for word in words_of(text)] for text in texts]
    seen = [Counter(), Counter()]
    for words, label in zip(split, labels):
        seen[int(label)].update(set(words))
    known = sorted(word for word in seen[0] | seen[1] if seen[0][word] + seen[1][word] >= MIN_TEXTS)
    vocabulary = {word: place for place, word in enumerate(known, 1)}
    sizes = np.bincount(labels.astype(int), minlength=2)
    share = lambda word, label: (seen[label][word] + 0.5) / (sizes[label] + 1)
    hints = np.array([0.0, *(np.log(share(word, 1) / share(word, 0)) for word in known)])
    model = ToxicityModel(vocabulary, hints, seed)
    if not sizes.all():
        model.weights["output"][:] = 0
        model.weights["bias"][:] = 5 if sizes[1] else -5
        return model
    optimizer, rng = gru.Adagrad(model.weights, 0.05), np.random.default_rng(seed)
    cut = [[words[i : i + WINDOW] for i in range(0, max(1, len(words) - WINDOW + STRIDE), STRIDE)] for words in split]
    weights = [np.array([sum(hints[vocabulary.get(w, 0)] for w in window) for window in own]) for own in cut]
    for epoch in range(epochs):
        if epoch:
            model.forget()
            weights = []
            for start in range(0, len(split), 200):
                parts = [windows(numbers) for numbers in model.number(split[start : start + 200])]
                scores = model.score_windows(np.concatenate(parts))
                weights += np.split(scores, np.cumsum([len(part) for part in parts])[:-1])
        chosen = [
            (own[place], label)
            for own, scores, label in zip(cut, weights, labels)
            for place in np.argsort(-scores)[: 1 if label else 3]
        ]
        order = rng.permutation(len(chosen))
        for start in range(0, len(order), batch):
            part = [chosen[i] for i in order[start : start + batch]]
            model.learn(optimizer, [window for window, _ in part], np.array([label for _, label in part], np.float32))
    model.forget()
    return model


def sample_labelled(docs: DataFrame, labels: DataFrame, max_texts: int, max_characters: int) -> tuple[list[bytes], np.ndarray]:
    """Whole texts of each label: at most ``max_texts``, and no more once they hold ``max_characters``.

    The labels are sampled first, so only a bounded table is joined to the documents. Texts
    are taken in the order of a hash, so the same tables always give the same sample.
    """
    texts, found = [], []
    order = [F.xxhash64("doc_id"), "doc_id"]
    before = F.coalesce(F.sum(F.length("text")).over(Window.orderBy(*order, "text").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    for label in (0, 1):
        chosen = labels.where(F.col("label") == label).select("doc_id").distinct().orderBy(*order).limit(max_texts)
        own = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        kept = own.withColumn("before", before).where(F.col("before") < max_characters)
        rows = kept.orderBy(*order, "text").select("text").limit(max_texts).collect()
        texts += [row[0].encode() for row in rows]
        found += [label] * len(rows)
    return texts, np.array(found, np.float32)


def score_toxicity(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, max_texts: int = 4000, max_characters: int = 12_000_000
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    Learns from at most ``max_texts`` whole documents of each label in ``labels`` (``doc_id``,
    ``label`` 0 or 1), fewer if they hold more than ``max_characters`` characters; whole texts are
    scored. NULL and wordless texts get the score of an empty window. Without examples of
    both labels, every text gets the same score, near the label that there is (0 without any).
    """
    model = spark.sparkContext.broadcast(train(*sample_labelled(docs, labels, max_texts, max_characters)))

    def scored(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = model.value.score(utf8(batch, "text")).astype(float)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), scored, "doc_id long, score double", 500)
