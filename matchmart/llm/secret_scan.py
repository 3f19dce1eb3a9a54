"""Secrets in text: candidate strings, and a random forest that drops the false positives."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm.common import hashed_sample, map_slices

#: Anything that could be a key, a token or a password: long runs without white space.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_\-]{12,}")
_WORD = re.compile(r"[A-Za-z]+")
#: A telling name, with any prefix such as ``DB_``, and what stands between it and its value.
_NAMED = re.compile(r"(?i)(?:password|passwd|pwd|secret(?:[_-]?key)?|token|api[_-]?key|access[_-]?key)\W{0,2}\s{0,2}[=:]\s{0,2}[\"']?$")
_ASSIGNMENT = re.compile(r"[=:]\s{0,2}[\"']?")
#: An assigned value by the quote before it; without one, closing punctuation is not part of it.
_VALUES = {'"': re.compile(r"[^\"\s]+"), "'": re.compile(r"[^'\s]+")}
_BARE_VALUE = re.compile(r"[^\s\"']*[^\s\"'.,;:)\]}]")
_KEY_FORMAT = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|xox[abprs]-[0-9A-Za-z-]{10,}")
#: Secrets with a form of their own: private key blocks, signed web tokens, and passwords inside addresses.
_FORMS = re.compile(
    r"-----BEGIN (?P<kind>[A-Z ]{0,30}PRIVATE KEY)-----[A-Za-z0-9+/=\s:,\-]{1,20000}?-----END (?P=kind)-----"
    r"|\beyJ[A-Za-z0-9_\-]{8,}\.eyJ[A-Za-z0-9_\-]{8,}\.[A-Za-z0-9_\-]{16,}"
    r"|(?<=://)[^\s/:@]{0,100}:(?P<password>[^\s/@]{1,200})@(?=[^\s/])"
)
#: What stands for a password in examples: a variable, a mask or the word itself.
_STAND_IN = re.compile(r"(?i)[$<{%\[].*|[*x.]+|pass|password|passwd|pwd|secret|token")
_CONTEXT = 40
PLACEHOLDER = "[SECRET]"


class Finding(NamedTuple):
    """A candidate with its place in the text, the text before it, the next word and its path.

    ``formed`` marks secrets that their own form gives away.
    """

    start: int
    value: str
    before: str
    after: str
    path: str
    formed: bool = False

    @property
    def name(self) -> str:
        """The word before the candidate."""
        words = _WORD.findall(self.before)
        return words[-1].lower() if words else ""


def _assigned_values(text: str) -> Iterator[tuple[int, int]]:
    """Places of the values assigned to telling names, of any length and with any punctuation."""
    done = 0
    for match in _ASSIGNMENT.finditer(text):
        start = match.end()
        if start >= done and _NAMED.search(text[max(0, start - _CONTEXT) : start]):
            value = _VALUES.get(text[start - 1], _BARE_VALUE).match(text, start)
            if value:
                done = value.end()
                yield value.span()


def _formed(text: str) -> Iterator[tuple[int, int]]:
    """Places of private key blocks, signed web tokens, and passwords inside addresses."""
    if "-----BEGIN" in text or "eyJ" in text or "://" in text:
        for match in _FORMS.finditer(text):
            password = match["password"]
            if not password or not _STAND_IN.fullmatch(password):
                yield match.span("password" if password else 0)


def findings(text: str, path: str) -> Iterator[Finding]:
    """All candidates of a text, in order: secrets with a form of their own, values of telling names,
    and long runs outside both."""
    formed = list(_formed(text))
    spans = sorted(formed + [(a, b) for a, b in _assigned_values(text) if not any(a < end and start < b for start, end in formed)])
    borders = [0, *(border for span in spans for border in span), len(text)]
    for first, last in zip(borders[::2], borders[1::2]):
        spans.extend(match.span() for match in _CANDIDATE.finditer(text, first, last))
    for start, end in sorted(spans):
        after = _WORD.search(text, end, end + _CONTEXT)
        yield Finding(start, text[start:end], text[max(0, start - _CONTEXT) : start], after[0].lower() if after else "", path, (start, end) in formed)


def looks_secret(finding: Finding) -> bool:
    """Label of a finding by rule: a known form or key format, or a value with a digit assigned to a telling name."""
    assigned = _NAMED.search(finding.before) and any(map(str.isdigit, finding.value))
    return bool(assigned or finding.formed or _KEY_FORMAT.fullmatch(finding.value))


class Forest:
    """Random forest for two classes; every tree is complete, stored level by level."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 7, seed: int = 0):
        rng = np.random.default_rng(seed)
        nodes = 2 ** (depth + 1) - 1
        self.depth = depth
        self.feature = np.zeros((trees, nodes), np.int32)
        self.threshold = np.full((trees, nodes), np.inf)
        self.share = np.zeros((trees, nodes))
        for tree in range(trees):
            rows = rng.integers(0, len(y), len(y)) if len(y) else np.zeros(0, int)
            self._grow(tree, 0, x[rows], y[rows], 0.0, rng)

    def _grow(self, tree: int, node: int, x: np.ndarray, y: np.ndarray, share: float, rng: np.random.Generator) -> None:
        """Split the rows of a node; without rows or a split that parts them, all below it has its share."""
        share = y.mean() if len(y) else share
        self.share[tree, node] = share
        children = 2 * node + 1, 2 * node + 2
        if children[0] >= self.share.shape[1]:
            return
        best = (np.inf, 0, np.inf)
        if len(y) and 0 < share < 1:
            for feature in rng.choice(x.shape[1], max(1, int(x.shape[1] ** 0.5)), replace=False):
                for threshold in np.unique(np.quantile(x[:, feature], np.linspace(0.02, 0.98, 25))):
                    right = x[:, feature] > threshold
                    if 0 < (n := right.sum()) < len(y):
                        p, q = y[right].mean(), y[~right].mean()
                        best = min(best, (n * p * (1 - p) + (len(y) - n) * q * (1 - q), int(feature), float(threshold)))
        _, self.feature[tree, node], self.threshold[tree, node] = best
        right = x[:, best[1]] > best[2]
        self._grow(tree, children[0], x[~right], y[~right], share, rng)
        self._grow(tree, children[1], x[right], y[right], share, rng)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Share of secrets among the training findings that end in the same leaves."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, threshold, share in zip(self.feature, self.threshold, self.share):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += share[node]
        return total / len(self.share)


@dataclass
class Scanner:
    """Scores findings by length, character transitions, dictionary coverage, path and neighbours."""

    dictionary: frozenset[str]
    transitions: np.ndarray
    rates: dict[tuple[str, str], float]
    forest: Forest | None = None

    @classmethod
    def train(cls, labelled: list[tuple[Finding, bool]], words: dict[str, int]) -> Scanner:
        """Fit on labelled findings; ``words`` are frequent words with their counts."""
        transitions = np.ones((128, 128))
        for word, count in words.items():
            codes = np.frombuffer(f" {word} ".encode("ascii", "ignore"), np.uint8)
            np.add.at(transitions, (codes[:-1], codes[1:]), count)
        transitions = np.log(transitions / transitions.sum(axis=1, keepdims=True))
        seen, secret = Counter(), Counter()
        for finding, label in labelled:
            for key in cls._neighbours(finding):
                seen[key] += 1
                secret[key] += label
        overall = sum(label for _, label in labelled) / max(1, len(labelled))
        # Rare words and paths say little: their rates are drawn towards the overall one.
        rates = {key: (secret[key] + 5 * overall) / (n + 5) for key, n in seen.most_common(20_000)}
        scanner = cls(frozenset(w for w in words if len(w) >= 4), transitions, rates | {("", ""): overall})
        scanner.forest = Forest(scanner.features([f for f, _ in labelled]), np.array([label for _, label in labelled], float))
        return scanner

    @staticmethod
    def _neighbours(finding: Finding) -> tuple[tuple[str, str], ...]:
        return ("before", finding.name), ("after", finding.after), ("path", finding.path)

    def _coverage(self, value: str) -> float:
        """Share of the characters inside dictionary words, taken greedily from the left."""
        value, place, covered = value.lower(), 0, 0
        while place < len(value) - 3:
            size = next((n for n in range(12, 3, -1) if value[place : place + n] in self.dictionary), 0)
            covered += min(size, len(value) - place)
            place += size or 1
        return covered / len(value)

    def features(self, found: list[Finding]) -> np.ndarray:
        rows = []
        for finding in found:
            value = finding.value
            codes = np.frombuffer(f" {value.lower()}".encode("ascii", "replace"), np.uint8)
            digits = sum(map(str.isdigit, value))
            rows.append(
                (
                    len(value),
                    self.transitions[codes[:-1], codes[1:]].mean(),
                    self._coverage(value),
                    digits / len(value),
                    sum(map(str.isupper, value)) / len(value),
                    len(set(value)) / len(value),
                    finding.before.rstrip(" \"'")[-1:] in ("=", ":"),
                    *(self.rates.get(key, self.rates["", ""]) for key in self._neighbours(finding)),
                )
            )
        return np.array(rows, float).reshape(len(rows), 10)

    def scan(self, texts: list[str], paths: list[str], least: float) -> list[list[tuple[Finding, float]]]:
        """The findings of each text that score at least ``least``; those with a form of their own score 1."""
        owned = [(owner, f) for owner, pair in enumerate(zip(texts, paths)) for f in findings(*pair)]
        result: list[list[tuple[Finding, float]]] = [[] for _ in texts]
        if owned:
            for (owner, finding), score in zip(owned, self.forest.predict(self.features([f for _, f in owned]))):
                score = 1.0 if finding.formed else score
                if score >= least:
                    result[owner].append((finding, float(score)))
        return result


def labelled_findings(docs: DataFrame, max_docs: int) -> DataFrame:
    """Findings with rule labels from about ``max_docs`` documents chosen by a hash."""

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [
            (*finding, looks_secret(finding))
            for text, path in zip(batch.column("text").to_pylist(), batch.column("path").to_pylist())
            for finding in findings(text or "", path or "")
        ]
        types = [pa.int64(), *[pa.string()] * 4, pa.bool_(), pa.bool_()]
        columns = zip(*rows) if rows else [[]] * 7
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*Finding._fields, "secret"])

    return map_slices(hashed_sample(docs, max_docs), label, "start long, value string, before string, after string, path string, formed boolean, secret boolean")


def train_scanner(docs: DataFrame, max_docs: int = 20_000, max_findings: int = 20_000) -> Scanner:
    """Train on findings in ``docs`` (``text``, ``path``).

    The sample is bounded by ``max_docs`` documents and ``max_findings`` findings of each
    label; only those findings and 5,000 frequent words of the sample reach the driver.
    """
    labelled = labelled_findings(docs, max_docs).persist()
    rows = [
        (Finding(*row[:6]), row[6])
        for secret in (True, False)
        for row in labelled.where(F.col("secret") == secret)
        .orderBy(F.xxhash64("value", "before"), "value", "before", "after", "path", "start")
        .limit(max_findings)
        .collect()
    ]
    around = labelled.where("not secret").select(F.explode(F.split(F.lower(F.concat_ws(" ", "before", "value", "after")), "[^a-z]+")).alias("word"))
    words = around.where("length(word) >= 3").groupBy("word").count().orderBy(F.desc("count"), "word").limit(5000).collect()
    labelled.unpersist()
    return Scanner.train(rows, {row["word"]: row["count"] for row in words})


def _scan_batch(scanner: Broadcast, batch: pa.RecordBatch, path: str, least: float) -> list[list[tuple[Finding, float]]]:
    texts, paths = ([value or "" for value in batch.column(name).to_pylist()] for name in ("text", path))
    return scanner.value.scan(texts, paths, least)


def find_secrets(spark: SparkSession, docs: DataFrame, scanner: Scanner, least: float = 0.5) -> DataFrame:
    """Secrets in ``docs`` (``doc_id``, ``text``, ``path``), one row each.

    Returns ``doc_id``, ``start`` (in characters, from 0), ``length``, ``value_sha256`` in
    place of the secret itself, and ``score``, at least ``least``. NULL and empty texts have
    none. Repeated rows each give their own findings.
    """
    shared = spark.sparkContext.broadcast(scanner)

    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = zip(batch.column("doc_id").to_pylist(), _scan_batch(shared, batch, "path", least))
        rows = [(doc_id, f.start, len(f.value), f.value, score) for doc_id, own in found for f, score in own]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64()]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "start", "length", "value", "score"]
        )

    schema = "doc_id long, start long, length long, value string, score double"
    rows = map_slices(docs.select(F.col("doc_id").cast("long"), "text", "path"), scan, schema)
    return rows.select("doc_id", "start", "length", F.sha2("value", 256).alias("value_sha256"), "score")


def redact_secrets(spark: SparkSession, docs: DataFrame, scanner: Scanner, path: str, least: float = 0.5) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a placeholder; all rows and columns stay."""
    shared = spark.sparkContext.broadcast(scanner)

    def redact(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column("text").to_pylist()
        for row, own in enumerate(_scan_batch(shared, batch, path, least)):
            for finding, _ in reversed(own):
                texts[row] = texts[row][: finding.start] + PLACEHOLDER + texts[row][finding.start + len(finding.value) :]
        return batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    return map_slices(docs, redact, docs.schema)
