"""Packing tokenized documents into as few fixed-length training sequences as possible.

The plan is made over the counts of each length rather than over documents: best fit,
longest first. Documents then take the planned slots by their rank within their length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from dataclasses import dataclass
from functools import cache
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from matchmart.llm.common import map_slices, stored, utf8

#: Words kept with their ids in each worker; when full, the cache starts anew.
CACHED_WORDS = 800_000
#: Longer words are tokenized each time.
CACHED_BYTES = 48


#: What a byte-level model calls each byte: itself if it prints in Latin-1, else from 256 on. Spaces stay.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_NAMES = dict(zip(_PRINTED, _PRINTED)) | {b: 256 + n for n, b in enumerate(sorted({*range(256)} - {*_PRINTED}))} | {32: 32}
_MARKS = punctuation.encode()


def _is_latin(word: str) -> bool:
    """Whether ``word`` is lower-case letters, none beyond the Latin ones that are one character each."""
    return word.isalpha() and max(word) < "\u0250" and word.lower() == word


class WordIds:
    """Token ids of texts, tokenizing each distinct word once.

    Valid for tokenizers that never join characters over white space and ignore the case of
    ASCII letters. Words of Latin letters, with or without punctuation behind them, go straight
    to the tokenizer's model, many at a time, if that gives the same ids for a few of them. Texts that
    spell out one of the tokenizer's special tokens are tokenized as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.plain = Tokenizer.from_file(path)
        self.special = [token.content.lower().encode() for token in self.plain.get_added_tokens_decoder().values()]
        self.model = Tokenizer(self.plain.model)
        self.model.pre_tokenizer = CharDelimiterSplit(" ")
        self.known: dict[bytes, bytes] = {}
        self.marks: dict[bytes, bytes] = {}
        # Only a model that marks the last piece of a word shows where the words of many end.
        suffix, vocabulary = getattr(self.plain.model, "end_of_word_suffix", None), self.plain.get_vocab()
        self.last = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.last[[number for piece, number in vocabulary.items() if suffix and piece.endswith(suffix)]] = True
        trial = ["a", "unbelievable", "straße", "ñandú,", "déjà", "ǆor!?", "end.", "it''", 'so_&&"', "là)***", "x's!"]
        trial = [word.encode() for word in trial]
        self.direct = bool(suffix) and self._words(trial).items() >= self._whole(trial).items()

    def _whole(self, words: list[bytes]) -> dict[bytes, bytes]:
        found = self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        return {word: np.array(e.ids, "<u4").tobytes() for word, e in zip(words, found)}

    def _letters(self, words: list[bytes], names: str) -> dict[bytes, bytes]:
        """The model's ids of words of letters; ``names`` holds them as it names their bytes."""
        if not words:
            return {}
        (found,) = self.model.encode_batch_fast([names], add_special_tokens=False)
        numbers = np.array(found.ids, "<u4")
        ids, ends = numbers.tobytes(), (4 * np.flatnonzero(self.last[numbers]) + 4).tolist()
        return {word: ids[start:end] for word, start, end in zip(words, [0, *ends], ends)}

    def _words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of ``words``, and of those without the punctuation behind them."""
        stems = [word.rstrip(_MARKS) for word in words]
        new = {*stems}
        plain = [stem for stem in new if stem.isalpha()]
        latin = [stem for stem in new if not stem.isascii() and _is_latin(stem.decode())]
        known = {stem: self.known[stem] for stem in (*plain, *latin) if stem in self.known}
        plain, latin = ([stem for stem in part if stem not in known] for part in (plain, latin))
        ids = known | self._letters(plain, b" ".join(plain).decode())
        ids |= self._letters(latin, b" ".join(latin).decode("latin-1").translate(_BYTE_NAMES))
        marked = [(word, stem, word[len(stem) :]) for word, stem in zip(words, stems) if len(word) > len(stem) and stem in ids]
        self.marks |= self._whole(list({marks for _, _, marks in marked} - self.marks.keys()))
        ids |= {word: ids[stem] + self.marks[marks] for word, stem, marks in marked}
        return ids | self._whole([word for word in words if word not in ids])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        lowered = [text.lower() for text in texts]
        whole = {row for row, text in enumerate(lowered) if any(token in text for token in self.special)}
        split = [[] if row in whole else text.split() for row, text in enumerate(lowered)]
        words = set().union(*split)
        new = list(words.difference(self.known))
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, self.marks = {}, {}
            new = list(words)
        known, long = self.known, []
        for start in range(0, len(new), 5000):
            found = (self._words if self.direct else self._whole)(new[start : start + 5000])
            long += [word for word in found if len(word) > CACHED_BYTES]
            known.update(found)
        ids = [b"".join(map(known.__getitem__, words)) for words in split]
        for row in whole:
            ids[row] = np.array(self.plain.encode(texts[row].decode(), add_special_tokens=False).ids, "<u4").tobytes()
        for word in long:
            known.pop(word, None)
        return ids


@cache
def _word_ids(path: str) -> WordIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut every document's ids, ended by ``end_id``, into pieces of at most ``capacity`` ids."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, ids in zip(batch.column("doc_id").to_pylist(), _word_ids(tokenizer).encode(utf8(batch, "text"))):
            ids += end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start : start + 4 * capacity]
                rows.append((doc_id, piece, start // 4, len(part) // 4, crc32(part)))
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
        )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), cut, schema, 500)


@dataclass
class Slots:
    """Places for pieces of one length: ranks from ``rank`` on fill sequences from ``sequence`` on.

    Each sequence takes ``each`` pieces, the first at ``offset``.
    """

    length: int
    rank: int
    each: int
    sequence: int
    offset: int


def best_fit(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit-decreasing plan for ``counts`` pieces of each length.

    Sequences filled alike are kept as one run, so the plan's size depends on the number of
    different lengths, not on the number of pieces.
    """
    plan: list[Slots] = []
    # Runs of open sequences: (room left, first sequence, number of sequences).
    runs: list[tuple[int, int, int]] = []
    sequences = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            place = bisect_left(runs, (length, -1, -1))
            if place < len(runs):
                room, first, size = runs.pop(place)
            else:
                room, first, size = capacity, sequences, -(-left // (capacity // length))
                sequences += size
            each = min(room // length, left)
            used = min(size, left // each)
            plan.append(Slots(length, rank, each, first, capacity - room))
            rank, left = rank + each * used, left - each * used
            if room - each * length:
                insort(runs, (room - each * length, first, used))
            if used < size:
                insort(runs, (room, first + used, size - used))
    return plan


def _ranked(pieces: DataFrame, buckets: int) -> tuple[DataFrame, dict[int, int]]:
    """Number the pieces of each length from 0, and count them.

    Hash buckets within a length are numbered on their own and shifted by the sizes of the
    buckets before them, so a length that most pieces share is spread over many tasks.
    """
    salted = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    sizes = salted.groupBy("length", "bucket").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("length", "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("shift"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (
        salted.withColumn("place", F.row_number().over(within))
        .join(shifts, ["length", "bucket"])
        .withColumn("rank", F.col("place") + F.col("shift") - 1)
        .drop("bucket", "place", "shift")
    )
    return ranked, {r["length"]: r["pieces"] for r in pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor has. Only documents
    longer than a sequence are cut, into full pieces and a rest. Returns one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and its
    ``offset`` there, gapless from 0. A NULL or empty text is the end token alone; repeated
    rows are packed each on their own; no documents give no rows.
    """
    pieces = stored(spark, token_pieces(docs, tokenizer, end_id, capacity), "token-pieces")
    ranked, counts = _ranked(pieces, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    plan = sorted(best_fit(counts, capacity), key=lambda s: (s.length, s.rank))
    table = np.array([(s.length, s.rank, s.each, s.sequence, s.offset) for s in plan], np.int64).reshape(-1, 5)
    slots = spark.sparkContext.broadcast(table)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        lengths, ranks = (batch.column(name).to_numpy() for name in ("length", "rank"))
        # Slots are ordered by length and first rank, so one number per row finds its slot.
        keys = slots.value[:, 0] << 48 | slots.value[:, 1]
        _, first, each, sequence, offset = slots.value[np.searchsorted(keys, lengths << 48 | ranks, "right") - 1].T
        within = ranks - first
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(sequence + within // each), pa.array(offset + within % each * lengths)],
            [*batch.schema.names[:-1], "sequence_id", "offset"],
        )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return map_slices(ranked.select(*columns, F.col("rank").cast("long").alias("rank")), place, schema, 100_000)
