"""Packing: ids as the tokenizer gives them, gapless sequences, as few as possible."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchmart.llm.packing import WordIds, best_fit, pack_documents

TEXTS = [
    None,
    "",
    "Hello, World! It's a small TEST; isn't it?",
    "ÀÉÎ éàü ß ſ İstanbul ΣΑΣ éá",
    "no break space\x1cand\x85controls",
    "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|> <| endoftext|>",
    "word " * 700,
    "x" * 3000,
    "12345 1 2 3",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_every_id_once(spark, path):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "x"), (None, "null id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    found = pack_documents(spark, docs, path, capacity=50).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 50)):
            part = np.array(ids[start : start + 50], "<u4")
            expected.append((doc_id, piece, start, len(part), crc32(part.tobytes())))
    key = lambda row: tuple(-1 if value is None else value for value in row)
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(expected, key=key)
    places = defaultdict(list)
    for row in found:
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 50


def test_a_word_is_tokenized_once_whatever_punctuation_follows(path, monkeypatch):
    words, asked = WordIds(path), []
    words.encode(["unbelievable déjà".encode()])
    monkeypatch.setattr(words, "_letters", lambda own, names: asked.extend(own) or {})
    text = "Unbelievable, unbelievable!? déjà&& déjà' (unbelievable) it's!"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode([text.encode()])[0], "<u4").tolist() == expected
    assert asked == []


def test_no_documents(spark, path):
    assert pack_documents(spark, spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def slots_used(plan, counts, capacity):
    filled = defaultdict(list)
    ranks = defaultdict(set)
    for s in plan:
        total = counts[s.length]
        later = [p.rank for p in plan if p.length == s.length and p.rank > s.rank]
        for rank in range(s.rank, min([total, *later])):
            filled[s.sequence + (rank - s.rank) // s.each].append((s.offset + (rank - s.rank) % s.each * s.length, s.length))
            ranks[s.length].add(rank)
    assert {length: len(own) for length, own in ranks.items()} == counts
    for own in filled.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(filled)


def plain_best_fit(counts, capacity):
    rooms = []
    for length in sorted((n for n, c in counts.items() for _ in range(c)), reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting, key=rooms.__getitem__)] -= length
        else:
            rooms.append(capacity - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(6))
def test_plan_over_counts_equals_best_fit_over_pieces(seed):
    rng = random.Random(seed)
    counts = {rng.randint(1, 100): rng.randint(1, 40) for _ in range(25)}
    assert slots_used(best_fit(counts, 100), counts, 100) == plain_best_fit(counts, 100)
