"""Repeated passages against a search over all 100-byte strings. Texts are made up."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from matchmart.llm import repeats
from matchmart.llm.repeats import LENGTH, remove_repeats, window_runs


def words(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 9))) for _ in range(size))


def expected(docs):
    seen, result = set(), {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - LENGTH + 1):
            window = data[start : start + LENGTH]
            if window in seen:
                gone[start : start + LENGTH] = b"\1" * LENGTH
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc_id] = (len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest())
    return result


def test_every_repeated_string_is_removed(spark):
    passage, near = words(1, 40), words(2, 200)
    docs = [
        (1, words(3, 50) + passage + words(4, 30)),
        (2, words(5, 20) + passage + words(6, 30) + passage),
        (3, near),
        (4, near),
        (5, near[:300] + "X" + near[300:700] + "Y" + near[710:]),
        (6, near[:450] + "Z" + near[451:]),
        (7, "a" * 700),
        (8, "ab" * 300 + "a" * 150),
        (9, None),
        (10, ""),
        (11, "x" * 99),
        (12, "\0" * 260),
        (13, words(3, 50)[:100]),
        (14, words(3, 50)[1:101] + "!"),
        (15, words(9, 8000) + passage[5:120]),
    ]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, row string")
    found = {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(spark, table).collect()}
    assert found == expected(docs)


@pytest.mark.parametrize("bounds", [{}, {"largest": 0}, {"largest": 2000}])
def test_many_random_near_copies(spark, bounds):
    rng, docs = random.Random(7), []
    for i in range(60):
        text = list(words(rng.randint(0, 5), 60))
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice("xyz")
        docs.append((i, "".join(text[rng.randint(0, 40) :])))
    found = {r["doc_id"]: tuple(r)[1:] for r in remove_repeats(spark, spark.createDataFrame(docs, "doc_id long, text string"), **bounds).collect()}
    assert found == expected(docs)


def test_no_task_holds_the_text_around_a_common_phrase(spark, monkeypatch):
    compare = repeats._compare

    def checked(batches):
        table = pa.Table.from_batches(list(batches))
        if table.num_rows:
            sizes = table.select(["key"]).append_column("size", pc.binary_length(table["segment"])).group_by("key").aggregate([("size", "sum")])
            assert (pc.max(sizes["size_sum"]).as_py() or 0) <= 1 << 20
        yield from compare(iter(table.to_batches()))

    monkeypatch.setattr(repeats, "_compare", checked)
    rng = random.Random(5)
    docs = [(i, f"{rng.randbytes(50).hex()} a phrase of eighty letters that a great many different documents have in common {rng.randbytes(50).hex()}") for i in range(16_000)]
    found = remove_repeats(spark, spark.createDataFrame(docs, "doc_id long, text string"))
    assert found.where("n_removed > 0").count() == 0


def test_runs_cover_each_window_once():
    text = words(11, 300).encode()
    _, _, starts, sizes = window_runs(text)
    assert starts[0] == 0 and list(starts[1:]) == list((starts + sizes)[:-1])
    assert starts[-1] + sizes[-1] == len(text) - LENGTH + 1


def test_no_documents(spark):
    assert remove_repeats(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
