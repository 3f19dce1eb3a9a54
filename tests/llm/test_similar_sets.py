"""Similar documents against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

from matchmart.llm.similar_sets import similar_documents


def slow_set(text: str | None, words: int = 5) -> frozenset:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    found = [w for w in lowered.split(" ") if w]
    return frozenset(tuple(found[i : i + words]) for i in range(len(found) - words + 1)) or frozenset([tuple(found)] * bool(found))


def slow_groups(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {doc_id: slow_set(text) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {doc_id: (len(sets[doc_id]), group[doc_id]) for doc_id in sets}


def found_groups(spark, rows, **columns) -> dict[int, tuple[int, int]]:
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(spark, docs).collect()}


def edited(words: list[str], edits: int, rng: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(60)]
    texts = [None, "", " \t", "one", "One ", "a b c d", "A b\nC d", "a b c d e", "a b c d e f"]
    for family in range(8):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([12, 60, 150]))] + passage * (family % 2)
        texts += [edited(base, rng.randrange(5), rng) for _ in range(10)]
        texts += [" ".join(base[: len(base) * keep // 100]) for keep in (79, 80, 81, 85, 90, 100)]
    texts += [" ".join(passage), " ".join(passage) + " end"]
    rows = [(900 - i, text) for i, text in enumerate(texts)]
    assert found_groups(spark, rows) == slow_groups(rows)


def test_a_similarity_of_exactly_four_fifths_links(spark):
    words = [f"w{i}" for i in range(14)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:12])), (3, " ".join(words[:11]))]
    assert found_groups(spark, rows) == {1: (10, 1), 2: (8, 1), 3: (7, 1)}


def test_a_chain_of_shifted_texts_is_one_group(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(words[5 * i : 5 * i + 100])) for i in range(20)]
    assert {group for _, group in found_groups(spark, rows).values()} == {0}


def test_repeated_rows_missing_ids_and_an_empty_table(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(4, text, 1), (4, text, 1), (None, text, 2), (None, None, 3)], "doc_id long, text string, size int")
    found = sorted(map(tuple, similar_documents(spark, docs).collect()), key=str)
    assert found == sorted([(4, 2, 4), (4, 2, 4), (None, 2, 4), (None, 0, None)], key=str)
    assert similar_documents(spark, docs.limit(0)).count() == 0


def test_many_edited_copies_of_one_text_make_few_pairs(spark, monkeypatch):
    rng = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = [(i, edited(base, rng.randrange(1, 7), rng)) for i in range(600)]
    frame, made = type(spark.range(1)), []
    plain = frame.mapInArrow

    def counted(df, function, schema):
        rows_out = spark.sparkContext.accumulator(0)
        made.append(rows_out)

        def count(batches):
            for batch in function(batches):
                rows_out.add(batch.num_rows)
                yield batch

        return plain(df, count, schema)

    monkeypatch.setattr(frame, "mapInArrow", counted)
    assert found_groups(spark, rows) == slow_groups(rows)
    assert max(rows_out.value for rows_out in made) < 50 * len(rows)
