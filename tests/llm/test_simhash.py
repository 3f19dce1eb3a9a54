"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from matchmart.llm.components import connected_components
from matchmart.llm.simhash import close_pairs, fingerprint, keep_one_per_group, near_duplicate_groups

TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One  TWO",
    "a b c",
    "A B\nC",
    "the quick brown fox jumps over the lazy dog near the river bank today",
    "the quick brown fox jumps over the lazy dog near the river bank today",
    "the quick brown fox jumps over the lazy dog near the river bank tomorrow",
    "é è ü ß é è ü ß",
    "long " * 5000 + "tail",
    "long " * 5000 + "tails",
]


def slow_fingerprint(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return group


def test_fingerprints_follow_their_definition():
    for text in TEXTS:
        assert fingerprint((text or "").encode(), 3) % 2**64 == slow_fingerprint(text)


@pytest.mark.parametrize("max_bits", [2, 3])
def test_close_pairs_connect_what_all_pairs_connect(spark, max_bits):
    base = 0x8123_4567_89AB_CDEF
    values = {base ^ mask for mask in (0, 1, 3, 7, 1 << 63, 1 << 63 | 1 << 5, 0xFF << 8, 0xFF << 8 | 0b11)} | {0, 2**64 - 1}
    signed = {v - 2**64 if v >> 63 else v for v in values}
    links = connected_components(spark, close_pairs(spark.createDataFrame([(v,) for v in signed], "bits long"), max_bits))
    roots = {r["node"]: r["root"] for r in links.collect()}
    expected = slow_groups({v: v % 2**64 for v in sorted(signed)}, max_bits)
    assert {v: roots.get(v, v) for v in signed} == expected


def test_groups_match_all_pairs_and_keep_every_row(spark):
    rows = [(100 - i, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows + rows[3:4] + [(None, "one", "x")], "doc_id long, text string, bits string")
    found = near_duplicate_groups(spark, docs).collect()
    expected = slow_groups({doc_id: slow_fingerprint(text) for doc_id, text, _ in sorted(rows)}, 2)
    assert len(found) == len(TEXTS) + 2
    for row in found:
        if row["doc_id"] is not None:
            assert row["component_id"] == expected[row["doc_id"]]
            assert row["fingerprint"] == f"{slow_fingerprint(dict((r[0], r[1]) for r in rows)[row['doc_id']]):016x}"
    kept = keep_one_per_group(spark, docs, 3, 2)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {*expected.values(), None}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(spark, docs).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 50)] + [(5, 5), (None, 7)]
    found = connected_components(spark, spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {i: 1 for i in range(2, 41)} | {100 + i: 100 for i in range(1, 50)}
