"""Alias suggestions against a comparison of all pairs, and regions against loops over all rows."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from matchmart.plans import jobs, team_names
from tests.conftest import data_root
from tests.test_feeds import fold, read


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def slow_pairs(names: Counter) -> dict:
    forms = {n: "".join(c for c in fold(n).lower() if c.isalpha() or c.isdecimal()) for n in names}
    pairs = {}
    for a, b in combinations(sorted(n for n in names if forms[n]), 2):
        if forms[a] == forms[b]:
            pairs[a, b] = (0, names[a], names[b])
        elif min(len(forms[a]), len(forms[b])) >= 6 and one_edit(forms[a], forms[b]):
            pairs[a, b] = (1, names[a], names[b])
    return pairs


def as_pairs(found) -> dict:
    rows = found.collect()
    pairs = {(r["name_a"], r["name_b"]): tuple(r)[2:] for r in rows}
    assert len(pairs) == len(rows)
    return pairs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggested_aliases_match_all_pairs(spark, folder):
    root = f"{data_root()}/{folder}"
    rows = jobs.merged_feeds(spark, root).select("home_team", "away_team").collect()
    names = Counter(name for row in rows for name in row if name is not None)
    assert as_pairs(jobs.suggest_name_aliases(spark, root)) == slow_pairs(names)


def test_spellings_of_one_name(spark):
    # Team names made up for the test.
    names = ["Northland", "NORTH LAND", "Nørthland", "Northlands", "Nortland", "Northlamd", "Nrothland", "Ab", "Abc", "--", "..", "ÅB", "Northlandss"]
    rows = [(name, names[0]) for name in names] + [(None, "Ab")]
    found = as_pairs(team_names.suggest_aliases(spark.createDataFrame(rows, "home_team string, away_team string")))
    assert found == slow_pairs(Counter(name for row in rows for name in row if name))
    assert found["NORTH LAND", "Northland"] == (0, 1, len(names) + 1) and ("Ab", "ÅB") in found


def test_matches_are_read_once(spark):
    # Team names made up for the test; some rows lack one or both, and some come twice.
    matches = spark.range(12).selectExpr("if(id % 4 = 0, null, concat('Northland', id % 3)) home_team", "if(id % 3 = 0, null, 'Nørthland') away_team")
    names = Counter(name for row in matches.collect() for name in row if name is not None)
    found = team_names.suggest_aliases(matches)
    assert "Range" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert as_pairs(found) == slow_pairs(names)
    assert as_pairs(team_names.suggest_aliases(matches.where("home_team = ''"))) == {}
