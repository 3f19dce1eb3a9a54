"""Faulty lines, repeated matches, corrections of a stored star, and its rebuild from the feeds."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from matchmart.plans import etl, increments, jobs, repairs, runs
from matchmart.sources.publish import latest_version, read_published
from matchmart.sources.tables import read_table
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def repeated(rows) -> dict[int, tuple[int, int]]:
    """First line and number of records of each repeated match, by comparing all pairs."""
    groups = defaultdict(list)
    for row in rows:
        stage = "group_stage" if row["round"].startswith("Matchday") else row["round"]
        sides = frozenset([(row["home_team"], row["home_result"]), (row["away_team"], row["away_result"])])
        groups[row["edition"], stage, sides].append((row["line_no"], row["date"].date()))
    found = {}
    for members in groups.values():
        label = {line: line for line, _ in members}
        for _ in members:
            for a, day in members:
                for b, other in members:
                    if abs(day - other) <= dt.timedelta(days=1):
                        label[a] = label[b] = min(label[a], label[b])
        sizes = Counter(label.values())
        found |= {line: (first, sizes[first]) for line, first in label.items() if sizes[first] > 1}
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_repeated_matches(spark, folder):
    matches = jobs.harmonize_merged_matches(spark, f"{data_root()}/{folder}")
    # Add swapped copies a day later, and others two days after those, linked by nothing.
    some = matches.where("line_no % 50 = 1")
    swapped = some.withColumns(
        {
            "line_no": F.col("line_no") + 10_000_000,
            "date": F.col("date") + F.expr("interval 1 day"),
            **{f"{a}_{what}": F.col(f"{b}_{what}") for a, b in (("home", "away"), ("away", "home")) for what in ("team", "result")},
        }
    )
    later = some.withColumns({"line_no": F.col("line_no") + 20_000_000, "date": F.col("date") + F.expr("interval 3 days")})
    matches = matches.unionByName(swapped).unionByName(later)
    kept = etl.drop_unscored(etl.drop_qualifiers(etl.drop_placeholder_teams(matches)))
    rows = kept.where("home_team != away_team").dropna(subset=["edition", "round", "date"]).collect()
    found = {r["line_no"]: (r["first_line_no"], r["records"]) for r in repairs.duplicate_matches(matches).collect()}
    assert found == repeated(rows) and any(line > 10_000_000 for line in found)


def test_repeated_matches_are_searched_among_few_stored_rows(spark):
    # Made-up matches: most occur once, two lines repeat line 3, and others lack a team, date, round or edition.
    once = spark.range(60).selectExpr(
        "id line_no", "if(id % 11 = 0, null, 'Northland') home_team", "concat('Southland ', id) away_team", "1 home_result", "2 away_result", "'draw' result",
        "if(id % 13 = 0, null, timestamp_ntz'2001-06-01 12:00:00') date", "if(id % 17 = 0, null, 'final') round", "'C' city", "'S' stadium",
        "if(id % 19 = 0, null, '2001-X') edition",
    )
    again = [once.where(f"line_no in (3, {gap})").withColumn("line_no", F.col("line_no") + 100 * i) for i, gap in ((1, 11), (2, 13))]
    matches = once.unionByName(again[0]).unionByName(again[1])
    found = repairs.duplicate_matches(matches)
    assert "Range" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {(r["line_no"], r["first_line_no"], r["records"]) for r in found.collect()} == {(line, 3, 3) for line in (3, 103, 203)}
    assert repairs.duplicate_matches(once).isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_corrections_replace_only_their_lines(spark, folder, scratch):
    root = f"{data_root()}/{folder}"
    before = jobs.etl_star(spark, root)
    after = runs.apply_corrections(spark, root, scratch)
    tables = read_published(spark, scratch)
    year = F.regexp_extract("edition", "^[0-9]{4}", 0).try_cast("int")
    harmonised = jobs.harmonize_merged_matches(spark, root).where(year >= 2014)
    lines = {r["line_no"] for r in harmonised.select("line_no").collect()}
    old = {r["line_no"]: r["id_match"] for r in before.rows.select("line_no", "id_match").collect()}
    new = {r["line_no"]: r["id_match"] for r in tables["match_line"].collect()}
    kept = {r["line_no"] for r in etl.etl_rows(harmonised).select("line_no").collect()}
    assert set(new) == (set(old) - lines) | kept and len(set(new.values())) == len(new) == after.count()
    assert all(new[line] == old[line] for line in new if line in old)
    ids = {old[line] for line in old if line not in lines}
    same = lambda df: Counter(tuple(r) for r in df.collect() if r["id_match"] in ids)
    assert same(after) == same(before.match.select(*after.columns))
    # The corrected matches carry the corrected names.
    named = Counter(tuple(r) for r in increments.named_matches(tables).where(year >= 2014).drop("city").collect())
    assert named == bag(etl.etl_rows(harmonised).select(*increments.CONTENT).drop("city"))
    # Correcting again changes nothing, and neither does a failed run.
    content = {name: bag(df) for name, df in tables.items()}
    version = increments.correct_matches(spark, harmonised, scratch)
    assert {name: bag(df) for name, df in read_published(spark, scratch).items()} == content
    with pytest.raises(Exception):
        increments.correct_matches(spark, harmonised.withColumn("round", F.raise_error(F.lit("stopped"))), scratch)
    assert latest_version(spark, scratch) == version


@pytest.mark.parametrize("folder", FOLDERS)
def test_star_from_feeds_holds_every_match(spark, folder, scratch):
    root = f"{data_root()}/{folder}"
    found = runs.rebuild_star_from_feeds(spark, root, scratch)
    rows = etl.etl_rows(jobs.harmonized_feeds(spark, root)).select(*increments.CONTENT).collect()
    first = lambda edition: dt.datetime(int(edition[:4]), 1, 1) if re.match(r"\d{4}", edition) else None
    expected = Counter(tuple((r["date"] or first(r["edition"])) if c == "date" else r[c] for c in found.columns if c != "city") for r in rows)
    assert bag(found.drop("city")) == expected
    cities = defaultdict(set)
    for row in rows:
        cities[row["stadium"]].add(row["city"])
    chosen = {(r["stadium"], r["city"]) for r in found.collect()}
    assert len(chosen) == len(cities) and all(city in cities[stadium] for stadium, city in chosen)
    assert set(read_published(spark, scratch)) == set(etl.ETL_TABLES)
