"""Publishing, written forms of cleaned feeds, and figures worked out by hand on made-up matches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchmart.plans import etl, jobs, kpi, quality, runs
from matchmart.sources.publish import publish_tables, register_newest
from matchmart.sources.tables import read_table

NAMES = [f"switch_{i}" for i in range(5)]


def test_all_tables_change_at_once(spark, scratch):
    tables = lambda value: {name: spark.range(3).select(F.lit(value).alias("run")) for name in NAMES}
    publish_tables(tables(1), scratch)
    register_newest(spark, scratch, NAMES)
    seen = lambda: {r["run"] for name in NAMES for r in spark.table(name).collect()}
    assert seen() == {1}
    broken = tables(2) | {NAMES[3]: spark.range(3).select(F.raise_error(F.lit("stopped")).cast("int").alias("run"))}
    with pytest.raises(Exception, match="stopped"):
        publish_tables(broken, scratch)
    assert seen() == {1} and all(spark.table(name).count() == 3 for name in NAMES)
    publish_tables(tables(3), scratch)
    assert seen() == {3} and all(spark.table(name).count() == 3 for name in NAMES)


def test_publish_mart_tables_counts_its_tables(spark, sf001, scratch):
    report = {r["table_name"]: r["row_count"] for r in runs.publish_mart_tables(spark, sf001, scratch).collect()}
    assert sorted(report) == ["dim_city", "dim_edition", "dim_stadium", "dim_team", "fct_match"]
    assert report == {name: spark.table(name).count() for name in report}
    assert report["fct_match"] == jobs.mart_fct_match(spark, sf001).count()


@pytest.mark.parametrize(
    "job", [runs.clean_historical_feed, runs.clean_detailed_feed, runs.clean_bracket_docs, runs.clean_fixture_docs, runs.merge_feeds]
)
def test_both_written_forms_hold_the_same_rows(spark, sf001, scratch, job):
    result = job(spark, sf001, scratch)
    text = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(f"{scratch}/csv")
    assert text.columns == result.columns and text.count() == result.count() > 0
    goals = lambda df: df.agg(F.sum(F.col("home_result").cast("long"))).first()[0]
    assert goals(text) == goals(spark.read.parquet(f"{scratch}/parquet"))


def test_missing_feed_column_is_named(spark, sf001, scratch):
    read_table(spark, sf001, "history_rows").drop("round").write.parquet(f"{scratch}/history_rows.parquet")
    with pytest.raises(ValueError, match="round"):
        read_table(spark, scratch, "history_rows")


MATCHES = [
    # line_no, home, away, home goals, away goals, round, city, stadium, edition
    (10, "Ant", "Bee", 3, 1, "Final", "Xanu", "Big", "1990-AA"),
    (20, "Bee", "Cat", 4, 4, "final", "Yoro", "Big", "1990-AA"),
    (30, "Cat", "Ant", 0, 0, "Group A", "Yoro", None, "1994-BB"),
    (40, "Ant", "Cat", 5, 3, "FINAL", "Yoro", None, "1994-BB"),
]


@pytest.fixture()
def rows(spark):
    schema = "line_no long, home_team string, away_team string, home_result int, away_result int, round string, city string, stadium string, edition string"
    df = spark.createDataFrame(MATCHES, schema)
    return etl.etl_rows(df.withColumns({"result": F.lit("draw"), "date": F.lit(None).cast("timestamp_ntz")}))


def test_stadium_counts_take_the_first_city(rows):
    found = {tuple(r) for r in etl.stadium_matches(rows).collect()}
    assert found == {("Big", "Xanu", 2), ("UNKNOWN_1994-BB", "Yoro", 2)}
    by_edition = {tuple(r) for r in etl.stadium_matches(rows, "edition").collect()}
    assert by_edition == {("Big", "1990-AA", "Xanu", 2), ("UNKNOWN_1994-BB", "1994-BB", "Yoro", 2)}


def test_highest_scores_are_numbered_by_line(rows):
    found = [(r["id_match"], r["total_goals"]) for r in kpi.top_scoring_rows(rows, 3).collect()]
    assert found == [(2, 8), (4, 8), (1, 4)]


def test_rounds_merge_spellings(rows):
    assert [tuple(r) for r in kpi.matches_per_round(rows).collect()] == [("final", 3), ("Group A", 1)]


def test_dimension_jobs_store_only_members(spark, rows):
    team, city, stadium, edition = etl.build_dimensions(rows)
    assert [tuple(r) for r in team.orderBy("id_team").collect()] == [(1, "Ant"), (2, "Bee"), (3, "Cat")]
    assert {tuple(r) for r in stadium.collect()} == {(1, "Big", 1), (2, "UNKNOWN_1994-BB", 2)}
    assert city.count() == edition.count() == 2


def test_row_counts_fail_on_empty_tables(spark):
    counts = quality.table_row_counts({"some": spark.range(2), "none": spark.range(0)})
    assert {tuple(r) for r in counts.collect()} == {("some", 2, True), ("none", 0, False)}
