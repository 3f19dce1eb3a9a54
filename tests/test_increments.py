"""Loading new editions into a stored star, and comparing versions of one."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchmart.plans import etl, increments, jobs, runs
from matchmart.sources.publish import latest_version, publish_tables, read_published, register_newest
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def bag(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def rows_of(spark, folder: str):
    return etl.etl_rows(jobs.merged_matches(spark, f"{data_root()}/{folder}"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_editions_continue_the_stored_star(spark, folder, scratch):
    root = f"{data_root()}/{folder}"
    late = F.coalesce(F.regexp_extract("edition", "^[0-9]{4}", 0).try_cast("int") >= 1998, F.lit(False))
    old = etl.build_etl_star(etl.etl_rows(jobs.merged_matches(spark, root).where(~late)))
    fact = runs.load_new_editions(spark, root, scratch)
    # Stored matches and members stay, and new ids follow on in line order and name order.
    assert bag(old.match) == bag(fact.orderBy("id_match").limit(old.match.count()))
    tables = read_published(spark, scratch)
    for kind, (key, name) in increments._DIMENSIONS.items():
        before = {r[key]: r[name] for r in old.tables()[kind].collect()}
        after = {r[key]: r[name] for r in tables[kind].collect()}
        added = [after[i] for i in sorted(after) if i not in before]
        assert before.items() <= after.items() and sorted(after) == list(range(1, len(after) + 1))
        assert added == sorted(added) and not set(added) & set(before.values())
    lines = [r["line_no"] for r in tables["match_line"].where(F.col("id_match") > old.match.count()).orderBy("id_match").collect()]
    assert lines == sorted(lines) and fact.count() == tables["match_line"].count()
    # With names for ids, the matches are those of one full build but for a stadium's first city.
    whole = increments.named_matches(etl.build_etl_star(rows_of(spark, folder)).tables())
    assert bag(increments.named_matches(tables).drop("city")) == bag(whole.drop("city"))


def test_loading_twice_and_failing_change_nothing(spark, scratch):
    rows = rows_of(spark, "odd")
    increments.publish_growing_star(etl.build_etl_star(rows.where("line_no % 3 = 0")), scratch)
    version = increments.load_matches(spark, rows, scratch)
    assert increments.load_matches(spark, rows, scratch) == version == latest_version(spark, scratch)
    before = {name: bag(df) for name, df in read_published(spark, scratch).items()}
    more = rows.withColumns({"line_no": F.col("line_no") + 1_000_000, "home_team": F.concat("home_team", F.lit(" II"))})
    with pytest.raises(Exception):
        increments.load_matches(spark, more.withColumn("round", F.raise_error(F.lit("stopped"))), scratch)
    assert {name: bag(df) for name, df in read_published(spark, scratch).items()} == before


def test_catalog_shows_all_parts_of_the_newest_version(spark, scratch):
    first = spark.createDataFrame([(1,)], "n int")
    version = publish_tables({"growing_numbers": first}, scratch)
    register_newest(spark, scratch, ["growing_numbers"])
    publish_tables({"growing_numbers": spark.createDataFrame([(2,)], "n int")}, scratch, extends=version)
    assert sorted(r["n"] for r in spark.table("growing_numbers").collect()) == [1, 2]
    publish_tables({"growing_numbers": first}, scratch)
    assert [r["n"] for r in spark.table("growing_numbers").collect()] == [1]
    with pytest.raises(ValueError):
        publish_tables({"other": first}, scratch, extends=version)
    spark.sql("DROP VIEW growing_numbers")


def test_compared_versions(spark, scratch):
    rows = rows_of(spark, "odd").where("line_no < 300")
    star = etl.build_etl_star(rows).tables()
    assert increments.compare_versions(star, etl.build_etl_star(rows).tables()).isEmpty()
    lines = [r[0] for r in rows.select("line_no").orderBy("line_no").limit(3).collect()]
    scored = F.when(F.col("line_no") == lines[0], F.lit(77)).otherwise(F.col("home_result"))
    again = rows.where(F.col("line_no") == lines[2]).withColumn("line_no", F.lit(1_000_000).cast("bigint"))
    changed = rows.where(F.col("line_no") != lines[1]).withColumn("home_result", scored).unionByName(again)
    found = increments.compare_versions(star, etl.build_etl_star(changed).tables())
    swapped = increments.compare_versions(etl.build_etl_star(changed).tables(), star)
    assert sorted(r["new_count"] - r["old_count"] for r in found.collect()) == [-1, -1, 1, 1]
    counts = ["old_count", "new_count"]
    assert bag(found) == bag(swapped.select(*increments.CONTENT, *[F.col(c) for c in reversed(counts)]))


def test_harmonised_version_differs_only_where_names_change(spark, sf001):
    found = runs.compare_star_versions(spark, sf001)
    assert found.columns == [*increments.CONTENT, "old_count", "new_count"]
    assert found.where("old_count = new_count").isEmpty() and not found.isEmpty()
