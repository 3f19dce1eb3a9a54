"""Entry points that write: feed cleaning to CSV and Parquet, seed loading, and the two
pipelines that build and publish a star.

Each takes the folder of input tables and an output folder; without one, a fresh folder under
the session's checkpoint folder is used, so nothing earlier is overwritten.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.functions import date_with_fallback
from matchmart.operators.keys import number_rows
from matchmart.plans import etl, increments, jobs, mart, quality, repairs
from matchmart.plans.feeds import bracket_seed, fixture_seed
from matchmart.sources.publish import (
    publish_tables,
    published_counts,
    query_warehouse,
    read_published,
    register_newest,
)
from matchmart.sources.tables import load_seed, read_table, table_path, write_csv, write_parquet
from matchmart.session import fresh_dir

log = logging.getLogger(__name__)

DEFAULT_WAREHOUSE_SQL = "SELECT edition, COUNT(*) AS nb_matches FROM match_final GROUP BY edition"


def _write_both(df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as Parquet, then as CSV with a header from that copy; return the copy."""
    write_parquet(df, f"{out_dir}/parquet")
    written = df.sparkSession.read.parquet(f"{out_dir}/parquet")
    write_csv(written, f"{out_dir}/csv")
    return written


def clean_historical_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _write_both(jobs.cleaned_historical(spark, root), out_dir or fresh_dir(spark, "historical"))


def clean_detailed_feed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _write_both(jobs.cleaned_detailed(spark, root), out_dir or fresh_dir(spark, "detailed"))


def clean_detailed_wide(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _write_both(jobs.cleaned_detailed_wide(spark, root), out_dir or fresh_dir(spark, "detailed-wide"))


def clean_bracket_docs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _write_both(jobs.cleaned_bracket(spark, root), out_dir or fresh_dir(spark, "bracket"))


def clean_fixture_docs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _write_both(jobs.cleaned_fixture(spark, root), out_dir or fresh_dir(spark, "fixture"))


def merge_feeds(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    return _write_both(jobs.merged_feeds(spark, root), out_dir or fresh_dir(spark, "merged"))


def flatten_bracket_to_seed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "bracket-seed")
    seed = bracket_seed(read_table(spark, root, "bracket_docs"))
    write_csv(seed, out)
    return seed


def flatten_fixture_to_seed(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or fresh_dir(spark, "fixture-seed")
    seed = fixture_seed(read_table(spark, root, "fixture_docs"))
    write_csv(seed, out)
    return seed


MART_FEEDS = ("history_rows", "detail_rows", "bracket_flat", "fixture_flat")

# Column types the mart asserts when loading its feeds.
SEED_TYPES = {
    "history_rows": {"year": "int"},
    "detail_rows": {
        "year": "int",
        "home_team_goals": "int",
        "away_team_goals": "int",
        "half_time_home_goals": "int",
        "half_time_away_goals": "int",
        "attendance": "double",
        "round_id": "bigint",
        "match_id": "bigint",
    },
    "bracket_flat": {"date": "date", "home_result": "int", "away_result": "int"},
    "fixture_flat": {"date": "date", "home_result": "int", "away_result": "int"},
}


def load_seeds(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the four mart feeds as typed catalog tables, replacing earlier ones, and report
    their row counts."""
    out = out_dir or fresh_dir(spark, "seeds")
    counts = []
    for name in MART_FEEDS:
        table = load_seed(spark, read_table(spark, root, name), name, f"{out}/{name}", SEED_TYPES[name])
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report


def run_etl(spark: SparkSession, root: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Read the merged file, validate it, build the etl star and publish its five tables as one
    version. A missing input or column fails before anything is written; with ``strict``, so
    does any failing check of the built star."""
    matches = jobs.merged_matches(spark, root)
    star = etl.build_etl_star(etl.etl_rows(matches))
    if strict:
        checks = quality.etl_checks(star.team, star.match, etl.match_final(star))
        quality.enforce(quality.count_failures(checks), strict=True)
    target = out_dir or fresh_dir(spark, "etl-star")
    version = publish_tables(star.tables(), target)
    return published_counts(spark, target, version)


def publish_mart_tables(spark: SparkSession, root: str, out_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Build the mart star and publish it; the five catalog names then show the new version."""
    star = jobs.mart_star(spark, root)
    target = out_dir or fresh_dir(spark, "mart-star")
    version = publish_tables(star.tables(), target)
    register_newest(spark, target, star.tables(), database)
    return published_counts(spark, target, version)


def run_mart(spark: SparkSession, root: str, out_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Load the four feeds as typed tables, rebuild and replace the five mart tables, then run
    the data tests. Failing tests are reported (logged and stored beside the version) and do
    not remove the tables."""
    target = out_dir or fresh_dir(spark, "mart")
    load_seeds(spark, root, f"{target}/seeds").collect()
    feeds = mart.MartFeeds(*(spark.table(name) for name in MART_FEEDS))
    star = mart.build_mart_star(feeds)
    version = publish_tables(star.tables(), f"{target}/star")
    register_newest(spark, f"{target}/star", star.tables(), database)
    tests = quality.mart_data_tests(read_published(spark, f"{target}/star", version))
    stored = f"{target}/tests/version={version}"
    tests.write.mode("errorifexists").parquet(stored)
    failing = spark.read.parquet(stored).where(~F.col("passes")).collect()
    for row in failing:
        log.warning("mart data test %s failed on %d rows", row["test_name"], row["failures"])
    return published_counts(spark, f"{target}/star", version)


def warehouse_query(spark: SparkSession, root: str, sql: str = DEFAULT_WAREHOUSE_SQL, out_dir: str | None = None) -> DataFrame:
    """Publish the etl star with its analytic view and run ad-hoc SQL over the stored tables."""
    matches = jobs.merged_matches(spark, root)
    star = etl.build_etl_star(etl.etl_rows(matches))
    target = out_dir or fresh_dir(spark, "warehouse")
    tables = {**star.tables(), "match_final": etl.match_final(star)}
    version = publish_tables(tables, target)
    return query_warehouse(spark, sql, target, version)


def load_new_editions(spark: SparkSession, root: str, out_dir: str | None = None, first_year: int = 1998) -> DataFrame:
    """Publish a star of the editions before ``first_year``, then load the later ones into it.

    Returns the match table afterwards. An edition without a leading four-digit year counts as
    an early one."""
    matches = jobs.merged_matches(spark, root)
    year = F.regexp_extract("edition", "^[0-9]{4}", 0).try_cast("int")
    late = F.coalesce(year >= first_year, F.lit(False))
    target = out_dir or fresh_dir(spark, "growing-star")
    increments.publish_growing_star(etl.build_etl_star(etl.etl_rows(matches.where(~late))), target)
    version = increments.load_matches(spark, etl.etl_rows(matches.where(late)), target)
    return read_published(spark, target, version)["match"]


def apply_corrections(spark: SparkSession, root: str, out_dir: str | None = None, first_year: int = 2014) -> DataFrame:
    """Publish the star of the merged file, then correct the editions from ``first_year`` on by their
    harmonised rows. Returns the match table afterwards."""
    target = out_dir or fresh_dir(spark, "corrected-star")
    increments.publish_growing_star(jobs.etl_star(spark, root), target)
    year = F.regexp_extract("edition", "^[0-9]{4}", 0).try_cast("int")
    corrections = jobs.harmonize_merged_matches(spark, root).where(year >= first_year)
    version = increments.correct_matches(spark, corrections, target)
    return read_published(spark, target, version)["match"]


def rebuild_star_from_feeds(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean and merge the four raw feeds, build the etl star from them and publish it as one version.

    Returns the published matches with names in place of ids. The rows are numbered in the order of
    their content, so the feeds' own order does not matter.
    """
    merged = jobs.harmonized_feeds(spark, root)
    dated = merged.withColumn("date", F.coalesce("date", date_with_fallback(F.lit(None).cast("string"), F.col("edition"))))
    order = ["edition", "date", "home_team", "away_team", "stadium", "city", "round", "home_result", "away_result", "result"]
    star = etl.build_etl_star(number_rows(etl.etl_rows(dated), order, "line_no", split_ties=True))
    target = out_dir or fresh_dir(spark, "rebuilt-star")
    version = publish_tables(star.tables(), target)
    return increments.named_matches(read_published(spark, target, version))


def quarantine_matches(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Hold back the faulty lines of the merged file and return the reasons.

    Writes ``merged_matches`` twice below ``out_dir``: the faulty lines in ``held_back``, for repair,
    and all others in ``sound``, a folder that ``run_etl`` can read.
    """
    out = out_dir or fresh_dir(spark, "quarantine")
    sound, faulty = repairs.split_faulty(read_table(spark, root, "merged_matches"))
    write_parquet(sound, table_path(f"{out}/sound", "merged_matches"))
    write_parquet(faulty, table_path(f"{out}/held_back", "merged_matches"))
    return repairs.line_faults(read_table(spark, f"{out}/held_back", "merged_matches"))


def compare_star_versions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the star of the merged file as it is and the one of its harmonised rows side by side,
    and show the matches in which they differ."""
    target = out_dir or fresh_dir(spark, "compared-stars")
    versions = []
    for matches in (jobs.merged_matches(spark, root), jobs.harmonize_merged_matches(spark, root)):
        star = etl.build_etl_star(etl.etl_rows(matches))
        versions.append(read_published(spark, target, publish_tables(star.tables(), target)))
    return increments.compare_versions(*versions)


__all__ = [
    "apply_corrections",
    "clean_bracket_docs",
    "clean_detailed_feed",
    "clean_detailed_wide",
    "clean_fixture_docs",
    "clean_historical_feed",
    "compare_star_versions",
    "flatten_bracket_to_seed",
    "flatten_fixture_to_seed",
    "load_new_editions",
    "load_seeds",
    "merge_feeds",
    "publish_mart_tables",
    "quarantine_matches",
    "rebuild_star_from_feeds",
    "run_etl",
    "run_mart",
    "warehouse_query",
]
