"""Runnable jobs: each takes a session and the folder holding the feeds (one Parquet table per
name) and returns the job's result as a DataFrame."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.plans import etl, kpi, mart, match_stories, quality, ratings, repairs, team_names
from matchmart.plans.feeds import (
    bracket_seed,
    clean_bracket,
    clean_detailed,
    clean_detailed_wide,
    clean_fixture,
    clean_historical,
    feed_cleaning_report,
    fixture_seed,
    merge_feeds,
    name_repairs,
)
from matchmart.functions import trim_space
from matchmart.sources.documents import bracket_matches, fixture_matches
from matchmart.sources.tables import read_merged_matches, read_parquet, read_table, table_path

FLAT_FEEDS = ("merged_matches", "history_rows", "detail_rows", "bracket_flat", "fixture_flat")


# --- inputs ------------------------------------------------------------------------------


def merged_matches(spark: SparkSession, root: str) -> DataFrame:
    """Typed canonical rows of the merged match file (``read_merged_matches``)."""
    return read_merged_matches(spark, table_path(root, "merged_matches"))


def etl_star(spark: SparkSession, root: str) -> etl.EtlStar:
    return etl.build_etl_star(etl.etl_rows(merged_matches(spark, root)))


def etl_view(spark: SparkSession, root: str) -> DataFrame:
    return etl.match_final(etl_star(spark, root))


def etl_rows(spark: SparkSession, root: str) -> DataFrame:
    return etl.etl_rows(merged_matches(spark, root))


def etl_names_view(spark: SparkSession, root: str, with_ids: bool = False) -> DataFrame:
    """The etl analytic view for queries that read names rather than dimension keys."""
    return etl.view_from_rows(etl_rows(spark, root), with_ids)


def mart_feeds(spark: SparkSession, root: str) -> mart.MartFeeds:
    return mart.MartFeeds(
        history=read_table(spark, root, "history_rows"),
        detail=read_table(spark, root, "detail_rows"),
        bracket_flat=read_table(spark, root, "bracket_flat"),
        fixture_flat=read_table(spark, root, "fixture_flat"),
    )


def mart_star(spark: SparkSession, root: str, with_ids: bool = True) -> mart.MartStar:
    return mart.build_mart_star(mart_feeds(spark, root), with_ids)


def mart_view(spark: SparkSession, root: str) -> DataFrame:
    return mart.match_wide(mart_star(spark, root))


def mart_names_view(spark: SparkSession, root: str) -> DataFrame:
    """The mart analytic view for queries that read names rather than keys or ``id_match``."""
    return mart.wide_from_staged(mart_feeds(spark, root))


# --- etl star ----------------------------------------------------------------------------


def read_merged_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return merged_matches(spark, root)


def etl_match_fact(spark: SparkSession, root: str) -> DataFrame:
    return etl_star(spark, root).match


def etl_team_dim(spark: SparkSession, root: str) -> DataFrame:
    return etl.build_dimensions(etl_rows(spark, root))[0]


def etl_city_dim(spark: SparkSession, root: str) -> DataFrame:
    return etl.build_dimensions(etl_rows(spark, root))[1]


def etl_stadium_dim(spark: SparkSession, root: str) -> DataFrame:
    return etl.build_dimensions(etl_rows(spark, root))[2]


def etl_edition_dim(spark: SparkSession, root: str) -> DataFrame:
    return etl.build_dimensions(etl_rows(spark, root))[3]


def etl_match_final(spark: SparkSession, root: str) -> DataFrame:
    return etl_view(spark, root)


def harmonize_merged_matches(spark: SparkSession, root: str) -> DataFrame:
    return etl.harmonize_matches(merged_matches(spark, root), read_table(spark, root, "name_aliases"))


# --- KPIs on the etl view ----------------------------------------------------------------


def matches_per_edition(spark: SparkSession, root: str) -> DataFrame:
    return kpi.matches_per_edition(etl_names_view(spark, root))


def goals_per_edition(spark: SparkSession, root: str) -> DataFrame:
    return kpi.goals_per_edition(etl_names_view(spark, root))


def avg_goals_per_edition(spark: SparkSession, root: str) -> DataFrame:
    return kpi.avg_goals_per_edition(etl_names_view(spark, root))


def result_distribution(spark: SparkSession, root: str) -> DataFrame:
    return kpi.result_distribution(etl_names_view(spark, root))


def result_distribution_bucketed(spark: SparkSession, root: str) -> DataFrame:
    return kpi.result_distribution_bucketed(etl_names_view(spark, root))


def top_winners(spark: SparkSession, root: str) -> DataFrame:
    return kpi.top_winners(etl_names_view(spark, root))


def matches_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Matches per city, each match in the first city of its stadium."""
    counts = etl.stadium_matches(etl_rows(spark, root)).groupBy("city").agg(F.sum("nb_matches").alias("nb_matches"))
    return counts.orderBy(F.col("nb_matches").desc(), F.col("city").asc_nulls_last())


def matches_per_stadium(spark: SparkSession, root: str) -> DataFrame:
    """Matches per stadium and the stadium's first city; the stadium dimension holds exactly
    these (name, first city) pairs, so the count runs on the etl rows."""
    counts = etl.stadium_matches(etl_rows(spark, root)).select(
        F.col("stadium").alias("stadium_name"), F.col("city").alias("city_name"), "nb_matches"
    )
    return kpi.largest_stadiums(counts)


def frequent_scores(spark: SparkSession, root: str) -> DataFrame:
    return kpi.frequent_scores(etl_names_view(spark, root))


def highest_scoring_matches(spark: SparkSession, root: str) -> DataFrame:
    return kpi.top_scoring_rows(etl_rows(spark, root))


def matches_per_round(spark: SparkSession, root: str) -> DataFrame:
    return kpi.matches_per_round(etl_names_view(spark, root))


def city_by_edition(spark: SparkSession, root: str, city: str | None = None) -> DataFrame:
    """Matches per edition in one city; by default the city numbered first in the city
    dimension, which is the smallest city name of the etl rows."""
    rows = etl_rows(spark, root)
    if city is None:
        city = rows.agg(F.min("city")).first()[0] or ""
    counts = etl.stadium_matches(rows, "edition").where(F.col("city") == F.lit(city))
    return counts.groupBy("edition", "city").agg(F.sum("nb_matches").alias("nb_matches"))


def overall_avg_goals(spark: SparkSession, root: str) -> DataFrame:
    return kpi.overall_avg_goals(etl_names_view(spark, root))


def stadium_city_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Per etl stadium and city named by its rows: matches, and whether that city is the one
    the stadium dimension assigns (the city of its first row)."""
    star = etl_star(spark, root)
    pairs = star.rows.groupBy(F.col("stadium").alias("stadium_name"), F.col("city").alias("city_name")).agg(
        F.count(F.lit(1)).alias("n_matches")
    )
    assigned = star.stadium.join(star.city, "id_city", "left").select(
        "stadium_name", F.col("city_name").alias("_assigned")
    )
    return pairs.join(assigned, "stadium_name", "left").select(
        "stadium_name", "city_name", "n_matches", F.coalesce(F.col("city_name") == F.col("_assigned"), F.lit(False)).alias("is_assigned")
    )


# --- mart star and KPIs ------------------------------------------------------------------


def mart_staged_matches(spark: SparkSession, root: str) -> DataFrame:
    return mart.staged_matches(mart_feeds(spark, root))


def mart_dim_team(spark: SparkSession, root: str) -> DataFrame:
    return mart.mart_dimensions(mart_feeds(spark, root))[0]


def mart_dim_city(spark: SparkSession, root: str) -> DataFrame:
    return mart.mart_dimensions(mart_feeds(spark, root))[1]


def mart_dim_stadium(spark: SparkSession, root: str) -> DataFrame:
    return mart.mart_dimensions(mart_feeds(spark, root))[2].select("id_stadium", "stadium_name", "id_city")


def mart_dim_edition(spark: SparkSession, root: str) -> DataFrame:
    return mart.mart_dimensions(mart_feeds(spark, root))[3]


def mart_fct_match(spark: SparkSession, root: str) -> DataFrame:
    return mart_star(spark, root).fct_match


def mart_match_wide(spark: SparkSession, root: str) -> DataFrame:
    return mart_view(spark, root)


def home_wins(spark: SparkSession, root: str) -> DataFrame:
    return kpi.home_wins(mart_names_view(spark, root))


def goals_per_match_trend(spark: SparkSession, root: str) -> DataFrame:
    return kpi.goals_per_match_trend(mart_names_view(spark, root))


def mean_of_edition_averages(spark: SparkSession, root: str) -> DataFrame:
    return kpi.mean_of_edition_averages(mart_names_view(spark, root))


def top_scoring_teams(spark: SparkSession, root: str) -> DataFrame:
    return kpi.top_scoring_teams(mart_names_view(spark, root))


def team_records(spark: SparkSession, root: str) -> DataFrame:
    return kpi.team_records(mart_names_view(spark, root))


def prolific_editions(spark: SparkSession, root: str) -> DataFrame:
    return kpi.prolific_editions(mart_names_view(spark, root))


def goals_per_group(spark: SparkSession, root: str) -> DataFrame:
    return kpi.goals_per_group(mart_names_view(spark, root))


def goal_difference(spark: SparkSession, root: str) -> DataFrame:
    return kpi.goal_difference(mart_names_view(spark, root))


def edition_finals(spark: SparkSession, root: str) -> DataFrame:
    return kpi.edition_finals(mart_names_view(spark, root))


def group_standings(spark: SparkSession, root: str) -> DataFrame:
    return kpi.group_standings(mart_names_view(spark, root))


def team_match_records(spark: SparkSession, root: str) -> DataFrame:
    return kpi.team_match_records(mart_view(spark, root))


def mart_view_summary(spark: SparkSession, root: str) -> DataFrame:
    return kpi.mart_view_summary(mart_names_view(spark, root))


def profile_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Per edition, matches and goals of the etl view against the mart fact."""
    view = etl_view(spark, root)
    star = mart_star(spark, root)
    goals = F.when(
        F.col("home_result").isNotNull() & F.col("away_result").isNotNull(), F.col("home_result") + F.col("away_result")
    )
    etl_side = view.groupBy("edition").agg(
        F.count(F.lit(1)).alias("etl_matches"), F.coalesce(F.sum(goals), F.lit(0)).cast("bigint").alias("etl_goals")
    )
    editions = star.dim_edition.select(
        "id_edition",
        F.concat(F.col("year").cast("string"), F.lit("-"), F.replace(F.col("edition_name"), F.lit(" "), F.lit("_"))).alias("edition"),
    )
    mart_side = (
        star.fct_match.join(editions, "id_edition")
        .groupBy("edition")
        .agg(F.count(F.lit(1)).alias("mart_matches"), F.coalesce(F.sum(goals), F.lit(0)).cast("bigint").alias("mart_goals"))
    )
    joined = etl_side.join(mart_side, etl_side["edition"].eqNullSafe(mart_side["edition"]), "full")
    return joined.select(
        F.coalesce(etl_side["edition"], mart_side["edition"]).alias("edition"),
        F.coalesce(F.col("etl_matches"), F.lit(0)).alias("etl_matches"),
        F.coalesce(F.col("mart_matches"), F.lit(0)).alias("mart_matches"),
        F.coalesce(F.col("etl_goals"), F.lit(0)).alias("etl_goals"),
        F.coalesce(F.col("mart_goals"), F.lit(0)).alias("mart_goals"),
    )


# --- feed cleaning -----------------------------------------------------------------------


def cleaned_historical(spark: SparkSession, root: str) -> DataFrame:
    return clean_historical(read_table(spark, root, "history_rows"), read_table(spark, root, "name_aliases"))


def cleaned_detailed(spark: SparkSession, root: str) -> DataFrame:
    return clean_detailed(read_table(spark, root, "detail_rows"), read_table(spark, root, "name_aliases"))


def cleaned_bracket(spark: SparkSession, root: str) -> DataFrame:
    return clean_bracket(read_table(spark, root, "bracket_docs"))


def cleaned_fixture(spark: SparkSession, root: str) -> DataFrame:
    return clean_fixture(read_table(spark, root, "fixture_docs"))


def merged_feeds(spark: SparkSession, root: str) -> DataFrame:
    return merge_feeds(
        cleaned_historical(spark, root),
        cleaned_detailed(spark, root),
        cleaned_bracket(spark, root),
        cleaned_fixture(spark, root),
        read_table(spark, root, "detail_rows"),
    )


def harmonized_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The merged feeds, with teams, rounds and results of the documents cleaned like those of the other feeds."""
    aliases = read_table(spark, root, "name_aliases")
    documents = [etl.harmonize_matches(clean(spark, root), aliases) for clean in (cleaned_bracket, cleaned_fixture)]
    return merge_feeds(cleaned_historical(spark, root), cleaned_detailed(spark, root), *documents, read_table(spark, root, "detail_rows"))


def bracket_seed_job(spark: SparkSession, root: str) -> DataFrame:
    return bracket_seed(read_table(spark, root, "bracket_docs"))


def fixture_seed_job(spark: SparkSession, root: str) -> DataFrame:
    return fixture_seed(read_table(spark, root, "fixture_docs"))


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    raw = {
        "historical": read_table(spark, root, "history_rows"),
        "detailed": read_table(spark, root, "detail_rows"),
        "bracket": bracket_matches(read_table(spark, root, "bracket_docs")),
        "fixture": fixture_matches(read_table(spark, root, "fixture_docs")),
    }
    cleaned = {
        "historical": cleaned_historical(spark, root),
        "detailed": cleaned_detailed(spark, root),
        "bracket": cleaned_bracket(spark, root),
        "fixture": cleaned_fixture(spark, root),
    }
    return feed_cleaning_report(raw, cleaned)


def team_name_repairs(spark: SparkSession, root: str) -> DataFrame:
    """Raw team spellings of the historical and detailed feeds that cleaning changes, with
    their cleaned form and number of appearances."""
    aliases = read_table(spark, root, "name_aliases")
    historical = name_repairs(read_table(spark, root, "history_rows"), aliases, "historical", ["team1", "team2"], True)
    detailed_raw = read_table(spark, root, "detail_rows").select(
        trim_space(F.col("home_team_name")).alias("home_team_name"), trim_space(F.col("away_team_name")).alias("away_team_name")
    )
    detailed = name_repairs(detailed_raw, aliases, "detailed", ["home_team_name", "away_team_name"], False)
    return historical.unionByName(detailed)


def team_name_domain(spark: SparkSession, root: str) -> DataFrame:
    """Every raw team name pooled over all feeds with its number of appearances."""
    names = [
        read_table(spark, root, "history_rows").select(F.explode(F.array("team1", "team2")).alias("team_name")),
        read_table(spark, root, "bracket_flat").select(F.explode(F.array("team1", "team2")).alias("team_name")),
        read_table(spark, root, "fixture_flat").select(F.explode(F.array("team1", "team2")).alias("team_name")),
        read_table(spark, root, "detail_rows").select(
            F.explode(F.array("home_team_name", "away_team_name")).alias("team_name")
        ),
        read_table(spark, root, "bracket_docs").select(F.explode("teams.name").alias("team_name")),
        read_table(spark, root, "fixture_docs")
        .select(F.explode("matches").alias("m"))
        .select(F.explode(F.array("m.team1", "m.team2")).alias("team_name")),
    ]
    pooled = names[0]
    for n in names[1:]:
        pooled = pooled.unionByName(n)
    return pooled.where(F.col("team_name").isNotNull()).groupBy("team_name").agg(F.count(F.lit(1)).alias("occurrences"))


# --- quality -----------------------------------------------------------------------------


def flat_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The flat feeds with the columns and types that their files have."""
    return {name: read_parquet(spark, table_path(root, name)) for name in FLAT_FEEDS}


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile_columns(flat_tables(spark, root))


def duplicate_row_count(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_row_count(flat_tables(spark, root))


def encoding_issues(spark: SparkSession, root: str) -> DataFrame:
    return quality.encoding_issues(flat_tables(spark, root))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    etl_tables = etl_star(spark, root).tables()
    mart_tables = mart_star(spark, root).tables()
    return quality.table_row_counts({**etl_tables, **mart_tables})


def check_row_bounds(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_row_bounds({**etl_star(spark, root).tables(), **mart_star(spark, root).tables()})


def check_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_outcomes(etl_names_view(spark, root, with_ids=True))


def check_self_matches(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_self_matches(etl_star(spark, root).match)


def check_range(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_range(etl_star(spark, root).match)


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(etl_team_dim(spark, root))


def check_stadium_scope(spark: SparkSession, root: str, city: str | None = None, token: str | None = None) -> DataFrame:
    """Stadium scoping rule; by default the city and edition year of stadium id 1."""
    rows = etl_rows(spark, root)
    _, cities, stadiums, _ = etl.build_dimensions(rows)
    first = _first_stadium_of(rows, stadiums, cities)
    return quality.check_stadium_scope(
        stadiums, cities, first[0] if city is None else city, first[1] if token is None else token
    )


def _first_stadium_of(rows: DataFrame, stadiums: DataFrame, cities: DataFrame) -> tuple[str, str]:
    """City and edition year of the first row of stadium id 1; empty texts when there is none."""
    named = stadiums.where(F.col("id_stadium") == 1).join(cities, "id_city", "left")
    own = rows.join(named, F.col("stadium") == F.col("stadium_name"))
    first = own.agg(F.min(F.struct("line_no", "city_name", F.substring("edition", 1, 4).alias("year")))).first()[0]
    return (first["city_name"] or "", first["year"] or "") if first else ("", "")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(mart_star(spark, root).fct_match)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_values(mart_star(spark, root).fct_match)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    star = mart_star(spark, root)
    return quality.check_references(star.fct_match, star.dim_stadium, star.dim_city)


def unused_members(spark: SparkSession, root: str) -> DataFrame:
    star = mart_star(spark, root, with_ids=False)
    return quality.unused_members(star.dim_team, star.dim_city, star.dim_stadium, star.dim_edition, star.fct_match)


def check_group_size(spark: SparkSession, root: str) -> DataFrame:
    star = mart_star(spark, root, with_ids=False)
    return quality.check_group_size(star.fct_match, star.dim_edition)


def check_expected_members(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_expected_members(spark, mart_dim_edition(spark, root))


def mart_data_tests(spark: SparkSession, root: str) -> DataFrame:
    return quality.mart_data_tests(mart_star(spark, root).tables())


def run_checks(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The whole quality suite over freshly built etl and mart stars: one failure count per
    check. With ``strict``, any failure raises, which blocks publishing."""
    etl_built = etl_star(spark, root)
    # Several checks read the fact; stored, its keys are looked up once.
    etl_built = replace(etl_built, match=etl_built.match.checkpoint())
    mart_built = mart_star(spark, root)
    etl_part = quality.etl_checks(etl_built.team, etl_built.match, etl.match_final(etl_built))
    mart_part = quality.mart_checks(spark, mart_built.tables())
    checks = {**{f"etl.{k}": v for k, v in etl_part.items()}, **{f"mart.{k}": v for k, v in mart_part.items()}}
    city, token = _first_stadium_of(etl_built.rows, etl_built.stadium, etl_built.city)
    checks["etl.check_stadium_scope"] = quality.check_stadium_scope(etl_built.stadium, etl_built.city, city, token)
    built = {**etl_built.tables(), **mart_built.tables()}
    checks["table_row_counts"] = quality.table_row_counts(built).where(~F.col("passes"))
    report = quality.count_failures(checks)
    tests = quality.mart_data_tests(mart_built.tables()).select(
        F.concat(F.lit("mart."), F.col("test_name")).alias("check_name"), "failures", "passes"
    )
    return quality.enforce(report.unionByName(tests), strict)


# --- what documents tell beyond full time ------------------------------------------------


def _documents(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "bracket_docs"), read_table(spark, root, "fixture_docs")


def knockout_winners(spark: SparkSession, root: str) -> DataFrame:
    return match_stories.knockout_winners(*_documents(spark, root))


def check_documents(spark: SparkSession, root: str) -> DataFrame:
    return match_stories.check_documents(*_documents(spark, root))


def player_goals(spark: SparkSession, root: str) -> DataFrame:
    return match_stories.player_goals(read_table(spark, root, "fixture_docs"))


def match_lead_changes(spark: SparkSession, root: str) -> DataFrame:
    return match_stories.match_lead_changes(read_table(spark, root, "fixture_docs"))


# --- teams ---------------------------------------------------------------------------------


def duplicate_matches(spark: SparkSession, root: str) -> DataFrame:
    return repairs.duplicate_matches(harmonize_merged_matches(spark, root))


def team_strength(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_strength(mart_names_view(spark, root))


def forecast_matches(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    return ratings.forecast_matches(mart_view(spark, root), year)


def suggest_name_aliases(spark: SparkSession, root: str) -> DataFrame:
    return team_names.suggest_aliases(merged_feeds(spark, root))


def results_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Results of each region's teams; names in the documents are cleaned like those of the other feeds."""
    aliases = read_table(spark, root, "name_aliases")
    matches = harmonized_feeds(spark, root)
    return team_names.results_by_region(matches, team_names.team_regions(read_table(spark, root, "history_rows"), aliases))


def cleaned_detailed_wide(spark: SparkSession, root: str) -> DataFrame:
    return clean_detailed_wide(read_table(spark, root, "detail_rows"), read_table(spark, root, "name_aliases"))
