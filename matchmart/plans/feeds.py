"""Cleaning of the four raw feeds into canonical match rows (etl profile), their merge, and
the flat seed layouts of the two document feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import vocab
from matchmart.functions import (
    clean_city_name,
    clean_team_name,
    combine_date_time,
    ground_city,
    ground_stadium,
    january_first,
    kickoff,
    local_date_from_offset_text,
    normalize_round,
    remove_all_dots,
    repair_encoding,
    score_parts,
    trim_space,
    utc_from_offset_text,
    winner,
)
from matchmart.operators.relational import bounded_broadcast, union_feeds
from matchmart.sources.documents import bracket_matches, fixture_matches


CANONICAL = list(vocab.CANONICAL_COLUMNS)


def alias_table(aliases: DataFrame, kind: str) -> DataFrame:
    """``alias -> name`` pairs of one kind; repeated copies of a pair count once."""
    pairs = aliases.where(F.col("kind") == kind).select("alias", "name").dropDuplicates(["alias"])
    return bounded_broadcast(pairs)


def apply_aliases(df: DataFrame, aliases: DataFrame, kind: str, cols: Sequence[str]) -> DataFrame:
    """Replace each listed column's value once by its alias target (exact match); others pass."""
    table = alias_table(aliases, kind)
    out = df
    for c in cols:
        renamed = table.select(F.col("alias").alias(f"_alias_{c}"), F.col("name").alias(f"_name_{c}"))
        out = out.join(renamed, out[c] == renamed[f"_alias_{c}"], "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_name_{c}"), F.col(c))).drop(f"_alias_{c}", f"_name_{c}")
    return out


def clean_historical(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Historical feed to canonical rows: whole-row repeats dropped, text repaired, teams and
    cities cleaned and aliased, leading score read, winner named, rounds normalised, date set to
    1 January. Qualifiers and unplayed games are kept; stadium is NULL.

    Repeats are dropped on the raw columns, so no cleaned text is shuffled or cleaned twice."""
    repaired = {c: repair_encoding(F.col(c)) for c in ("team1", "team2", "venue", "edition")}
    home_goals, away_goals = score_parts(F.col("score"), "etl")
    cleaned = raw.dropDuplicates().select(
        clean_team_name(repaired["team1"], drop_parentheticals=True).alias("home_team"),
        clean_team_name(repaired["team2"], drop_parentheticals=True).alias("away_team"),
        home_goals.alias("home_result"),
        away_goals.alias("away_result"),
        january_first(F.col("year")).alias("date"),
        normalize_round(F.col("round")).alias("round"),
        clean_city_name(trim_space(remove_all_dots(repaired["venue"]))).alias("city"),
        F.lit(None).cast("string").alias("stadium"),
        repaired["edition"].alias("edition"),
    )
    aliased = apply_aliases(cleaned, aliases, "team", ["home_team", "away_team"])
    aliased = apply_aliases(aliased, aliases, "city", ["city"])
    with_result = aliased.withColumn(
        "result", winner(F.col("home_result"), F.col("away_result"), F.col("home_team"), F.col("away_team"))
    )
    return with_result.select(*CANONICAL)


def clean_detailed(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Detailed feed to canonical rows: city and team names trimmed, whole-row repeats over all
    columns dropped, teams and city cleaned and aliased, stages mapped to rounds, kick-off text
    parsed."""
    trimmed = raw.withColumns({c: trim_space(F.col(c)) for c in ("city", "home_team_name", "away_team_name")})
    cleaned = trimmed.dropDuplicates().select(
        clean_team_name(F.col("home_team_name")).alias("home_team"),
        clean_team_name(F.col("away_team_name")).alias("away_team"),
        F.col("home_team_goals").alias("home_result"),
        F.col("away_team_goals").alias("away_result"),
        kickoff(F.col("datetime"), "etl").alias("date"),
        normalize_round(F.col("stage")).alias("round"),
        clean_city_name(F.col("city")).alias("city"),
        F.col("stadium"),
        F.col("edition"),
    )
    aliased = apply_aliases(cleaned, aliases, "team", ["home_team", "away_team"])
    aliased = apply_aliases(aliased, aliases, "city", ["city"])
    with_result = aliased.withColumn(
        "result", winner(F.col("home_result"), F.col("away_result"), F.col("home_team"), F.col("away_team"))
    )
    return with_result.select(*CANONICAL)


#: Columns of the wide detailed layout and the feed's own columns that they keep unchanged.
_WIDE = {"home_result": "home_team_goals", "away_result": "away_team_goals"}
WIDE_COLUMNS = (
    "year", "datetime_raw", "round", "stadium", "city", "home_team", "home_result", "away_result", "away_team",
    "win_conditions", "attendance", "half_time_home_goals", "half_time_away_goals", "referee", "assistant_1",
    "assistant_2", "round_id", "match_id", "home_team_initials", "away_team_initials", "date", "edition",
)


def clean_detailed_wide(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Detailed feed with all its columns: teams, city, round and date cleaned as in ``clean_detailed``,
    the kick-off text trimmed, all others as the feed gives them. Rows that are then equal in every
    column are kept once."""
    cleaned = raw.select(
        clean_team_name(trim_space(F.col("home_team_name"))).alias("home_team"),
        clean_team_name(trim_space(F.col("away_team_name"))).alias("away_team"),
        kickoff(F.col("datetime"), "etl").alias("date"),
        trim_space(F.replace(F.col("datetime"), F.lit("\u00a0"), F.lit(" "))).alias("datetime_raw"),
        normalize_round(F.col("stage")).alias("round"),
        clean_city_name(trim_space(F.col("city"))).alias("city"),
        *[F.col(source).alias(name) for name, source in _WIDE.items()],
        *[c for c in WIDE_COLUMNS if c in raw.columns and c != "city"],
    )
    aliased = apply_aliases(cleaned, aliases, "team", ["home_team", "away_team"])
    return apply_aliases(aliased, aliases, "city", ["city"]).select(*WIDE_COLUMNS).dropDuplicates()


def clean_bracket(docs: DataFrame, keep_source: bool = False) -> DataFrame:
    """Bracket documents to canonical rows: every group and knockout match, ids resolved within
    the document, kick-off converted to UTC. Names are not cleaned."""
    m = bracket_matches(docs)
    out = m.select(
        *(["source_file"] if keep_source else []),
        "home_team",
        "away_team",
        "home_result",
        "away_result",
        winner(F.col("home_result"), F.col("away_result"), F.col("home_team"), F.col("away_team")).alias("result"),
        utc_from_offset_text(F.col("date_text")).alias("date"),
        "round",
        "city",
        "stadium",
        "edition",
    )
    return out


def clean_fixture(docs: DataFrame, keep_source: bool = False) -> DataFrame:
    """Match-list documents to canonical rows: full-time scores, date and time joined, ground
    split into stadium and city. Names are not cleaned."""
    m = fixture_matches(docs)
    return m.select(
        *(["source_file"] if keep_source else []),
        F.col("team1").alias("home_team"),
        F.col("team2").alias("away_team"),
        "home_result",
        "away_result",
        winner(F.col("home_result"), F.col("away_result"), F.col("team1"), F.col("team2")).alias("result"),
        combine_date_time(F.col("date_text"), F.col("time")).alias("date"),
        "round",
        ground_city(F.col("ground"), "etl").alias("city"),
        ground_stadium(F.col("ground"), "etl").alias("stadium"),
        "edition",
    )


def merge_feeds(historical: DataFrame, detailed: DataFrame, bracket: DataFrame, fixture: DataFrame, superseded: DataFrame) -> DataFrame:
    """Bag union of the cleaned feeds. Historical rows of editions listed in ``superseded``
    (one ``edition`` column) are dropped; NULL editions stay. Raises if a feed's columns differ
    from the canonical list."""
    editions = superseded.select("edition").where(F.col("edition").isNotNull()).distinct()
    kept = historical.join(bounded_broadcast(editions), "edition", "left_anti").select(*historical.columns)
    return union_feeds([kept, detailed, bracket, fixture], CANONICAL)


def bracket_seed(docs: DataFrame) -> DataFrame:
    """Bracket documents in the flat seed layout: local match date, resolved team names and
    ``Stadium, City`` ground (NULL for an unknown stadium)."""
    m = bracket_matches(docs)
    return m.select(
        "edition",
        "round",
        local_date_from_offset_text(F.col("date_text")).alias("date"),
        F.col("home_team").alias("team1"),
        F.col("away_team").alias("team2"),
        F.concat(F.col("stadium"), F.lit(", "), F.col("city")).alias("ground"),
        "home_result",
        "away_result",
    )


def fixture_seed(docs: DataFrame) -> DataFrame:
    """Match-list documents in the flat seed layout with time and group."""
    m = fixture_matches(docs)
    return m.select(
        "edition",
        "round",
        F.col("date_text").try_cast("date").alias("date"),
        "time",
        "team1",
        "team2",
        "group",
        "ground",
        "home_result",
        "away_result",
    )


def name_repairs(raw: DataFrame, aliases: DataFrame, feed: str, cols: Sequence[str], drop_parentheticals: bool) -> DataFrame:
    """Raw team spellings of one feed whose cleaned, aliased form differs, with the cleaned
    form and the number of appearances: the list a data team reviews to extend the alias list.

    The historical feed's text is repaired first, as its cleaning does."""
    names = raw.select(F.explode(F.array(*cols)).alias("raw_name")).where(F.col("raw_name").isNotNull())
    counted = names.groupBy("raw_name").agg(F.count(F.lit(1)).alias("occurrences"))
    source = repair_encoding(F.col("raw_name")) if drop_parentheticals else F.col("raw_name")
    cleaned = counted.withColumn("cleaned_name", clean_team_name(source, drop_parentheticals=drop_parentheticals))
    aliased = apply_aliases(cleaned, aliases, "team", ["cleaned_name"])
    return aliased.where(F.col("cleaned_name") != F.col("raw_name")).select(
        F.lit(feed).alias("feed"), "raw_name", "cleaned_name", "occurrences"
    )


def feed_cleaning_report(raw_counts: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per feed: raw rows (match elements for documents), cleaned rows, and cleaned rows
    without a score or date. One aggregate per feed, unioned."""
    parts = []
    for feed, clean in cleaned.items():
        raw_n = raw_counts[feed].agg(F.count(F.lit(1)).alias("raw_rows"))
        clean_n = clean.agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.count_if(F.col("home_result").isNull() | F.col("away_result").isNull()).alias("null_scores"),
            F.count_if(F.col("date").isNull()).alias("null_dates"),
        )
        parts.append(
            raw_n.withColumn("feed", F.lit(feed))
            .join(clean_n.withColumn("feed", F.lit(feed)), "feed")
            .select("feed", "raw_rows", "clean_rows", "null_scores", "null_dates")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "alias_table",
    "apply_aliases",
    "bracket_seed",
    "clean_bracket",
    "clean_detailed",
    "clean_detailed_wide",
    "clean_fixture",
    "clean_historical",
    "feed_cleaning_report",
    "fixture_seed",
    "merge_feeds",
    "name_repairs",
]
