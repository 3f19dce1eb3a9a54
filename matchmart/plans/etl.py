"""The etl profile: from the merged canonical match file to a five-table star.

``etl_rows`` drops bracket placeholders, qualifiers and unscored games and fills missing
names; ``build_etl_star`` numbers the four dimensions and the fact and keys each match to
its dimensions; ``match_final`` is the analytic view with names joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart import vocab
from matchmart.functions import clean_team_name, normalize_round, winner
from matchmart.operators.keys import number_by_unique_key, number_rows_counted
from matchmart.operators.relational import first_per_key, fits_broadcast
from matchmart.plans.feeds import apply_aliases
from matchmart.session import checkpoint_dir

ETL_TABLES = ("team", "city", "stadium", "edition", "match")


def drop_placeholder_teams(df: DataFrame, pattern: str = vocab.PLACEHOLDER_TEAM_PATTERN) -> DataFrame:
    """Drop rows where either team is a bracket placeholder; NULL teams stay."""
    keep = ~F.coalesce(F.col("home_team").rlike(pattern), F.lit(False)) & ~F.coalesce(
        F.col("away_team").rlike(pattern), F.lit(False)
    )
    return df.where(keep)


def drop_qualifiers(df: DataFrame) -> DataFrame:
    """Drop rows whose round contains ``qualification`` in any case; NULL rounds stay."""
    return df.where(~F.coalesce(F.lower(F.col("round")).contains("qualification"), F.lit(False)))


def drop_unscored(df: DataFrame, cols: tuple[str, ...] = ("home_result", "away_result")) -> DataFrame:
    return df.dropna(subset=list(cols))


def fill_unknown(df: DataFrame, cols: tuple[str, ...] = ("home_team", "away_team", "city", "edition")) -> DataFrame:
    return df.fillna("UNKNOWN", subset=list(cols))


def scope_unknown_stadium(df: DataFrame) -> DataFrame:
    """A NULL or ``UNKNOWN`` stadium becomes ``UNKNOWN_<edition>``, one per edition."""
    stadium = F.col("stadium")
    scoped = F.when(stadium.isNull() | (stadium == "UNKNOWN"), F.concat(F.lit("UNKNOWN_"), F.col("edition")))
    return df.withColumn("stadium", scoped.otherwise(stadium))


def etl_rows(matches: DataFrame) -> DataFrame:
    """Filtered and filled etl rows from typed canonical matches (``line_no`` kept)."""
    rows = drop_unscored(drop_qualifiers(drop_placeholder_teams(matches)))
    return scope_unknown_stadium(fill_unknown(rows))


@dataclass(frozen=True)
class EtlStar:
    """The five etl tables plus the filtered rows they were built from."""

    team: DataFrame
    city: DataFrame
    stadium: DataFrame
    edition: DataFrame
    match: DataFrame
    rows: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"team": self.team, "city": self.city, "stadium": self.stadium, "edition": self.edition, "match": self.match}


def dimension_members(rows: DataFrame) -> DataFrame:
    """``kind, name`` for every distinct team (either role), city, stadium and edition.

    One scan emits all five roles; the distinct is combined on the map side.
    """
    members = F.array(
        *[
            F.struct(F.lit(kind).alias("kind"), F.col(col).alias("name"))
            for kind, col in (
                ("team", "home_team"),
                ("team", "away_team"),
                ("city", "city"),
                ("stadium", "stadium"),
                ("edition", "edition"),
            )
        ]
    )
    return rows.select(F.inline(members)).distinct()


def build_dimensions(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Team, city, stadium and edition tables of ``etl_rows``.

    All four are numbered in one pass (1..n per kind, by code point order of the name). The
    stadium's city is the city of its row with the smallest ``line_no``. Only the columns
    that name members are read, and only the members are stored. The tables are marked for
    broadcast when they are small enough.
    """
    members, _ = number_rows_counted(dimension_members(rows), ["name"], "id", group_by=["kind"])
    small = fits_broadcast(members)
    if small:
        members = F.broadcast(members)

    def dim(kind: str, key: str, name: str) -> DataFrame:
        return members.where(F.col("kind") == kind).select(F.col("id").alias(key), F.col("name").alias(name))

    city, stadium_ids = dim("city", "id_city", "city_name"), dim("stadium", "id_stadium", "stadium_name")
    first_city = first_per_key(rows, "stadium", "city", "line_no")
    stadium = (
        stadium_ids.join(first_city, stadium_ids["stadium_name"] == first_city["stadium"], "left")
        .join(city, first_city["city"] == city["city_name"], "left")
        .select("id_stadium", "stadium_name", "id_city")
    )
    if small:
        stadium = F.broadcast(stadium)
    return dim("team", "id_team", "team_name"), city, stadium, dim("edition", "id_edition", "edition_name")


def keyed_matches(numbered: DataFrame, team: DataFrame, stadium: DataFrame, edition: DataFrame) -> DataFrame:
    """The fact: numbered etl rows with the keys of both teams, the stadium and the edition."""
    home = team.select(F.col("id_team").alias("id_home_team"), F.col("team_name").alias("home_team"))
    away = team.select(F.col("id_team").alias("id_away_team"), F.col("team_name").alias("away_team"))
    return (
        numbered.join(home, "home_team", "left")
        .join(away, "away_team", "left")
        .join(stadium.select("id_stadium", F.col("stadium_name").alias("stadium")), "stadium", "left")
        .join(edition.withColumnRenamed("edition_name", "edition"), "edition", "left")
        .select(
            "id_match",
            "date",
            "round",
            "home_result",
            "away_result",
            "result",
            "id_home_team",
            "id_away_team",
            "id_stadium",
            "id_edition",
        )
    )


def build_etl_star(rows: DataFrame) -> EtlStar:
    """Build the etl star from ``etl_rows``.

    The fact is numbered 1..n in ``line_no`` order (``line_no`` is unique), lazily, so queries
    that do not read ``id_match`` never pay for it.
    """
    # The filtered rows are read by several passes below; one reliable checkpoint means the
    # source is scanned and filtered once, and a lost executor recomputes nothing upstream.
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    numbered = number_by_unique_key(rows, "line_no", "id_match")
    team, city, stadium, edition = build_dimensions(rows)

    fact = keyed_matches(numbered, team, stadium, edition)
    return EtlStar(team=team, city=city, stadium=stadium, edition=edition, match=fact, rows=numbered)


def match_final(star: EtlStar) -> DataFrame:
    """The analytic view: each fact row with team names, the stadium's city and the edition.

    Teams and edition are inner joins and stadium and city left joins; every key resolves in
    a star built by ``build_etl_star``, so no row is lost.
    """
    fact = star.match
    home = star.team.select(F.col("id_team").alias("id_home_team"), F.col("team_name").alias("home_team"))
    away = star.team.select(F.col("id_team").alias("id_away_team"), F.col("team_name").alias("away_team"))
    stadium_city = star.stadium.join(star.city, "id_city", "left").select("id_stadium", F.col("city_name").alias("city"))
    edition = star.edition.select("id_edition", F.col("edition_name").alias("edition"))
    return (
        fact.join(home, "id_home_team")
        .join(away, "id_away_team")
        .join(edition, "id_edition")
        .join(stadium_city, "id_stadium", "left")
        .select(
            "id_match",
            "home_team",
            "away_team",
            "home_result",
            "away_result",
            "result",
            "date",
            "round",
            "city",
            "edition",
        )
    )


VIEW_COLUMNS = ("home_team", "away_team", "home_result", "away_result", "result", "date", "round", "city", "edition")


def stadium_matches(rows: DataFrame, *keys: str) -> DataFrame:
    """Matches per stadium (and ``keys``) with the stadium's first city, as ``nb_matches``.

    The matches are counted in the tasks that read them; only one row per group is shuffled.
    """
    first = F.min(F.struct("line_no", "city"))
    counts = rows.groupBy("stadium", *keys).agg(F.count(F.lit(1)).alias("nb_matches"), first.alias("first"))
    if keys:
        cities = counts.groupBy("stadium").agg(F.min("first").alias("first"))
        counts = counts.drop("first").join(cities, "stadium")
    return counts.select("stadium", *keys, F.col("first.city").alias("city"), "nb_matches")


def rows_with_stadium_city(rows: DataFrame) -> DataFrame:
    """Etl rows with ``stadium_city``: the city of the stadium's row with the smallest
    ``line_no``, from one aggregate per stadium joined back by stadium name."""
    first_city = first_per_key(rows, "stadium", "city", "line_no").withColumnRenamed("city", "stadium_city")
    return rows.join(first_city, "stadium", "left")


def view_from_rows(rows: DataFrame, with_ids: bool = False) -> DataFrame:
    """The analytic view (``match_final``) expressed directly over the etl rows.

    Each name the view joins back through a key equals the name on the row itself; only the
    city differs: it is the stadium's first city. So queries that read names, scores and
    rounds need no dimension numbering at all, and ``id_match`` (1..n in line order) is added
    only when asked for. Gives the same rows as ``match_final``.
    """
    source = number_by_unique_key(rows, "line_no", "id_match") if with_ids else rows
    joined = rows_with_stadium_city(source)
    cols = [F.col("stadium_city").alias("city") if c == "city" else F.col(c) for c in VIEW_COLUMNS]
    return joined.select(*(["id_match"] if with_ids else []), *cols)


def harmonize_matches(matches: DataFrame, aliases: DataFrame) -> DataFrame:
    """Apply team cleaning, round normalisation and winner recomputation to typed canonical
    matches, as the historical feed receives them. Other columns pass unchanged."""
    cleaned = matches.withColumns(
        {
            "home_team": clean_team_name(F.col("home_team")),
            "away_team": clean_team_name(F.col("away_team")),
            "round": normalize_round(F.col("round")),
        }
    )
    aliased = apply_aliases(cleaned, aliases, "team", ["home_team", "away_team"])
    out = aliased.withColumn(
        "result", winner(F.col("home_result"), F.col("away_result"), F.col("home_team"), F.col("away_team"))
    )
    return out.select(*matches.columns)
