"""The mart profile: four typed feeds staged to one layout, then a five-table star.

Staging keeps raw spellings (trimmed, first parenthetical removed), labels historical rounds,
takes the city from the ground's last comma field and keys stadiums by (name, city).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmart.functions import (
    edition_host,
    edition_year,
    ground_city,
    ground_stadium,
    kickoff,
    label_round,
    outcome,
    remove_parentheticals,
    remove_trailing_dots,
    score_parts,
    trim_space,
)
from matchmart.operators.keys import number_rows
from matchmart.operators.relational import bounded_broadcast, fits_broadcast, keep_first_per_key
from matchmart.session import checkpoint_dir

MART_TABLES = ("dim_team", "dim_city", "dim_stadium", "dim_edition", "fct_match")

STAGED_COLUMNS = (
    "home_team",
    "away_team",
    "home_result",
    "away_result",
    "match_date",
    "round",
    "stadium_name",
    "city_name",
    "edition_year",
    "edition_name",
)


def _historical_finals(history: DataFrame) -> DataFrame:
    """Historical rows of the finals before 2014 (a NULL year or round drops the row)."""
    return history.where((F.col("year") < 2014) & ~F.col("round").startswith("PRELIMINARY"))


def _historical_layout(history: DataFrame) -> DataFrame:
    venue = remove_trailing_dots(trim_space(F.col("venue"), "mart"))
    home_goals, away_goals = score_parts(F.col("score"), "mart")
    return history.select(
        trim_space(remove_parentheticals(F.col("team1"), "mart"), "mart").alias("home_team"),
        trim_space(remove_parentheticals(F.col("team2"), "mart"), "mart").alias("away_team"),
        home_goals.alias("home_result"),
        away_goals.alias("away_result"),
        F.concat(F.col("year").cast("string"), F.lit("-01-01")).try_cast("date").alias("match_date"),
        label_round(F.col("round")).alias("round"),
        venue.alias("stadium_name"),
        venue.alias("city_name"),
        F.col("year").alias("edition_year"),
        edition_host(F.col("edition")).alias("edition_name"),
        F.col("score"),
        F.col("url"),
    )


def stage_historical(history: DataFrame, for_dimensions: bool = False) -> DataFrame:
    """Historical feed in the staged layout.

    For the fact, unplayed games (score ``xxx``) are dropped and one row is kept per
    (home_team, away_team, year, score), the one with the smallest url. Dimensions read the
    rows before both steps.
    """
    rows = _historical_layout(_historical_finals(history))
    if for_dimensions:
        return rows.select(*STAGED_COLUMNS)
    played = rows.where(F.col("score") != "xxx")
    kept = keep_first_per_key(played, ["home_team", "away_team", "edition_year", "score"], [F.col("url")])
    return kept.select(*STAGED_COLUMNS)


def stage_detailed(detail: DataFrame) -> DataFrame:
    """Detailed feed in the staged layout: rows with home goals, one per match id."""
    rows = detail.where(F.col("home_team_goals").isNotNull()).select(
        F.col("match_id"),
        trim_space(F.col("home_team_name"), "mart").alias("home_team"),
        trim_space(F.col("away_team_name"), "mart").alias("away_team"),
        F.col("home_team_goals").alias("home_result"),
        F.col("away_team_goals").alias("away_result"),
        kickoff(F.col("datetime"), "mart").alias("match_date"),
        trim_space(F.col("stage"), "mart").alias("round"),
        trim_space(F.col("stadium"), "mart").alias("stadium_name"),
        trim_space(F.col("city"), "mart").alias("city_name"),
        edition_year(F.col("edition")).alias("edition_year"),
        edition_host(F.col("edition")).alias("edition_name"),
    )
    return keep_first_per_key(rows, ["match_id"], []).select(*STAGED_COLUMNS)


def stage_flat(flat: DataFrame) -> DataFrame:
    """A flat seed (``Stadium, City`` ground) in the staged layout; the group, when the seed
    has one and it is set, is the round."""
    round_col = F.coalesce(F.col("group"), F.col("round")) if "group" in flat.columns else F.col("round")
    return flat.select(
        trim_space(F.col("team1"), "mart").alias("home_team"),
        trim_space(F.col("team2"), "mart").alias("away_team"),
        F.col("home_result"),
        F.col("away_result"),
        F.col("date").alias("match_date"),
        round_col.alias("round"),
        ground_stadium(F.col("ground"), "mart").alias("stadium_name"),
        ground_city(F.col("ground"), "mart").alias("city_name"),
        edition_year(F.col("edition")).alias("edition_year"),
        edition_host(F.col("edition")).alias("edition_name"),
    )


@dataclass(frozen=True)
class MartFeeds:
    """The four typed feeds of the mart. The staged forms are built once per instance, so the
    dimensions and the fact share one plan of each."""

    history: DataFrame
    detail: DataFrame
    bracket_flat: DataFrame
    fixture_flat: DataFrame

    @cached_property
    def staged_others(self) -> DataFrame:
        """The detailed feed and the two flat seeds, staged."""
        return (
            stage_detailed(self.detail)
            .unionByName(stage_flat(self.bracket_flat))
            .unionByName(stage_flat(self.fixture_flat))
        )


def staged_matches(feeds: MartFeeds) -> DataFrame:
    """Union of the four staged feeds, as the fact receives them."""
    return stage_historical(feeds.history).unionByName(feeds.staged_others)


def staged_for_dimensions(feeds: MartFeeds) -> DataFrame:
    """Staged rows that feed the dimensions: historical rows before the score filter and the
    deduplication, the other feeds as staged."""
    return stage_historical(feeds.history, for_dimensions=True).unionByName(feeds.staged_others)


def _present(c: str) -> F.Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def _member(kind: str, k1, k2=None, year=None) -> F.Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        k1.alias("k1"),
        (k2 if k2 is not None else F.lit(None).cast("string")).alias("k2"),
        (year if year is not None else F.lit(None).cast("int")).alias("year"),
    )


def edition_rows(feeds: MartFeeds) -> DataFrame:
    """``year, edition_name`` of every edition row: historical finals before 2014 with an
    edition (year from the year column) and the other feeds (year from the edition's first
    four characters). Repeats are kept."""
    hist = _historical_finals(feeds.history).where(F.col("edition").isNotNull()).select(
        F.col("year").alias("year"), edition_host(F.col("edition")).alias("edition_name")
    )
    editions = hist
    for f in (feeds.detail, feeds.bracket_flat, feeds.fixture_flat):
        editions = editions.unionByName(
            f.select(edition_year(F.col("edition")).alias("year"), edition_host(F.col("edition")).alias("edition_name"))
        )
    return editions


def _edition_members(feeds: MartFeeds) -> DataFrame:
    # Years as text that sorts like the numbers: offset into the non-negative range, padded.
    year_key = F.lpad((F.col("year").cast("long") + F.lit(2**31)).cast("string"), 10, "0")
    return edition_rows(feeds).select(
        F.inline(F.array(_member("edition", year_key, F.col("edition_name"), F.col("year"))))
    )


def mart_dimensions(feeds: MartFeeds) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Team, city, stadium and edition dimensions, numbered together in one pass.

    Members are (kind, first key, second key): names for teams and cities, (stadium, city)
    pairs for stadiums, (year, host) for editions. Each kind is numbered 1..n by its keys in
    code point order, NULLs last. NULL and empty names are left out, except in editions.
    Returns (team, city, stadium with its city name, edition).
    """
    staged = staged_for_dimensions(feeds)
    named = staged.select(
        F.inline(
            F.array(
                _member("team", F.col("home_team")),
                _member("team", F.col("away_team")),
                _member("city", F.col("city_name")),
                _member("stadium", F.col("stadium_name"), F.col("city_name")),
            )
        )
    ).where(_present("k1"))
    members = named.unionByName(_edition_members(feeds)).distinct()
    numbered = number_rows(
        members, [F.col("k1").asc_nulls_last(), F.col("k2").asc_nulls_last()], "id", group_by=["kind"]
    )
    small = fits_broadcast(numbered)
    if small:
        numbered = F.broadcast(numbered)

    def kind(k: str) -> DataFrame:
        return numbered.where(F.col("kind") == k)

    team = kind("team").select(F.col("id").alias("id_team"), F.col("k1").alias("team_name"))
    city = kind("city").select(F.col("id").alias("id_city"), F.col("k1").alias("city_name"))
    stadium = (
        kind("stadium")
        .select(F.col("id").alias("id_stadium"), F.col("k1").alias("stadium_name"), F.col("k2").alias("city_name"))
        .join(city, "city_name", "left")
        .select("id_stadium", "stadium_name", "id_city", "city_name")
    )
    edition = kind("edition").select(F.col("id").alias("id_edition"), F.col("k2").alias("edition_name"), "year")
    if small:
        stadium = F.broadcast(stadium)
    return team, city, stadium, edition


@dataclass(frozen=True)
class MartStar:
    dim_team: DataFrame
    dim_city: DataFrame
    dim_stadium: DataFrame
    dim_edition: DataFrame
    fct_match: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_team": self.dim_team,
            "dim_city": self.dim_city,
            "dim_stadium": self.dim_stadium.select("id_stadium", "stadium_name", "id_city"),
            "dim_edition": self.dim_edition,
            "fct_match": self.fct_match,
        }


def keyed_matches(staged: DataFrame, team: DataFrame, stadium: DataFrame, edition: DataFrame) -> DataFrame:
    """Staged matches with their outcome and four dimension keys (NULL when a name has no
    member); the stadium is matched on (name, city), NULL-safe."""
    home = team.select(F.col("id_team").alias("id_home_team"), F.col("team_name").alias("_home"))
    away = team.select(F.col("id_team").alias("id_away_team"), F.col("team_name").alias("_away"))
    st = stadium.select("id_stadium", F.col("stadium_name").alias("_sn"), F.col("city_name").alias("_cn"))
    ed = edition.select("id_edition", F.col("year").alias("_ey"), F.col("edition_name").alias("_en"))
    return (
        staged.withColumn("result", outcome(F.col("home_result"), F.col("away_result")))
        .join(home, F.col("home_team") == F.col("_home"), "left")
        .join(away, F.col("away_team") == F.col("_away"), "left")
        .join(st, (F.col("stadium_name") == F.col("_sn")) & F.col("city_name").eqNullSafe(F.col("_cn")), "left")
        .join(ed, (F.col("edition_year") == F.col("_ey")) & (F.col("edition_name") == F.col("_en")), "left")
        .drop("_home", "_away", "_sn", "_cn", "_ey", "_en")
    )


def number_matches(keyed: DataFrame) -> DataFrame:
    """Fact rows numbered by edition year, then date (NULL last), then home team, away team,
    round and stadium; rows equal in every fact column are interchangeable."""
    order = [
        F.col(c).asc_nulls_last()
        for c in (
            "edition_year",
            "match_date",
            "home_team",
            "away_team",
            "round",
            "id_stadium",
            "home_result",
            "away_result",
            "id_home_team",
            "id_away_team",
            "id_edition",
        )
    ]
    return _fact(number_rows(keyed, order, "id_match", split_ties=True, keep=_FACT), ["id_match"])


_FACT = (
    "match_date",
    "round",
    "home_result",
    "away_result",
    "result",
    "id_home_team",
    "id_away_team",
    "id_stadium",
    "id_edition",
)


def _fact(keyed: DataFrame, first: Sequence[str] = ()) -> DataFrame:
    return keyed.select(*first, *_FACT).withColumnRenamed("match_date", "date")


def build_mart_star(feeds: MartFeeds, with_ids: bool = True) -> MartStar:
    """Build the five mart tables from the four typed feeds.

    Without ``with_ids`` the fact has no ``id_match`` and is neither sorted nor stored."""
    # The historical feed, the largest, is read by several passes (dimension sampling and
    # numbering, the fact); one reliable checkpoint of its finals scans and filters it once.
    # The other feeds are plain column-pruned scans, cheaper to repeat than to copy.
    checkpoint_dir(feeds.history.sparkSession)
    feeds = MartFeeds(
        history=_historical_finals(feeds.history).checkpoint(eager=True),
        detail=feeds.detail,
        bracket_flat=feeds.bracket_flat,
        fixture_flat=feeds.fixture_flat,
    )
    team, city, stadium, edition = mart_dimensions(feeds)
    keyed = keyed_matches(staged_matches(feeds), team, stadium, edition)
    fact = number_matches(keyed) if with_ids else _fact(keyed)
    return MartStar(dim_team=team, dim_city=city, dim_stadium=stadium, dim_edition=edition, fct_match=fact)


def match_wide(star: MartStar) -> DataFrame:
    """The mart analytic view: fact rows inner-joined to both teams, the stadium, the stadium's
    city and the edition, with total goals (NULL if a score is NULL)."""
    fact = star.fct_match
    home = star.dim_team.select(F.col("id_team").alias("id_home_team"), F.col("team_name").alias("home_team"))
    away = star.dim_team.select(F.col("id_team").alias("id_away_team"), F.col("team_name").alias("away_team"))
    stadium = star.dim_stadium.select("id_stadium", "stadium_name", F.col("id_city").alias("_stadium_city"))
    city = star.dim_city.select(F.col("id_city").alias("_stadium_city"), F.col("city_name"))
    edition = star.dim_edition.select(
        "id_edition", F.col("year").alias("edition_year"), F.col("edition_name")
    )
    return (
        fact.join(home, "id_home_team")
        .join(away, "id_away_team")
        .join(stadium, "id_stadium")
        .join(city, "_stadium_city")
        .join(edition, "id_edition")
        .select(
            "id_match",
            "date",
            "round",
            "home_team",
            "away_team",
            "home_result",
            "away_result",
            "result",
            "stadium_name",
            "city_name",
            "edition_year",
            "edition_name",
            (F.col("home_result") + F.col("away_result")).alias("total_goals"),
        )
    )


def wide_from_staged(feeds: MartFeeds) -> DataFrame:
    """The mart analytic view without ``id_match``, expressed over the staged matches.

    A staged match keeps its row in ``match_wide`` exactly when every key resolves: both team
    names and the stadium and city names are present (every present name and pair is a
    dimension member), and its (year, host) edition is one of the edition rows. Every name the
    view joins back equals the staged name, so queries that read names, scores and rounds need
    no dimension numbering. Gives the same rows as ``match_wide`` without its first column.
    """
    editions = edition_rows(feeds).where(F.col("year").isNotNull() & F.col("edition_name").isNotNull()).distinct()
    staged = staged_matches(feeds).where(
        _present("home_team") & _present("away_team") & _present("stadium_name") & _present("city_name")
    )
    editions = bounded_broadcast(editions)
    kept = staged.join(
        editions,
        (F.col("edition_year") == F.col("year")) & (staged["edition_name"] == editions["edition_name"]),
        "left_semi",
    )
    return kept.select(
        F.col("match_date").alias("date"),
        "round",
        "home_team",
        "away_team",
        "home_result",
        "away_result",
        outcome(F.col("home_result"), F.col("away_result")).alias("result"),
        "stadium_name",
        "city_name",
        "edition_year",
        "edition_name",
        (F.col("home_result") + F.col("away_result")).alias("total_goals"),
    )
