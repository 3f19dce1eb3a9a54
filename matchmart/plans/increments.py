"""Growing and correcting a stored etl star, and comparing two of its versions.

A star that can grow is published with one more table, ``match_line``: the line of the merged file
that each match came from. It tells which rows are already loaded. New members and matches continue
the numbering, so stored rows are neither read again nor rewritten; only names and the highest ids are.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.operators.keys import number_by_unique_key, number_rows
from matchmart.operators.relational import bounded_broadcast, first_per_key
from matchmart.plans import etl
from matchmart.session import checkpoint_dir
from matchmart.sources.publish import latest_version, publish_tables, read_published

#: Dimensions with their key and name columns.
_DIMENSIONS = {kind: (f"id_{kind}", f"{kind}_name") for kind in ("team", "city", "stadium", "edition")}


def publish_growing_star(star: etl.EtlStar, root: str) -> str:
    """Publish the five tables together with the lines that the matches came from."""
    return publish_tables({**star.tables(), "match_line": star.rows.select("line_no", "id_match")}, root)


def new_members(stored: Mapping[str, DataFrame], rows: DataFrame) -> dict[str, DataFrame]:
    """Dimension rows for the names in ``rows`` that the stored dimensions lack.

    They continue the stored ids, in code point order of name; a new stadium takes the city of
    its first row by ``line_no``.
    """
    names = [stored[kind].select(F.lit(kind).alias("kind"), F.col(name).alias("name")) for kind, (_, name) in _DIMENSIONS.items()]
    known = names[0].unionByName(names[1]).unionByName(names[2]).unionByName(names[3])
    numbered = number_rows(etl.dimension_members(rows).join(known, ["kind", "name"], "left_anti"), ["name"], "id", group_by=["kind"])

    def members(kind: str) -> DataFrame:
        key, name = _DIMENSIONS[kind]
        last = stored[kind].agg(F.max(key)).first()[0] or 0
        return numbered.where(F.col("kind") == kind).select((F.col("id") + last).alias(key), F.col("name").alias(name))

    added = {kind: members(kind) for kind in _DIMENSIONS}
    cities = stored["city"].unionByName(added["city"]).withColumnRenamed("city_name", "city")
    first_city = first_per_key(rows, "stadium", "city", "line_no").join(cities, "city", "left")
    placed = added["stadium"].join(first_city, F.col("stadium_name") == F.col("stadium"), "left")
    return {**added, "stadium": placed.select("id_stadium", "stadium_name", "id_city")}


def load_matches(spark: SparkSession, rows: DataFrame, root: str) -> str:
    """Add those of the etl ``rows`` to the newest version under ``root`` that it does not hold yet.

    Rows are recognised by ``line_no``. The new version shares the stored files and is committed last,
    so a failed load leaves all tables as they were. Returns the version id, which stays the same if
    nothing is new.
    """
    version = latest_version(spark, root)
    stored = read_published(spark, root, version)
    checkpoint_dir(spark)
    rows = rows.join(stored["match_line"], "line_no", "left_anti").checkpoint(eager=True)
    if rows.isEmpty():
        return version
    added = new_members(stored, rows)
    last = stored["match"].agg(F.max("id_match")).first()[0] or 0
    numbered = number_by_unique_key(rows, "line_no", "id_match").withColumn("id_match", F.col("id_match") + last)
    dimensions = {kind: bounded_broadcast(stored[kind].unionByName(added[kind])) for kind in ("team", "stadium", "edition")}
    match = etl.keyed_matches(numbered, **dimensions)
    return publish_tables({**added, "match": match, "match_line": numbered.select("line_no", "id_match")}, root, extends=version)


def correct_matches(spark: SparkSession, corrections: DataFrame, root: str) -> str:
    """Put corrected lines of the merged file in place of the stored matches of the same ``line_no``.

    ``corrections`` are typed canonical rows before filtering. A corrected match keeps its id; one
    whose correction the etl filters drop goes; lines not stored yet get the next ids. Members keep
    their ids, used or not. The matches of other lines are copied as they are. All tables become one
    new version, committed last, so a failed run leaves the earlier one in place. Returns its id.
    """
    stored = read_published(spark, root)
    checkpoint_dir(spark)
    corrections = corrections.join(stored["match_line"], "line_no", "left").checkpoint(eager=True)
    rows = etl.etl_rows(corrections)
    added = new_members(stored, rows)
    last = stored["match"].agg(F.max("id_match")).first()[0] or 0
    fresh = number_by_unique_key(rows.where("id_match is null").drop("id_match"), "line_no", "id_match")
    fresh = fresh.withColumn("id_match", F.col("id_match") + last)
    numbered = rows.where("id_match is not null").unionByName(fresh)
    tables = {kind: stored[kind].unionByName(added[kind]) for kind in _DIMENSIONS}
    corrected = etl.keyed_matches(numbered, *[bounded_broadcast(tables[kind]) for kind in ("team", "stadium", "edition")])
    replaced = bounded_broadcast(corrections.where("id_match is not null").select("id_match"))
    for name, now in (("match", corrected), ("match_line", numbered.select("line_no", "id_match"))):
        tables[name] = stored[name].join(replaced, "id_match", "left_anti").select(*now.columns).unionByName(now)
    return publish_tables(tables, root)


CONTENT = ("home_team", "away_team", "home_result", "away_result", "result", "date", "round", "city", "stadium", "edition")


def named_matches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The matches of a stored etl star with names in place of all ids; ``city`` is the stadium's city."""
    team = tables["team"]
    home = team.select(F.col("id_team").alias("id_home_team"), F.col("team_name").alias("home_team"))
    away = team.select(F.col("id_team").alias("id_away_team"), F.col("team_name").alias("away_team"))
    stadium = tables["stadium"].join(tables["city"], "id_city", "left")
    stadium = stadium.select("id_stadium", F.col("stadium_name").alias("stadium"), F.col("city_name").alias("city"))
    edition = tables["edition"].withColumnRenamed("edition_name", "edition")
    named = tables["match"].join(home, "id_home_team", "left").join(away, "id_away_team", "left")
    return named.join(stadium, "id_stadium", "left").join(edition, "id_edition", "left").select(*CONTENT)


def compare_versions(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct matches that two versions of a star hold in different numbers, with both counts.

    Matches compare by content, so renumbered ids change nothing. One grouping counts both
    versions; equal matches are combined in the tasks that read them.
    """
    count = lambda side, n: F.lit(n if side else 0).cast("bigint")
    sides = [named_matches(tables).select("*", count(i == 0, 1).alias("old"), count(i == 1, 1).alias("new")) for i, tables in enumerate((old, new))]
    counts = sides[0].unionByName(sides[1]).groupBy(*CONTENT).agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count"))
    return counts.where("old_count != new_count")
