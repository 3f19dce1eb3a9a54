"""Questions about team names over all feeds: missing aliases, and the region a team comes from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.functions import clean_team_name, fold_to_ascii, repair_encoding
from matchmart.operators.relational import bounded_broadcast, most_frequent_per_key
from matchmart.plans.feeds import apply_aliases
from matchmart.session import checkpoint_dir

_QUALIFIER = "PRELIMINARY-"


def reduced_name(name: Column) -> Column:
    """A name in ASCII and lower case with only its letters and digits."""
    return F.regexp_replace(F.lower(fold_to_ascii(name)), r"[^\p{L}\p{Nd}]", "")


def suggest_aliases(matches: DataFrame, least_length: int = 6) -> DataFrame:
    """Pairs of team names that probably mean the same team, with how often each appears.

    Two names pair when their reduced forms are equal (``edits`` 0), or have ``least_length``
    characters each and differ by one inserted, deleted or replaced character (``edits`` 1). Such forms
    share a variant with at most one character deleted, so they meet in a join on variants
    instead of a comparison of all pairs.
    """
    names = matches.select(F.explode(F.array("home_team", "away_team")).alias("name")).where("name is not null")
    checkpoint_dir(matches.sparkSession)
    # Stored, as several steps below read the counts and would each clean the feeds again. Names are
    # reduced after that: Spark would move the filter on forms before the count, to every single row.
    counts = names.groupBy("name").agg(F.count(F.lit(1)).alias("count")).checkpoint()
    counted = counts.withColumn("form", reduced_name(F.col("name"))).where("form != ''")

    forms = counted.select("form").distinct()
    shorter = F.expr("transform(sequence(1, length(form)), i -> concat(left(form, i - 1), substring(form, i + 1)))")
    variants = forms.where(F.length("form") >= least_length).select(
        "form", F.explode(F.array_distinct(F.concat(F.array("form"), shorter))).alias("variant")
    )
    other = variants.select(F.col("form").alias("other"), "variant")
    near = variants.join(other, "variant").where("form < other").select("form", "other").distinct()
    near = near.where(F.levenshtein("form", "other") == 1)

    a = counted.select(F.col("name").alias("a"), F.col("count").alias("n_a"), "form")
    b = counted.select(F.col("name").alias("b"), F.col("count").alias("n_b"), F.col("form").alias("other"))
    equal = a.join(b, F.col("form") == F.col("other")).where("a < b").withColumn("edits", F.lit(0))
    edited = a.join(near, "form").join(b, "other").withColumn("edits", F.lit(1))
    pairs = equal.select("a", "b", "edits", "n_a", "n_b").unionByName(edited.select("a", "b", "edits", "n_a", "n_b"))
    first = F.col("a") < F.col("b")
    return pairs.select(
        F.least("a", "b").alias("name_a"),
        F.greatest("a", "b").alias("name_b"),
        "edits",
        F.when(first, F.col("n_a")).otherwise(F.col("n_b")).alias("count_a"),
        F.when(first, F.col("n_b")).otherwise(F.col("n_a")).alias("count_b"),
    )


def team_regions(history: DataFrame, aliases: DataFrame) -> DataFrame:
    """``team, region``: the region that a team's qualifiers name most often, ties to the smallest.

    Names are cleaned as the historical feed's; whole-row repeats count once.
    """
    qualifiers = history.dropDuplicates().where(F.col("round").startswith(_QUALIFIER))
    cleaned = qualifiers.select(
        F.substring("round", len(_QUALIFIER) + 1, 2**31 - 1).alias("region"),
        *[clean_team_name(repair_encoding(F.col(c)), drop_parentheticals=True).alias(c) for c in ("team1", "team2")],
    )
    teams = apply_aliases(cleaned, aliases, "team", ["team1", "team2"])
    sides = teams.select("region", F.explode(F.array("team1", "team2")).alias("team")).where("team is not null")
    return most_frequent_per_key(sides, "team", "region")


def results_by_region(matches: DataFrame, regions: DataFrame) -> DataFrame:
    """Played, won, drawn and lost matches and goals of each region's teams, per edition.

    Reads scored matches of final tournaments. Every match counts once for either side; teams
    without a region form the region ``UNKNOWN``.
    """
    stage = F.lower("round")
    finals = ~F.coalesce(stage.contains("qualification") | stage.startswith("preliminary"), F.lit(False))
    scored = matches.where(finals & F.col("home_result").isNotNull() & F.col("away_result").isNotNull())
    side = lambda own, other: F.struct(F.col(f"{own}_team").alias("team"), F.col(f"{own}_result").alias("gf"), F.col(f"{other}_result").alias("ga"))
    sides = scored.select("edition", F.inline(F.array(side("home", "away"), side("away", "home"))))
    # Added up per team first, so that only one row per edition and team is joined.
    sums = {
        "played": F.count(F.lit(1)),
        "wins": F.count_if(F.col("gf") > F.col("ga")),
        "draws": F.count_if(F.col("gf") == F.col("ga")),
        "losses": F.count_if(F.col("gf") < F.col("ga")),
        "goals_for": F.sum("gf"),
        "goals_against": F.sum("ga"),
    }
    teams = sides.groupBy("edition", "team").agg(*[value.alias(name) for name, value in sums.items()])
    placed = teams.join(bounded_broadcast(regions), "team", "left").withColumn("region", F.coalesce("region", F.lit("UNKNOWN")))
    return placed.groupBy("edition", "region").agg(*[F.sum(name).alias(name) for name in sums])
