"""Faulty lines of the merged match file, and matches that it records more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from matchmart import vocab
from matchmart.functions import winner
from matchmart.operators.relational import bounded_broadcast
from matchmart.plans import etl
from matchmart.session import checkpoint_dir
from matchmart.sources.tables import typed_merged_matches

#: No edition was played before this date.
FIRST_DATE = "1900-01-01"

#: What is shown of a repeated match.
RECORD = ("line_no", "edition", "round", "date", "home_team", "away_team", "home_result", "away_result")


def _with_faults(raw: DataFrame) -> DataFrame:
    """The lines of the merged file as ``original`` with the ``faults`` of each, in one pass."""
    typed = typed_merged_matches(raw.withColumn("original", F.struct(*raw.columns)))
    home, away = (F.coalesce(F.col(team), F.lit("UNKNOWN")) for team in ("home_team", "away_team"))
    home_goals, away_goals = F.col("home_result"), F.col("away_result")
    faults = {
        "placeholder_team": home.rlike(vocab.PLACEHOLDER_TEAM_PATTERN) | away.rlike(vocab.PLACEHOLDER_TEAM_PATTERN),
        "missing_score": home_goals.isNull() | away_goals.isNull(),
        "negative_score": F.coalesce(F.least(home_goals, away_goals) < 0, F.lit(False)),
        "self_match": home == away,
        "wrong_result": (home_goals + away_goals).isNotNull()
        & ~F.col("result").eqNullSafe(winner(home_goals, away_goals, home, away)),
        "missing_date": F.col("date").isNull(),
        "early_date": F.col("date") < F.lit(FIRST_DATE).cast("timestamp_ntz"),
    }
    qualifier = F.coalesce(F.lower(F.col("round")).contains("qualification"), F.lit(False))
    found = F.array_compact(F.array(*[F.when(fault & ~qualifier, F.lit(name)) for name, fault in faults.items()]))
    return typed.select("original", found.alias("faults"))


def split_faulty(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged file's sound lines and its faulty ones, both in their original form.

    Qualifiers never enter the star, so they count as sound whatever they hold.
    """
    judged = _with_faults(raw)
    return tuple(judged.where(rows).select("original.*") for rows in (F.size("faults") == 0, F.size("faults") > 0))


def line_faults(raw: DataFrame) -> DataFrame:
    """One row per faulty line and ``reason``, with the line's original text.

    Every line is judged by itself: a bracket placeholder as a team, missing or negative scores, a
    team that plays itself, a result that contradicts the scores, no usable date or one before 1900.
    """
    rows = _with_faults(raw).select("original", F.explode("faults").alias("reason"))
    return rows.select("original.line_no", "reason", *[f"original.{name}" for name in vocab.CANONICAL_COLUMNS])


def duplicate_matches(matches: DataFrame) -> DataFrame:
    """Matches recorded more than once, one row per record, with the first record's line.

    ``matches`` are harmonised rows of the merged file. Two records mean the same match if edition,
    round, teams and each team's goals agree and their days are at most one apart; sides may be
    swapped. Records linked by others belong together, too. Most pairings occur once, so their hashes
    alone are counted first, and only records whose hash occurs again are searched. Records of one day are
    combined before the shuffle, so the search orders only the days of a pairing, however often it is repeated.
    """
    scored = etl.drop_unscored(etl.drop_qualifiers(etl.drop_placeholder_teams(matches)))
    complete = scored.dropna(subset=["home_team", "away_team", "edition", "round", "date"]).where("home_team != away_team")
    sides = [F.struct(F.col(f"{side}_team").alias("team"), F.col(f"{side}_result").alias("goals")) for side in ("home", "away")]
    stage = F.when(F.col("round").startswith("Matchday"), F.lit("group_stage")).otherwise(F.col("round"))
    fields = {"edition": F.col("edition"), "stage": stage, "one": F.least(*sides), "other": F.greatest(*sides)}
    pairing = F.struct(*[c.alias(name) for name, c in fields.items()])

    # The search reads its input several times, so each step's few rows are stored.
    checkpoint_dir(matches.sparkSession)
    hashed = complete.select(*RECORD, F.xxhash64(pairing).alias("hash"))
    again = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash").checkpoint()
    candidates = hashed.join(bounded_broadcast(again), "hash", "left_semi").select(*RECORD).checkpoint()
    rows = candidates.withColumns({"pairing": pairing, "day": F.to_date("date")})

    days = rows.groupBy("pairing", "day").agg(F.min("line_no").alias("line"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("pairing").orderBy("day")
    apart = F.coalesce((F.date_diff("day", F.lag("day").over(in_order)) > 1).cast("int"), F.lit(0))
    matched = days.withColumn("apart", apart).withColumn("match", F.sum("apart").over(in_order))
    whole = Window.partitionBy("pairing", "match")
    repeated = (
        matched.withColumns({"first_line_no": F.min("line").over(whole), "records": F.sum("n").over(whole)})
        .where("records > 1")
        .select("pairing", "day", "first_line_no", "records")
        .checkpoint()
    )
    return rows.join(bounded_broadcast(repeated), ["pairing", "day"]).select("line_no", "first_line_no", "records", *RECORD[1:])
