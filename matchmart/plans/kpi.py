"""KPI queries over the two analytic views.

Functions taking ``view`` read the etl view (``etl.match_final``); functions taking ``wide``
read the mart view (``mart.match_wide``). Limits, thresholds and years are parameters.
Every top-k has a total tiebreak, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchmart.functions.values import ratio_half_up, round_scaled_half_even, winner
from matchmart.operators.relational import pivot_counts, share_of_total, top_k, value_counts


def _goals() -> F.Column:
    return F.col("home_result") + F.col("away_result")


def matches_per_edition(view: DataFrame) -> DataFrame:
    return value_counts(view, ["edition"], "nb_matches")


def goals_per_edition(view: DataFrame) -> DataFrame:
    return view.groupBy("edition").agg(F.sum(_goals()).cast("bigint").alias("total_goals"))


def avg_goals_per_edition(view: DataFrame) -> DataFrame:
    """Average goals per match, two places, halves away from zero, computed exactly."""
    agg = view.groupBy("edition").agg(F.sum(_goals()).alias("_goals"), F.count(F.lit(1)).alias("_n"))
    return agg.select("edition", ratio_half_up(F.col("_goals"), F.col("_n"), 2).alias("avg_goals_per_match"))


def result_distribution(view: DataFrame) -> DataFrame:
    """Matches and share (percent, two places) per result value, largest first."""
    counts = value_counts(view, ["result"], "nb_matches")
    return share_of_total(counts, "nb_matches", "pct").orderBy(F.col("nb_matches").desc(), F.col("result").asc_nulls_last())


def result_distribution_bucketed(view: DataFrame, threshold: float = 2.0, label: str = "Autres") -> DataFrame:
    """``result_distribution`` with the rows under ``threshold`` percent folded into one
    ``label`` row that sums their counts and their already rounded percentages."""
    dist = result_distribution(view)
    small = F.col("pct") < F.lit(threshold)
    big = dist.where(~small)
    folded = dist.where(small).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("nb_matches").cast("bigint").alias("nb_matches"),
        F.sum(F.col("pct").cast("decimal(20,2)")).cast("double").alias("pct"),
    )
    folded = folded.where(F.col("_rows") > 0).select(F.lit(label).alias("result"), "nb_matches", "pct")
    return big.unionByName(folded)


def top_winners(view: DataFrame, k: int = 10) -> DataFrame:
    wins = value_counts(view.where(F.col("result") != "draw"), [F.col("result").alias("winning_team")], "wins")
    return top_k(wins, [F.col("wins").desc(), F.col("winning_team").asc()], k)


def matches_per_city(view: DataFrame, k: int | None = None) -> DataFrame:
    counts = value_counts(view, ["city"], "nb_matches")
    ordered = [F.col("nb_matches").desc(), F.col("city").asc_nulls_last()]
    return top_k(counts, ordered, k) if k is not None else counts.orderBy(*ordered)


def matches_per_stadium(fact: DataFrame, stadium: DataFrame, city: DataFrame, k: int = 10) -> DataFrame:
    """Matches per (stadium, stadium's city): inner join to the stadium, left join to its city."""
    joined = fact.select("id_stadium").join(stadium, "id_stadium").join(city, "id_city", "left")
    return matches_per_stadium_named(joined, k)


def matches_per_stadium_named(pairs: DataFrame, k: int = 10) -> DataFrame:
    """``matches_per_stadium`` over rows that already carry ``stadium_name, city_name``."""
    return largest_stadiums(value_counts(pairs, ["stadium_name", "city_name"], "nb_matches"), k)


def largest_stadiums(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``stadium_name, city_name, nb_matches`` with the most matches."""
    return top_k(
        counts,
        [F.col("nb_matches").desc(), F.col("stadium_name").asc_nulls_last(), F.col("city_name").asc_nulls_last()],
        k,
    )


def frequent_scores(view: DataFrame, k: int = 10) -> DataFrame:
    score = F.concat(F.col("home_result").cast("string"), F.lit("-"), F.col("away_result").cast("string"))
    counts = value_counts(view, [score.alias("score")], "occurrences")
    return top_k(counts, [F.col("occurrences").desc(), F.col("score").asc_nulls_last()], k)


def highest_scoring_matches(view: DataFrame, k: int = 10) -> DataFrame:
    rows = view.select(
        "id_match", "home_team", "away_team", "edition", "date", "home_result", "away_result", _goals().alias("total_goals")
    )
    return top_k(rows, [F.col("total_goals").desc_nulls_last(), F.col("id_match").asc()], k)


def matches_per_round(view: DataFrame) -> DataFrame:
    """Matches per round, rounds equal ignoring case and accents counted together under their
    greatest spelling by code point."""
    # Exact spellings are counted first, so only those few are compared by collation.
    spellings = value_counts(view, ["round"], "spelled")
    grouped = spellings.groupBy(F.collate(F.col("round"), "UNICODE_CI_AI").alias("_round_key")).agg(
        F.max(F.collate(F.col("round"), "UTF8_BINARY")).alias("round"), F.sum("spelled").alias("nb_matches")
    )
    return grouped.select("round", "nb_matches").orderBy(F.col("nb_matches").desc(), F.col("round").asc_nulls_last())


def top_scoring_rows(rows: DataFrame, k: int = 10) -> DataFrame:
    """``highest_scoring_matches`` over etl rows: the ``k`` rows are taken by ``line_no``, whose
    order is that of ``id_match``, and then only those are numbered, by counting the rows up to
    each in one aggregate."""
    best = top_k(rows.withColumn("total_goals", _goals()), [F.col("total_goals").desc_nulls_last(), F.col("line_no").asc()], k)
    lines = [r["line_no"] for r in best.select("line_no").collect()]
    if not lines:
        return highest_scoring_matches(rows.withColumn("id_match", F.lit(None).cast("bigint")), k)
    places = rows.agg(*[F.count_if(F.col("line_no") <= line).alias(str(line)) for line in lines]).first()
    ids = rows.sparkSession.createDataFrame([(line, places[str(line)]) for line in lines], "line_no bigint, id_match bigint")
    return highest_scoring_matches(rows.join(F.broadcast(ids), "line_no"), k)


def city_by_edition(view: DataFrame, city: str) -> DataFrame:
    rows = view.where(F.col("city") == F.lit(city))
    return value_counts(rows, ["edition", "city"], "nb_matches").select("edition", "city", "nb_matches")


def overall_avg_goals(view: DataFrame) -> DataFrame:
    return view.agg(F.avg(_goals()).alias("avg_goals"))


def team_match_records(wide: DataFrame) -> DataFrame:
    """Two rows per match, one per team: goals for and against and the team's outcome letter."""
    home_letter = F.when(F.col("result") == "home", "W").when(F.col("result") == "away", "L").when(F.col("result") == "draw", "D")
    away_letter = F.when(F.col("result") == "home", "L").when(F.col("result") == "away", "W").when(F.col("result") == "draw", "D")
    sides = F.array(
        F.struct(
            F.lit("home").alias("side"),
            F.col("home_team").alias("team"),
            F.col("home_result").alias("goals_for"),
            F.col("away_result").alias("goals_against"),
            home_letter.alias("outcome"),
        ),
        F.struct(
            F.lit("away").alias("side"),
            F.col("away_team").alias("team"),
            F.col("away_result").alias("goals_for"),
            F.col("home_result").alias("goals_against"),
            away_letter.alias("outcome"),
        ),
    )
    ids = ["id_match"] if "id_match" in wide.columns else []
    return wide.select(*ids, F.inline(sides))


def home_wins(wide: DataFrame) -> DataFrame:
    rows = wide.where(F.col("result") == "home")
    return value_counts(rows, [F.col("home_team").alias("team_name")], "wins")


def goals_per_match_trend(wide: DataFrame) -> DataFrame:
    agg = wide.groupBy("edition_year").agg(
        F.coalesce(F.sum("total_goals"), F.lit(0)).cast("bigint").alias("goals"),
        F.count("total_goals").alias("n_matches"),
    )
    ratio = F.when(F.col("n_matches") > 0, F.col("goals") / F.col("n_matches"))
    return agg.select("edition_year", "goals", "n_matches", ratio.cast("double").alias("goals_per_match"))


def mean_of_edition_averages(wide: DataFrame) -> DataFrame:
    """Unweighted mean of the per-year goals-per-match ratios."""
    return goals_per_match_trend(wide).agg(F.avg("goals_per_match").alias("avg_of_averages"))


def top_scoring_teams(wide: DataFrame, k: int = 15) -> DataFrame:
    records = team_match_records(wide)
    goals = records.groupBy("team").agg(F.coalesce(F.sum("goals_for"), F.lit(0)).cast("bigint").alias("goals"))
    return top_k(goals, [F.col("goals").desc(), F.col("team").asc_nulls_last()], k)


def team_records(wide: DataFrame, k: int = 10) -> DataFrame:
    """Wins, draws, losses and win rate (one place, halves to even on the scaled value) of the
    teams with most wins."""
    agg = pivot_counts(team_match_records(wide), "team", "outcome", ["W", "D", "L"])
    played = F.col("W") + F.col("D") + F.col("L")
    rate = F.when(played > 0, round_scaled_half_even(F.col("W").cast("double") / played * F.lit(100.0), 1))
    out = agg.select("team", "W", "D", "L", played.alias("played"), rate.alias("win_rate"))
    return top_k(out, [F.col("W").desc(), F.col("team").asc_nulls_last()], k)


def prolific_editions(wide: DataFrame, k: int = 10, by: str = "total_goals") -> DataFrame:
    """Editions with most goals (or the highest rounded goals per match, ``by="goals_per_match"``),
    with goals per match (two places, halves to even on the scaled value) and a chart label."""
    agg = wide.groupBy("edition_year", "edition_name").agg(
        F.coalesce(F.sum("total_goals"), F.lit(0)).cast("bigint").alias("total_goals"),
        F.count("total_goals").alias("n_matches"),
    )
    ratio = F.when(F.col("n_matches") > 0, round_scaled_half_even(F.col("total_goals") / F.col("n_matches"), 2))
    label = F.concat(F.col("edition_year").cast("string"), F.lit("\n"), F.col("edition_name"))
    out = agg.select(
        "edition_year", "edition_name", "total_goals", "n_matches", ratio.alias("goals_per_match"), label.alias("label")
    )
    return top_k(
        out,
        [F.col(by).desc_nulls_last(), F.col("edition_year").asc_nulls_last(), F.col("edition_name").asc_nulls_last()],
        k,
    )


def _group_stage(wide: DataFrame, year: int) -> DataFrame:
    return wide.where((F.col("edition_year") == year) & F.col("round").startswith("Group"))


def goals_per_group(wide: DataFrame, year: int = 2022) -> DataFrame:
    return _group_stage(wide, year).groupBy("round").agg(
        F.coalesce(F.sum("total_goals"), F.lit(0)).cast("bigint").alias("total_goals")
    )


def goal_difference(wide: DataFrame, year: int = 2022, k: int = 10) -> DataFrame:
    records = team_match_records(_group_stage(wide, year))
    diff = records.groupBy("team").agg(
        (F.coalesce(F.sum("goals_for"), F.lit(0)) - F.coalesce(F.sum("goals_against"), F.lit(0))).cast("bigint").alias("goal_diff")
    )
    return top_k(diff, [F.col("goal_diff").desc(), F.col("team").asc_nulls_last()], k)


def group_standings(wide: DataFrame, year: int = 2022) -> DataFrame:
    """Group tables of the group stage of one year: per edition, group and team, played,
    wins, draws, losses, goals for and against, goal difference, points (3 a win, 1 a draw) and
    position (points, then goal difference, then goals for, then team name). The ranking
    window runs per group, so each task ranks one group's teams."""
    stage = _group_stage(wide, year).select(
        "edition_name", "round", "home_team", "away_team", "home_result", "away_result", "result"
    )
    with_group = stage.select(
        "edition_name",
        "round",
        F.inline(
            F.array(
                F.struct(F.col("home_team").alias("team"), F.col("home_result").alias("gf"), F.col("away_result").alias("ga"),
                         F.when(F.col("result") == "home", "W").when(F.col("result") == "away", "L").otherwise("D").alias("o")),
                F.struct(F.col("away_team").alias("team"), F.col("away_result").alias("gf"), F.col("home_result").alias("ga"),
                         F.when(F.col("result") == "away", "W").when(F.col("result") == "home", "L").otherwise("D").alias("o")),
            )
        ),
    )
    table = with_group.groupBy("edition_name", F.col("round").alias("group_name"), "team").agg(
        F.count(F.lit(1)).alias("played"),
        F.count_if(F.col("o") == "W").alias("W"),
        F.count_if(F.col("o") == "D").alias("D"),
        F.count_if(F.col("o") == "L").alias("L"),
        F.coalesce(F.sum("gf"), F.lit(0)).cast("bigint").alias("goals_for"),
        F.coalesce(F.sum("ga"), F.lit(0)).cast("bigint").alias("goals_against"),
    )
    table = table.withColumn("goal_diff", F.col("goals_for") - F.col("goals_against")).withColumn(
        "points", F.col("W") * 3 + F.col("D")
    )
    rank = Window.partitionBy("edition_name", "group_name").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(), F.col("team").asc_nulls_last()
    )
    return table.withColumn("position", F.row_number().over(rank))


def edition_finals(wide: DataFrame, final_round: str = "Final") -> DataFrame:
    """The final of each edition: both teams, the score and the winner (NULL after a draw,
    since shoot-outs are not recorded). Several rows for an edition show a data problem."""
    finals = wide.where(F.col("round") == final_round)
    winner_name = F.when(F.col("result") == "home", F.col("home_team")).when(F.col("result") == "away", F.col("away_team"))
    return finals.select(
        "edition_year",
        "edition_name",
        "date",
        "home_team",
        "away_team",
        "home_result",
        "away_result",
        winner_name.alias("winner"),
    )


def mart_view_summary(wide: DataFrame) -> DataFrame:
    """Matches, distinct edition years and distinct teams (either role) of the mart view."""
    teams = wide.select(F.explode(F.array("home_team", "away_team")).alias("team")).agg(
        F.count_distinct("team").alias("n_teams")
    )
    head = wide.agg(F.count(F.lit(1)).alias("total_matches"), F.count_distinct("edition_year").alias("n_edition_years"))
    return head.withColumn("_one", F.lit(1)).join(teams.withColumn("_one", F.lit(1)), "_one").select(
        "total_matches", "n_edition_years", "n_teams"
    )


def expected_results(view: DataFrame) -> DataFrame:
    """Each etl view row with the result its scores imply."""
    return view.withColumn(
        "expected_result", winner(F.col("home_result"), F.col("away_result"), F.col("home_team"), F.col("away_team"))
    )
