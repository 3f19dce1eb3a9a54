"""Team strengths from who beat whom, and forecasts of match outcomes."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmart.operators.relational import bounded_broadcast
from matchmart.plans.kpi import team_match_records
from matchmart.session import fresh_dir

DAMPING = 0.85


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def team_strength(view: DataFrame, tolerance: float = 1e-7, steps: int = 6) -> DataFrame:
    """Strength of every team, so that a win over a strong side counts for more.

    Each decided match is a vote of the loser for the winner. A team passes 85 % of its strength on to
    the teams it voted for, in proportion to its votes, or to all teams if it never lost; the rest
    is shared equally. Strengths sum to 1.

    The votes are added up per pair of teams first. Scores start at 1, with a gap to what the votes
    demand. Each round passes the gap along the votes ``steps`` times and adds the mix of these
    passes that closes it best, found by least squares from a few sums. Every round starts from a
    stored result, so plans stay short. No score is off by more than all gaps together divided by
    15 %; the rounds end once that is below ``tolerance``.
    """
    rows = view.where("home_team is not null and away_team is not null")
    home_won = F.col("result") == "home"
    votes = rows.where(F.col("result").isin("home", "away") & (F.col("home_team") != F.col("away_team"))).groupBy(
        F.when(home_won, F.col("away_team")).otherwise(F.col("home_team")).alias("loser"),
        F.when(home_won, F.col("home_team")).otherwise(F.col("away_team")).alias("winner"),
    ).agg(F.count(F.lit(1)).alias("votes"))
    votes = _stored(votes, "votes")
    given = votes.groupBy("loser").agg(F.sum("votes").alias("given"))
    teams = _stored(rows.select(F.explode(F.array("home_team", "away_team")).alias("team")).distinct(), "teams")
    shares = votes.join(given, "loser").select("loser", "winner", (DAMPING * F.col("votes") / F.col("given")).alias("share"), F.lit(0.0).alias("own"))
    # A link of every team to itself carries what it has along, so that a step reads the scores once.
    links = shares.unionByName(teams.select(F.col("team").alias("loser"), F.col("team").alias("winner"), F.lit(0.0).alias("share"), F.lit(1.0).alias("own")))
    links = bounded_broadcast(_stored(links, "vote-shares"))

    def passed(scores: DataFrame, steps: int) -> DataFrame:
        """Add ``p1`` to ``p<steps>``: ``p0`` passed along the votes once, twice and so on."""
        for step in range(1, steps + 1):
            kept = [F.sum(F.col(c) * F.col("own")).alias(c) for c in scores.columns if c != "team"]
            new = F.sum(F.col(f"p{step - 1}") * F.col("share")).alias(f"p{step}")
            scores = scores.join(links, scores["team"] == links["loser"]).groupBy(F.col("winner").alias("team")).agg(*kept, new)
        return scores

    # With all scores at 1, the gap is what one pass brings.
    scores = passed(teams.select("team", F.lit(1.0).alias("score"), F.lit(1.0).alias("p0")), 1).select("team", "score", F.col("p1").alias("p0"))
    closed = [F.col(f"p{k}") - F.col(f"p{k + 1}") for k in range(steps)]
    while True:
        scores = _stored(passed(scores, steps), "team-scores")
        gap = F.sum(F.abs("p0")).alias("gap")
        sums = scores.agg(gap, F.sum("score"), *[F.sum(a * b) for a in closed for b in (*closed, F.col("p0"))]).first()
        if (sums[0] or 0.0) <= tolerance * (1 - DAMPING):
            return scores.select("team", (F.col("score") / F.lit(sums[1] or 1.0)).alias("strength"))
        products = np.array(sums[2:], float).reshape(steps, steps + 1)
        mix = np.linalg.lstsq(products[:, :-1], products[:, -1], rcond=1e-14)[0].tolist()
        added = sum((F.lit(c) * F.col(f"p{k}") for k, c in enumerate(mix)), F.lit(0.0))
        left = F.col("p0") - sum((F.lit(c) * w for c, w in zip(mix, closed)), F.lit(0.0))
        scores = scores.select("team", (F.col("score") + added).alias("score"), left.alias("p0"))


def _chances(weights: np.ndarray, edge: Column) -> list[Column]:
    """Chances of a home win, a draw and an away win, given the home team's edge."""
    powers = [F.exp(F.lit(float(a)) + F.lit(float(b)) * edge) for a, b in weights]
    total = F.lit(1.0) + powers[0] + powers[1]
    return [powers[0] / total, F.lit(1.0) / total, powers[1] / total]


def _fitted(learning: DataFrame, rounds: int) -> np.ndarray:
    """Weights of both decided outcomes against a draw, by Newton's method.

    Every round adds up the slope and curvature of the likelihood in the tasks that hold the rows;
    fourteen numbers reach the driver. A light pull towards no edge keeps rare outcomes finite.
    """
    won = [F.when(F.col("result") == side, 1.0).otherwise(0.0) for side in ("home", "away")]
    # Half a match of each outcome, so that none is impossible.
    counts = learning.agg(F.count(F.lit(1)), *[F.sum(w) for w in won]).first()
    home, away = (counts[i] or 0.0 for i in (1, 2))
    draws = counts[0] - home - away
    weights = np.array([[math.log((n + 0.5) / (draws + 0.5)), 0.0] for n in (home, away)])
    for _ in range(rounds if counts[0] else 0):
        p_home, _, p_away = _chances(weights, F.col("edge"))
        chances, x = (p_home, p_away), (F.lit(1.0), F.col("edge"))
        slope = [F.sum((won[k] - chances[k]) * x[i]) for k in (0, 1) for i in (0, 1)]
        curve = [
            F.sum(chances[k] * ((1.0 if k == m else 0.0) - chances[m]) * x[i] * x[j])
            for k in (0, 1) for i in (0, 1) for m in (0, 1) for j in (0, 1)
        ]
        sums = np.array(learning.agg(*slope, *curve).first(), float)
        pull = np.array([0.01, 1.0, 0.01, 1.0])
        start = weights.ravel() - np.array([weights[0, 0], 0, weights[1, 0], 0])
        weights = weights + np.linalg.solve(sums[4:].reshape(4, 4) + np.diag(pull), sums[:4] - pull * start).reshape(2, 2)
    return weights


def forecast_matches(view: DataFrame, year: int = 2022, shrink: float = 10.0, rounds: int = 5) -> DataFrame:
    """Chances of a home win, a draw and an away win for every match of ``year``.

    Only scored matches of earlier years are learned from. A team's form is its mean goal difference,
    drawn towards zero by ``shrink`` level matches, so a team that never played has none. The home
    team's edge is the difference in form; how far it moves the chances is fitted to the earlier
    matches, each with its own result left out of both teams' form.
    """
    earlier = view.where((F.col("edition_year") < year) & F.col("home_result").isNotNull() & F.col("away_result").isNotNull())
    form = team_match_records(earlier).groupBy("team").agg(
        F.sum(F.greatest(F.lit(-5), F.least(F.lit(5), F.col("goals_for") - F.col("goals_against")))).alias("margin"), F.count(F.lit(1)).alias("played")
    )
    form = bounded_broadcast(_stored(form, "team-form"))
    sides = [form.select(*[F.col(c).alias(f"{side}_{c}") for c in form.columns]) for side in ("home", "away")]

    def with_edge(matches: DataFrame, own: Column, counted: int) -> DataFrame:
        joined = matches
        for side, table in zip(("home", "away"), sides):
            joined = joined.join(table.withColumnRenamed(f"{side}_team", f"_{side}"), F.col(f"{side}_team") == F.col(f"_{side}"), "left")
        known = lambda c: F.coalesce(F.col(c), F.lit(0))
        mean = lambda side, sign: (known(f"{side}_margin") - sign * own) / (known(f"{side}_played") - counted + shrink)
        return joined.withColumn("edge", mean("home", 1) - mean("away", -1))

    margin = F.greatest(F.lit(-5), F.least(F.lit(5), F.col("home_result") - F.col("away_result")))
    learning = _stored(with_edge(earlier, margin, 1).select("result", "edge"), "forecast-rows")
    weights = _fitted(learning, rounds)
    chances = [c.alias(name) for c, name in zip(_chances(weights, F.col("edge")), ("p_home", "p_draw", "p_away"))]
    asked = view.where(F.col("edition_year") == year).select("id_match", "home_team", "away_team")
    return with_edge(asked, F.lit(0), 0).select("id_match", "home_team", "away_team", *chances)
