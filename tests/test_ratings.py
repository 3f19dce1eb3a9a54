"""Team strengths against a dense solver, and forecasts against constant chances."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchmart.plans import jobs, ratings
from tests.conftest import data_root

VIEW = "home_team string, away_team string, result string"


def solved(rows) -> dict[str, float]:
    """Strengths of (home team, away team, result) rows from one system of linear equations."""
    teams = sorted({t for r in rows for t in r[:2]})
    place, n = {t: i for i, t in enumerate(teams)}, len(teams)
    votes = np.zeros((n, n))
    for home, away, result in rows:
        if home != away and result != "draw":
            winner, loser = (home, away) if result == "home" else (away, home)
            votes[place[winner], place[loser]] += 1
    given = votes.sum(axis=0)
    share = np.where(given > 0, votes / np.where(given > 0, given, 1), 1 / n)
    return dict(zip(teams, np.linalg.solve(np.eye(n) - 0.85 * share, np.full(n, 0.15 / n))))


def close(found, expected: dict[str, float]) -> bool:
    got = {r["team"]: r["strength"] for r in found.collect()}
    return got.keys() == expected.keys() and all(math.isclose(got[t], expected[t], rel_tol=1e-6) for t in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strengths_match_a_dense_solver(spark, folder):
    root = f"{data_root()}/{folder}"
    view = [tuple(r) for r in jobs.mart_names_view(spark, root).select("home_team", "away_team", "result").collect()]
    found = jobs.team_strength(spark, root)
    assert close(found, solved(view))
    assert math.isclose(found.agg(F.sum("strength")).first()[0], 1, rel_tol=1e-9)


def test_small_leagues(spark):
    rows = [("A", "B", "home"), ("B", "A", "home"), ("A", "A", "home"), ("C", "D", "draw"), ("E", "A", "away"), ("C", "E", "away")]
    assert close(ratings.team_strength(spark.createDataFrame(rows, VIEW)), solved(rows))
    swapped = [(away, home, {"home": "away", "away": "home"}.get(r, r)) for home, away, r in rows]
    assert close(ratings.team_strength(spark.createDataFrame(swapped * 2, VIEW)), solved(rows))
    draws = [("C", "D", "draw")]
    assert close(ratings.team_strength(spark.createDataFrame(draws, VIEW)), {"C": 0.5, "D": 0.5})
    assert ratings.team_strength(spark.createDataFrame([], VIEW)).isEmpty()


def log_loss(forecasts: dict, results: dict) -> float:
    return -sum(math.log(forecasts[i][("home", "draw", "away").index(r)]) for i, r in results.items()) / len(results)


def test_forecasts_on_given_matches(spark, sf001):
    view = jobs.mart_view(spark, sf001).cache()
    rows = view.where("home_result is not null and away_result is not null").select("id_match", "edition_year", "result").collect()
    earlier = Counter(r["edition_year"] for r in rows if 1970 < r["edition_year"] < 2010).most_common(1)[0][0]
    for year in (2022, earlier):
        forecasts = {r["id_match"]: tuple(r)[3:] for r in ratings.forecast_matches(view, year).collect()}
        assert len(forecasts) == view.where(F.col("edition_year") == year).count() > 0
        assert all(abs(sum(p) - 1) < 1e-6 and min(p) >= 0 for p in forecasts.values())
        past = Counter(r["result"] for r in rows if r["edition_year"] < year)
        constant = tuple(past[r] / past.total() for r in ("home", "draw", "away"))
        results = {r["id_match"]: r["result"] for r in rows if r["edition_year"] == year}
        assert log_loss(forecasts, results) <= 1.1 * log_loss(dict.fromkeys(results, constant), results)
    changed = view.withColumn("home_result", F.when(F.col("edition_year") >= earlier, 9).otherwise(F.col("home_result")))
    again = {r["id_match"]: tuple(r)[3:] for r in ratings.forecast_matches(changed, earlier).collect()}
    assert again.keys() == forecasts.keys() and all(again[i] == pytest.approx(p) for i, p in forecasts.items())


def test_forecasts_follow_form(spark):
    schema = "id_match long, edition_year int, home_team string, away_team string, home_result int, away_result int, result string"
    past = [(i, 2000, *(("A", "B", 3, 0, "home") if i % 2 else ("B", "A", 0, 2, "away"))) for i in range(60)]
    past += [(100 + i, 2000, "C", "D", i % 2, (i + 1) % 2, "home" if i % 2 else "away") for i in range(40)]
    asked = [(900, 2022, "A", "B", None, None, "draw"), (901, 2022, "B", "A", None, None, "draw"), (902, 2022, "X", "Y", None, None, "draw")]
    found = {r["id_match"]: r for r in ratings.forecast_matches(spark.createDataFrame(past + asked, schema)).collect()}
    assert found[900]["p_home"] > 0.8 and found[901]["p_away"] > 0.8 and 0.3 < found[902]["p_home"] < 0.7
    alone = ratings.forecast_matches(spark.createDataFrame(asked, schema)).first()
    assert alone["p_home"] == pytest.approx(1 / 3)
