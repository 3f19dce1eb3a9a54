"""Extra time, shoot-outs, scorers and lead changes against loops over every match of the documents."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from matchmart.plans import jobs
from matchmart.schemas import BRACKET_DOCS, FIXTURE_DOCS
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


def documents(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_root()}/{folder}/{table}.parquet").to_pylist()


def both(numbers) -> list | None:
    pair = list(numbers or [])[:2]
    return pair if len(pair) == 2 and None not in pair else None


def deciding(play, shootout) -> tuple[str | None, int]:
    if play and play[0] != play[1]:
        return "play", play[0] - play[1]
    if play and shootout and shootout[0] != shootout[1]:
        return "penalties", shootout[0] - shootout[1]
    return None, 0


def bracket_entries(doc: dict):
    teams = {t["id"]: t["name"] for t in reversed(doc["teams"] or [])}
    for kind in ("groups", "knockout"):
        for key, entry in doc[kind] or []:
            for m in entry["matches"] or []:
                names = [teams.get(m[side]) if m[side] is not None else None for side in ("home_team", "away_team")]
                yield kind, entry["name"] if entry["name"] is not None else key, names, m


@pytest.mark.parametrize("folder", FOLDERS)
def test_knockout_winners(spark, folder):
    expected = Counter()
    for doc in documents(folder, "bracket_docs"):
        for kind, name, teams, m in bracket_entries(doc):
            if kind == "knockout":
                how, lead = deciding(both([m["home_result"], m["away_result"]]), both([m["home_penalty"], m["away_penalty"]]))
                expected[doc["source_file"], doc["edition"], name, *teams, (teams[lead < 0] if how else None), how] += 1
    for doc in documents(folder, "fixture_docs"):
        for m in doc["matches"] or []:
            if m["group"] is None:
                teams, score = [m["team1"], m["team2"]], m["score"] or {}
                how, lead = deciding(both(score.get("et")) or both(score.get("ft")), both(score.get("p")))
                expected[doc["source_file"], doc["edition"], m["round"], *teams, (teams[lead < 0] if how else None), how] += 1
    found = Counter(map(tuple, jobs.knockout_winners(spark, f"{data_root()}/{folder}").collect()))
    assert found == expected
    assert {row[-1] for row in found} == {"play", "penalties", None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_player_goals(spark, folder):
    goals, penalties, matches = Counter(), Counter(), Counter()
    for doc in documents(folder, "fixture_docs"):
        for m in doc["matches"] or []:
            scorers = set()
            for team, scored in ((m["team1"], m["goals1"]), (m["team2"], m["goals2"])):
                for g in scored or []:
                    if not g["owngoal"]:
                        key = doc["edition"], team, g["name"]
                        scorers.add(key)
                        goals[key] += 1
                        penalties[key] += bool(g["penalty"])
            matches.update(scorers)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.player_goals(spark, f"{data_root()}/{folder}").collect()}
    assert found == {key: (n, penalties[key], matches[key]) for key, n in goals.items()}


def story(m: dict) -> tuple:
    goals = [(g["minute"], g["offset"] or 0, side) for side, own in ((1, m["goals1"]), (-1, m["goals2"])) for g in own or []]
    if any(minute is None for minute, _, _ in goals):
        return None, None, None
    margins = []
    for moment in sorted({g[:2] for g in goals}):
        margins.append((moment[0], sum(side for *when, side in goals if tuple(when) <= moment)))
    last = changes = 0
    for _, margin in margins:
        if margin:
            changes += last * margin < 0
            last = margin
    if not margins or not margins[-1][1]:
        return changes, None, None
    side = 1 if margins[-1][1] > 0 else -1
    behind = max(0, *(-side * margin for _, margin in margins))
    since = next(i for i in range(len(margins)) if all(side * margin > 0 for _, margin in margins[i:]))
    return changes, behind, margins[since][0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_match_lead_changes(spark, folder):
    expected = Counter(
        (doc["source_file"], doc["edition"], m["round"], m["team1"], m["team2"], *story(m))
        for doc in documents(folder, "fixture_docs")
        for m in doc["matches"] or []
    )
    assert Counter(map(tuple, jobs.match_lead_changes(spark, f"{data_root()}/{folder}").collect())) == expected


def fixture_doc(spark, *matches: dict):
    """One match-list document; its matches are made up for the test."""
    plain = {"round": "Final", "date": "2022-01-01", "time": "12:00", "team1": "A", "team2": "B", "score": None, "goals1": None, "goals2": None, "group": None, "ground": "X, Y"}
    return spark.createDataFrame([{"source_file": "f", "edition": "2022-X", "matches": [{**plain, **m} for m in matches]}], FIXTURE_DOCS)


def goal(minute, offset=None, name="p"):
    return {"name": name, "minute": minute, "offset": offset, "penalty": None, "owngoal": None}


@pytest.mark.parametrize("folder", FOLDERS)
def test_bracket_problems(spark, folder):
    expected = Counter()
    for doc in documents(folder, "bracket_docs"):
        teams, stadiums = ({e["id"] for e in doc[name] or [] if e["id"] is not None} for name in ("teams", "stadiums"))
        for kind, name, names, m in bracket_entries(doc):
            play = both([m["home_result"], m["away_result"]])
            found = {
                "unknown_team": m["home_team"] not in teams or m["away_team"] not in teams,
                "unknown_stadium": m["stadium"] not in stadiums,
                "missing_score": play is None,
                "undecided": kind == "knockout" and deciding(play, both([m["home_penalty"], m["away_penalty"]]))[0] is None,
            }
            expected.update((doc["source_file"], name, *names, problem) for problem, bad in found.items() if bad)
    files = {doc["source_file"] for doc in documents(folder, "bracket_docs")}
    rows = [tuple(r) for r in jobs.check_documents(spark, f"{data_root()}/{folder}").collect() if r["problem"] != "missing_date"]
    assert Counter(r for r in rows if r[0] in files) == expected
