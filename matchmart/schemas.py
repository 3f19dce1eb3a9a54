"""Declared schemas of the raw feeds and the canonical match row, as DDL text that readers
accept directly (parsing needs no session at import time)."""

from __future__ import annotations

MERGED_MATCHES = (
    "line_no bigint, home_team string, away_team string, home_result string, away_result string, "
    "result string, date string, round string, city string, stadium string, edition string"
)

HISTORY_ROWS = (
    "edition string, round string, score string, team1 string, team2 string, url string, venue string, year int"
)

DETAIL_ROWS = (
    "edition string, year int, datetime string, stage string, stadium string, city string, "
    "home_team_name string, home_team_goals int, away_team_goals int, away_team_name string, "
    "win_conditions string, attendance double, half_time_home_goals int, half_time_away_goals int, "
    "referee string, assistant_1 string, assistant_2 string, round_id bigint, match_id bigint, "
    "home_team_initials string, away_team_initials string"
)

_BRACKET_MATCH = (
    "struct<name: int, type: string, home_team: int, away_team: int, home_result: int, away_result: int, "
    "home_penalty: int, away_penalty: int, winner: int, date: string, stadium: int, channels: array<int>, "
    "finished: boolean>"
)
_BRACKET_ENTRY = f"struct<name: string, matches: array<{_BRACKET_MATCH}>>"

BRACKET_DOCS = (
    "source_file string, edition string, received_at timestamp_ntz, "
    "teams array<struct<id: int, name: string>>, "
    "stadiums array<struct<id: int, name: string, city: string>>, "
    f"groups map<string, {_BRACKET_ENTRY}>, knockout map<string, {_BRACKET_ENTRY}>"
)

_GOAL = "struct<name: string, minute: int, offset: int, penalty: boolean, owngoal: boolean>"
_FIXTURE_MATCH = (
    "struct<round: string, date: string, time: string, team1: string, team2: string, "
    "score: struct<ft: array<int>, ht: array<int>, et: array<int>, p: array<int>>, "
    f"goals1: array<{_GOAL}>, goals2: array<{_GOAL}>, group: string, ground: string>"
)

FIXTURE_DOCS = (
    f"source_file string, edition string, received_at timestamp_ntz, name string, matches array<{_FIXTURE_MATCH}>"
)

BRACKET_FLAT = (
    "edition string, round string, date date, team1 string, team2 string, ground string, "
    "home_result int, away_result int"
)

FIXTURE_FLAT = (
    "edition string, round string, date date, time string, team1 string, team2 string, `group` string, "
    "ground string, home_result int, away_result int"
)

NAME_ALIASES = "alias string, kind string, name string"

RAW_TABLES = {
    "merged_matches": MERGED_MATCHES,
    "history_rows": HISTORY_ROWS,
    "detail_rows": DETAIL_ROWS,
    "bracket_docs": BRACKET_DOCS,
    "fixture_docs": FIXTURE_DOCS,
    "bracket_flat": BRACKET_FLAT,
    "fixture_flat": FIXTURE_FLAT,
    "name_aliases": NAME_ALIASES,
}

CANONICAL_MATCH = (
    "home_team string, away_team string, home_result int, away_result int, result string, "
    "date timestamp_ntz, round string, city string, stadium string, edition string"
)

FLAT_SEED = BRACKET_FLAT
