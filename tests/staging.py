"""The four mart feeds staged one row at a time in plain Python."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

#: All Unicode space separators.
SPACES = "".join(c for c in map(chr, range(0x3001)) if unicodedata.category(c) == "Zs")
LAYOUT = pa.schema(
    [
        *[(name, pa.string()) for name in ("home_team", "away_team")],
        *[(name, pa.int32()) for name in ("home_result", "away_result")],
        ("match_date", pa.date32()),
        *[(name, pa.string()) for name in ("round", "stadium_name", "city_name")],
        ("edition_year", pa.int32()),
        ("edition_name", pa.string()),
    ]
)


def optional(function):
    return lambda text, *more: None if text is None else function(text, *more)


trim = optional(lambda text: text.strip(SPACES))
host = optional(lambda edition: edition.partition("-")[2].replace("_", " "))
year_of = optional(lambda edition: int(edition[:4]) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", edition[:4]) else None)
city_of = optional(lambda ground: ground.rpartition(",")[2].strip(SPACES) if "," in ground else "")
stadium_of = optional(lambda ground: ground.partition(",")[0].strip(SPACES))
team_of = optional(lambda name: re.sub(r"(?sa)\s*\(.*?\)", "", name, count=1).strip(SPACES))


@optional
def day_of(text):
    # No-break spaces inside the text make it unreadable here.
    try:
        return dt.datetime.strptime(text.strip(SPACES), "%d %b %Y - %H:%M").date() if "\xa0" not in text.strip(SPACES) else None
    except ValueError:
        return None


def order(values) -> tuple:
    """Sorts missing values last."""
    return tuple((v is None, v) if v is not None else (True,) for v in values)


def first_per_key(rows, key, rank) -> list[tuple]:
    kept = {}
    for row in rows:
        if key(row) not in kept or rank(row) < rank(kept[key(row)]):
            kept[key(row)] = row
    return list(kept.values())


def detailed(rows: list[dict]) -> list[tuple]:
    staged = [
        (trim(r["home_team_name"]), trim(r["away_team_name"]), r["home_team_goals"], r["away_team_goals"], day_of(r["datetime"]),
         trim(r["stage"]), trim(r["stadium"]), trim(r["city"]), year_of(r["edition"]), host(r["edition"]), r["match_id"])
        for r in rows
        if r["home_team_goals"] is not None
    ]
    return [row[:10] for row in first_per_key(staged, lambda row: row[10], lambda row: order(row[:10]))]


def flat(rows: list[dict]) -> list[tuple]:
    return [
        (trim(r["team1"]), trim(r["team2"]), r["home_result"], r["away_result"], r["date"],
         r["round"] if r.get("group") is None else r["group"], stadium_of(r["ground"]), city_of(r["ground"]), year_of(r["edition"]), host(r["edition"]))
        for r in rows
    ]
