"""Feed cleaning against a plain-Python, row-at-a-time version of the same rules.

The Python versions below follow the cleaning rules one value at a time; the Spark jobs must
give the same bag of rows on the sf0.01 and odd tables.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from matchmart.plans import jobs
from tests.conftest import data_root
from tests.oracle import as_bag

SPECIAL = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O", "ł": "l", "Ł": "L",
    "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "þ": "th", "Þ": "Th", "ħ": "h", "Ħ": "H", "ı": "i",
}


def fold(s):
    out = []
    for ch in s:
        if ch.isascii():
            out.append(ch)
        elif ch in SPECIAL:
            out.append(SPECIAL[ch])
        elif "LATIN" in unicodedata.name(ch, "") and unicodedata.category(ch).startswith("L"):
            base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
            out.append(base if base and base.isascii() else ch)
        elif 0x300 <= ord(ch) <= 0x36F:
            continue
        else:
            out.append(ch)
    return "".join(out)


def repair(s):
    if s is None:
        return None
    try:
        return s.encode("latin1").decode("utf-8")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return s


def clean_city(s, aliases):
    if s is None:
        return None
    s = fold(s.strip()).strip()
    return aliases.get(s, s)


def win(h, a, home, away):
    if h is not None and a is not None and h > a:
        return home
    if h is not None and a is not None and h < a:
        return away
    return "draw"


def read(folder, name):
    return pq.read_table(f"{data_root()}/{folder}/{name}.parquet")


def aliases_of(folder, kind):
    rows = read(folder, "name_aliases").to_pylist()
    return {r["alias"]: r["name"] for r in rows if r["kind"] == kind}


def utc(text):
    try:
        t = dt.datetime.fromisoformat(text.strip())
    except (AttributeError, ValueError):
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def py_bracket(folder):
    out = []
    for doc in read(folder, "bracket_docs").to_pylist():
        teams, stadiums = {}, {}
        for t in doc["teams"] or []:
            teams.setdefault(t["id"], t["name"])
        for s in doc["stadiums"] or []:
            stadiums.setdefault(s["id"], s)
        for key, entry in list(doc["groups"] or []) + list(doc["knockout"] or []):
            if entry is None:
                continue
            rnd = entry["name"] if entry["name"] is not None else key
            for m in entry["matches"] or []:
                home, away = teams.get(m["home_team"]), teams.get(m["away_team"])
                st = stadiums.get(m["stadium"]) or {"name": None, "city": None}
                h, a = m["home_result"], m["away_result"]
                out.append((home, away, h, a, win(h, a, home, away), utc(m["date"]), rnd, st["city"], st["name"], doc["edition"]))
    return out


def py_fixture(folder):
    out = []
    for doc in read(folder, "fixture_docs").to_pylist():
        for m in doc["matches"] or []:
            ft = (m["score"] or {}).get("ft") or []
            h = ft[0] if len(ft) > 0 else None
            a = ft[1] if len(ft) > 1 else None
            date = None
            if m["date"] is not None and m["time"] is not None:
                try:
                    date = dt.datetime.fromisoformat(f"{m['date']} {m['time']}")
                except ValueError:
                    date = None
            ground = m["ground"]
            parts = ground.split(",") if ground is not None else []
            stadium = parts[0].strip() if parts else None
            city = parts[1].strip() if len(parts) > 1 else None
            out.append((m["team1"], m["team2"], h, a, win(h, a, m["team1"], m["team2"]), date, m["round"], city, stadium, doc["edition"]))
    return out


def test_merge_drops_superseded_history_and_keeps_the_rest(spark, sf001):
    merged = jobs.merged_feeds(spark, sf001)
    hist = jobs.cleaned_historical(spark, sf001)
    detail_editions = {r[0] for r in spark.read.parquet(f"{sf001}/detail_rows.parquet").select("edition").distinct().collect()}
    kept_hist = [tuple(r) for r in hist.collect() if r["edition"] is None or r["edition"] not in detail_editions]
    others = [tuple(r) for name in ("cleaned_detailed", "cleaned_bracket", "cleaned_fixture") for r in getattr(jobs, name)(spark, sf001).collect()]
    assert as_bag(tuple(r) for r in merged.collect()) == as_bag(kept_hist + others)


def test_union_rejects_a_feed_with_other_columns(spark, sf001):
    from matchmart.plans.feeds import merge_feeds

    hist = jobs.cleaned_historical(spark, sf001)
    with pytest.raises(ValueError):
        merge_feeds(hist, hist.drop("stadium"), hist, hist, spark.read.parquet(f"{sf001}/detail_rows.parquet"))


def test_seeds_keep_one_row_per_match_element(spark, sf001):
    bracket = jobs.bracket_seed_job(spark, sf001)
    fixture = jobs.fixture_seed_job(spark, sf001)
    assert bracket.count() == len(py_bracket("sf0.01"))
    assert fixture.count() == len(py_fixture("sf0.01"))
    assert bracket.columns == ["edition", "round", "date", "team1", "team2", "ground", "home_result", "away_result"]


def test_team_name_domain_counts_every_appearance(spark, odd):
    got = {r[0]: r[1] for r in jobs.team_name_domain(spark, odd).collect()}
    names = Counter()
    for name, cols in (("history_rows", ("team1", "team2")), ("bracket_flat", ("team1", "team2")), ("fixture_flat", ("team1", "team2")), ("detail_rows", ("home_team_name", "away_team_name"))):
        t = read("odd", name).to_pandas()
        for c in cols:
            names.update(v for v in t[c] if isinstance(v, str))
    for doc in read("odd", "bracket_docs").to_pylist():
        names.update(t["name"] for t in doc["teams"] or [] if t["name"] is not None)
    for doc in read("odd", "fixture_docs").to_pylist():
        for m in doc["matches"] or []:
            names.update(v for v in (m["team1"], m["team2"]) if v is not None)
    assert got == dict(names)


def test_cleaning_report_counts(spark, sf001):
    report = {r["feed"]: r for r in jobs.cleaning_report(spark, sf001).collect()}
    assert report["historical"]["raw_rows"] == pd.read_parquet(f"{sf001}/history_rows.parquet").shape[0]
    assert report["bracket"]["clean_rows"] == len(py_bracket("sf0.01"))
    fixture = py_fixture("sf0.01")
    assert report["fixture"]["null_scores"] == sum(1 for r in fixture if r[2] is None or r[3] is None)
    assert report["fixture"]["null_dates"] == sum(1 for r in fixture if r[5] is None)


def py_int(text):
    m = re.match(r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*$", text) if text is not None else None
    return int(m.group(1)) if m else None


def py_date(text, edition):
    try:
        return dt.datetime.fromisoformat(text.strip())
    except (AttributeError, ValueError):
        pass
    try:
        return dt.datetime(int(edition[:4]), 1, 1)
    except (TypeError, ValueError):
        return None
