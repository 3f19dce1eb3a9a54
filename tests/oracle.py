"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
import pyarrow as pa

TABLES = (
    "merged_matches",
    "history_rows",
    "detail_rows",
    "bracket_docs",
    "fixture_docs",
    "bracket_flat",
    "fixture_flat",
    "name_aliases",
)


def duckdb_rows(folder: str, sql: str, given: dict[str, pa.Table] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the tables of ``folder`` and those ``given``."""
    con = duckdb.connect()
    for name, table in (given or {}).items():
        con.register(name, table)
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def as_bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, oracle_rows, limit: int = 5) -> str:
    a, b = as_bag(spark_rows), as_bag(oracle_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {only_a}\noracle-only {only_b}\n(spark {sum(a.values())} rows, oracle {sum(b.values())} rows)"
