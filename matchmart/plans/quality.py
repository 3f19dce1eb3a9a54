"""Profiling and data-quality checks.

A check returns its offending rows, so an empty result passes. ``run_checks`` and
``mart_data_tests`` turn checks into one failure count per check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchmart import vocab
from matchmart.operators.relational import unmatched_rows
from matchmart.plans.kpi import expected_results


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- profiling of raw tables -------------------------------------------------------------


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type, row count and NULL count of every top-level column, one aggregate per table."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(F.col(f"`{c}`").isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)
        ]
        counted = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                    F.col(f"_null_{i}").alias("null_count"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(
            counted.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(entries)).select(
                "table_name", "column_name", "data_type", "row_count", "null_count"
            )
        )
    return _union_all(parts)


def duplicate_row_count(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows beyond the first of each set of rows equal in all columns (NULLs equal), per table.

    Grouping on all columns is combined on the map side, so a heavily repeated row costs one
    partial count per task rather than a shuffle of its copies."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).count()
        parts.append(
            groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")).select(
                F.lit(name).alias("table_name"), "duplicate_rows"
            )
        )
    return _union_all(parts)


def encoding_issues(tables: Mapping[str, DataFrame], markers: Sequence[str] = vocab.ENCODING_MARKERS) -> DataFrame:
    """Distinct (table, column, value) whose text holds a character typical of mis-decoded
    text. Every top-level string column is scanned; one scan per table."""
    pattern = "[" + "".join(f"\\x{{{ord(m):04X}}}" for m in markers) + "]"
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        # Keep only rows with a marker somewhere before fanning out one row per column.
        any_marker = F.lit(False)
        for c in text_cols:
            any_marker = any_marker | F.coalesce(F.col(f"`{c}`").rlike(pattern), F.lit(False))
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in text_cols])
        rows = df.where(any_marker).select(F.inline(pairs)).where(F.col("value").rlike(pattern))
        parts.append(rows.select(F.lit(name).alias("table_name"), "column_name", "value"))
    return _union_all(parts).distinct()


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each table and whether it is non-empty."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return _union_all(parts).withColumn("passes", F.col("row_count") > 0)


#: Least and greatest row count expected of a star table; None where there is no greatest.
ROW_BOUNDS = {"match": (964, 964), "fct_match": (900, None), "dim_edition": (22, 22)}


def check_row_bounds(tables: Mapping[str, DataFrame], bounds: Mapping[str, tuple[int, int | None]] = ROW_BOUNDS) -> DataFrame:
    """Tables whose row count lies outside its bounds; a table without bounds needs one row."""
    parts = []
    for name, df in tables.items():
        least, most = bounds.get(name, (1, None))
        limits = F.lit(least).cast("bigint").alias("min_rows"), F.lit(most).cast("bigint").alias("max_rows")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count", *limits))
    return _union_all(parts).where("row_count < min_rows or row_count > max_rows")


# --- checks on the etl star --------------------------------------------------------------


def check_outcomes(view: DataFrame) -> DataFrame:
    """Etl view rows whose stored result contradicts their scores, or is NULL."""
    rows = expected_results(view)
    bad = F.col("result").isNull() | (F.col("result") != F.col("expected_result"))
    return rows.where(bad).select(
        "id_match", "home_team", "away_team", "home_result", "away_result", "result", "expected_result"
    )


def check_self_matches(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("id_home_team") == F.col("id_away_team")).select("id_match", "id_home_team", "id_away_team")


def check_range(fact: DataFrame, minimum_goals: int = 0, earliest: str = "1900-01-01 00:00:00") -> DataFrame:
    """Fact rows with a negative score or a date before ``earliest``; NULLs never fail."""
    negative = (F.col("home_result") < minimum_goals) | (F.col("away_result") < minimum_goals)
    early = F.col("date") < F.lit(earliest).cast("timestamp_ntz")
    problem = F.when(negative, F.lit("negative_score")).when(early, F.lit("early_date"))
    return fact.select("id_match", "home_result", "away_result", "date", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


def check_unique(dim: DataFrame, col: str = "team_name") -> DataFrame:
    """Names that collide when case and accents are ignored: the greatest spelling of each
    group and its number of members."""
    grouped = dim.groupBy(F.collate(F.col(col), "UNICODE_CI_AI").alias("_key")).agg(
        F.max(F.collate(F.col(col), "UTF8_BINARY")).alias(col), F.count(F.lit(1)).alias("n")
    )
    return grouped.where(F.col("n") > 1).select(col, "n")


def check_stadium_scope(stadium: DataFrame, city: DataFrame, city_name: str, token: str) -> DataFrame:
    """Placeholder stadiums (``UNKNOWN...``) that occur more than once, and stadiums of
    ``city_name`` whose name lacks ``token``."""
    placeholders = stadium.where(F.col("stadium_name").startswith("UNKNOWN")).groupBy("stadium_name").count()
    duplicate = placeholders.where(F.col("count") > 1).select(F.lit("duplicate_unknown").alias("rule"), "stadium_name")
    in_city = stadium.join(city, "id_city").where(F.col("city_name") == F.lit(city_name))
    missing = in_city.where(~F.col("stadium_name").contains(token)).select(
        F.lit("missing_token").alias("rule"), "stadium_name"
    )
    return duplicate.unionByName(missing)


# --- checks on the mart star -------------------------------------------------------------


def check_not_null(fact: DataFrame, cols: Sequence[str] = ("id_home_team", "id_away_team", "id_stadium", "id_edition", "date")) -> DataFrame:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return fact.where(cond)


def check_accepted_values(fact: DataFrame, col: str = "result", values: Sequence[str] = vocab.OUTCOMES) -> DataFrame:
    return fact.where(F.col(col).isNotNull() & ~F.col(col).isin(*values)).select("id_match", col)


def check_references(fact: DataFrame, stadium: DataFrame, city: DataFrame) -> DataFrame:
    """Fact rows whose stadium does not lead to a known city: ``broken_at`` is ``stadium``
    when no stadium row matches, else ``city``."""
    st = stadium.select("id_stadium", F.col("id_city").alias("_city"), F.lit(True).alias("_has_stadium"))
    ct = city.select(F.col("id_city").alias("_city"), F.lit(True).alias("_has_city"))
    chained = fact.select("id_match", "id_stadium").join(st, "id_stadium", "left").join(ct, "_city", "left")
    broken = F.when(F.col("_has_stadium").isNull(), F.lit("stadium")).when(F.col("_has_city").isNull(), F.lit("city"))
    return chained.select("id_match", "id_stadium", broken.alias("broken_at")).where(F.col("broken_at").isNotNull())


def unused_members(team: DataFrame, city: DataFrame, stadium: DataFrame, edition: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension members nothing uses: teams in neither role, stadiums and editions without a
    match, cities without a stadium. The two team roles are exploded into one key column, so
    the check is an equi anti-join."""
    used_teams = fact.select(F.explode(F.array("id_home_team", "id_away_team")).alias("id_team"))

    def unused(kind: str, members: DataFrame, users: DataFrame, key: str, name: str) -> DataFrame:
        return unmatched_rows(members, users, [key]).select(
            F.lit(kind).alias("kind"), F.col(key).alias("id"), F.col(name).alias("name")
        )

    parts = [
        unused("team", team, used_teams, "id_team", "team_name"),
        unused("stadium", stadium, fact, "id_stadium", "stadium_name"),
        unused("edition", edition, fact, "id_edition", "edition_name"),
        unused("city", city, stadium, "id_city", "city_name"),
    ]
    return _union_all(parts)


def check_group_size(fact: DataFrame, edition: DataFrame, from_year: int = 1998, expected: int = 64, final: str = "Final") -> DataFrame:
    """Editions from ``from_year`` without exactly ``expected`` matches, and editions with a
    ``final`` round whose count of such rows is not 1."""
    per_edition = fact.groupBy("id_edition").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("round") == final).alias("n_final")
    )
    joined = per_edition.join(edition.select("id_edition", "year"), "id_edition")
    size = joined.where((F.col("year") >= from_year) & (F.col("n") != expected)).select(
        F.lit("match_count").alias("rule"), "id_edition", F.col("n").cast("bigint").alias("n")
    )
    finals = per_edition.where((F.col("n_final") >= 1) & (F.col("n_final") != 1)).select(
        F.lit("final_count").alias("rule"), "id_edition", F.col("n_final").cast("bigint").alias("n")
    )
    return size.unionByName(finals)


def check_expected_members(spark: SparkSession, edition: DataFrame, years: Sequence[int] = vocab.REQUIRED_EDITION_YEARS) -> DataFrame:
    required = spark.createDataFrame([(int(y),) for y in years], "year int")
    return required.join(edition.select("year"), "year", "left_anti")


def _count_unique_failures(df: DataFrame, col: str) -> DataFrame:
    groups = df.where(F.col(col).isNotNull()).groupBy(col).count()
    return groups.agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("bigint").alias("failures"))


def mart_data_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The mart's 21 data tests (``table.column.test``) with their failing-row counts."""
    tests: list[tuple[str, str, str]] = [
        ("dim_city", "id_city", "unique"),
        ("dim_city", "id_city", "not_null"),
        ("dim_city", "city_name", "not_null"),
        ("dim_stadium", "id_stadium", "unique"),
        ("dim_stadium", "id_stadium", "not_null"),
        ("dim_stadium", "stadium_name", "not_null"),
        ("dim_team", "id_team", "unique"),
        ("dim_team", "id_team", "not_null"),
        ("dim_team", "team_name", "not_null"),
        ("dim_edition", "id_edition", "unique"),
        ("dim_edition", "id_edition", "not_null"),
        ("dim_edition", "year", "unique"),
        ("dim_edition", "year", "not_null"),
        ("dim_edition", "edition_name", "not_null"),
        ("fct_match", "id_match", "unique"),
        ("fct_match", "id_match", "not_null"),
        ("fct_match", "result", "not_null"),
        ("fct_match", "result", "accepted_values"),
        ("fct_match", "id_home_team", "not_null"),
        ("fct_match", "id_away_team", "not_null"),
        ("fct_match", "id_edition", "not_null"),
    ]
    # One pass per table for all its row-wise tests; only uniqueness needs a pass of its own.
    parts = []
    for table in dict.fromkeys(t for t, _, _ in tests):
        df = tables[table]
        failing = {
            f"{table}.{col}.{test}": F.col(col).isNull() if test == "not_null" else F.col(col).isNotNull() & ~F.col(col).isin(*vocab.OUTCOMES)
            for t, col, test in tests
            if t == table and test != "unique"
        }
        counts = df.agg(*[F.count_if(rows).alias(str(i)) for i, rows in enumerate(failing.values())])
        named = [F.struct(F.lit(name).alias("test_name"), F.col(str(i)).cast("bigint").alias("failures")) for i, name in enumerate(failing)]
        parts.append(counts.select(F.inline(F.array(*named))))
        parts += [
            _count_unique_failures(df, col).select(F.lit(f"{table}.{col}.unique").alias("test_name"), "failures")
            for t, col, test in tests
            if t == table and test == "unique"
        ]
    return _union_all(parts).withColumn("passes", F.col("failures") == 0)


class QualityError(RuntimeError):
    """Raised by a strict check run when any check fails."""


def count_failures(checks: Mapping[str, DataFrame]) -> DataFrame:
    """One row per check: ``check_name, failures, passes``."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(F.lit(name).alias("check_name"), "failures")
        for name, df in checks.items()
    ]
    return _union_all(parts).withColumn("passes", F.col("failures") == 0)


def enforce(report: DataFrame, strict: bool) -> DataFrame:
    """With ``strict``, raise ``QualityError`` naming the failing checks (blocks publishing)."""
    if strict:
        failing = [r[0] for r in report.where(~F.col("passes")).select(report.columns[0]).collect()]
        if failing:
            raise QualityError(f"failing checks: {', '.join(failing)}")
    return report


def etl_checks(team: DataFrame, fact: DataFrame, view: DataFrame) -> dict[str, DataFrame]:
    """The etl star's checks by name: contradicting results, self matches, scores and dates
    out of range, and team names that collide ignoring case and accents."""
    return {
        "check_outcomes": check_outcomes(view),
        "check_self_matches": check_self_matches(fact),
        "check_range": check_range(fact),
        "check_unique": check_unique(team),
    }


def mart_checks(spark: SparkSession, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The mart star's checks by name: missing keys, outcomes outside the accepted values,
    broken stadium-city chains, unused teams, stadiums and editions, edition sizes and the
    required edition years. ``tables`` holds the five mart tables by name."""
    fact, stadium, city = tables["fct_match"], tables["dim_stadium"], tables["dim_city"]
    team, edition = tables["dim_team"], tables["dim_edition"]
    return {
        "check_not_null": check_not_null(fact),
        "check_accepted_values": check_accepted_values(fact),
        "check_references": check_references(fact, stadium, city),
        "unused_members": unused_members(team, city, stadium, edition, fact).where(F.col("kind") != "city"),
        "check_group_size": check_group_size(fact, edition),
        "check_expected_members": check_expected_members(spark, edition),
    }
