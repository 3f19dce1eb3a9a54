"""Column functions and small operators on invented rows, including edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchmart.functions import (
    date_with_fallback,
    fold_to_ascii,
    ground_city,
    ground_stadium,
    int_from_text,
    kickoff,
    normalize_round,
    outcome,
    remove_all_dots,
    remove_parentheticals,
    remove_trailing_dots,
    repair_encoding,
    score_parts,
    trim_space,
    utc_from_offset_text,
    winner,
)
from matchmart.functions.values import ratio_half_up, round_scaled_half_even
from matchmart.plans.feeds import apply_aliases
from matchmart.operators.keys import number_rows


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_repair_encoding(spark):
    values = ["KÃ¶ln", "Köln", "Łódź", None, "Ã"]
    assert one_col(spark, values, repair_encoding) == ["Köln", "Köln", "Łódź", None, "Ã"]


def test_parentheticals_by_profile(spark):
    value = ["North (N) End (E)"]
    assert one_col(spark, value, lambda c: trim_space(remove_parentheticals(c, "etl"))) == ["North  End"]
    assert one_col(spark, value, lambda c: trim_space(remove_parentheticals(c, "mart"), "mart")) == ["North End (E)"]


def test_venue_dots_by_profile(spark):
    assert one_col(spark, ["St. Ives.."], lambda c: trim_space(remove_all_dots(c))) == ["St Ives"]
    assert one_col(spark, ["St. Ives.."], lambda c: remove_trailing_dots(trim_space(c, "mart"))) == ["St. Ives"]


def test_trim_profiles(spark):
    # made-up padding: a tab, a no-break space and a thin space
    values = ["\t a  ", " b\t"]
    assert one_col(spark, values, lambda c: trim_space(c, "etl")) == ["a", "b"]
    assert one_col(spark, values, lambda c: trim_space(c, "mart")) == ["\t a", "b\t"]


def test_fold_to_ascii(spark):
    values = ["Müller", "Straße", "Øre", "Łódź", "naïve", "Ω", None]
    assert one_col(spark, values, fold_to_ascii) == ["Muller", "Strasse", "Ore", "Lodz", "naive", "Ω", None]


def test_team_aliases_replace_once(spark):
    rows = spark.createDataFrame([('rn">USA',), ("Atlantis",), ("A",), (None,)], "home_team string")
    aliases = spark.createDataFrame(
        [("USA", "team", "United States"), ("USA", "team", "United States"), ("A", "team", "B"), ("B", "team", "C"), ("A", "city", "Z")],
        "alias string, kind string, name string",
    )
    from matchmart.functions import clean_team_name

    cleaned = rows.select(clean_team_name(F.col("home_team")).alias("home_team"))
    out = apply_aliases(cleaned, aliases, "team", ["home_team"]).collect()
    assert sorted([r[0] for r in out], key=str) == sorted(["United States", "Atlantis", "B", None], key=str)


def test_rounds(spark):
    values = ["Group Q", "PRELIMINARY-Asia", "PRELIMINARY-Moon", "Matchday 2", " Final ", "1/4_FINAL", None]
    expected = ["group_stage", "qualification", "PRELIMINARY-Moon", "Matchday 2", "final", "quarter_final", None]
    assert one_col(spark, values, normalize_round) == expected


def test_scores_by_profile(spark):
    values = ["10-1 (3-0)", "aet 2-1", "xxx", None]
    etl = spark.createDataFrame([(v,) for v in values], "s string").select(*score_parts(F.col("s"), "etl")).collect()
    mart = spark.createDataFrame([(v,) for v in values], "s string").select(*score_parts(F.col("s"), "mart")).collect()
    assert [tuple(r) for r in etl] == [(10, 1), (None, None), (None, None), (None, None)]
    assert [tuple(r) for r in mart] == [(10, 1), (2, 1), (None, None), (None, None)]


def test_goals_from_text(spark):
    values = ["2", "2.0", " 3 ", "", "x", "2.5", None]
    assert one_col(spark, values, int_from_text) == [2, 2, 3, None, None, None, None]


def test_ground_split_by_profile(spark):
    values = ["Arena, Docks, Port", "Arena", None]
    assert one_col(spark, values, lambda c: ground_city(c, "etl")) == ["Docks", None, None]
    assert one_col(spark, values, lambda c: ground_city(c, "mart")) == ["Port", "", None]
    assert one_col(spark, values, lambda c: ground_stadium(c, "mart")) == ["Arena", "Arena", None]


def test_winner_and_outcome_with_null_score(spark):
    df = spark.createDataFrame([(None, 1, "A", "B"), (2, 1, "A", "B"), (0, 3, "A", "B")], "h int, a int, ht string, at string")
    w = [r[0] for r in df.select(winner(F.col("h"), F.col("a"), F.col("ht"), F.col("at"))).collect()]
    o = [r[0] for r in df.select(outcome(F.col("h"), F.col("a"))).collect()]
    assert w == ["draw", "A", "B"]
    assert o == ["draw", "home", "away"]


def test_date_fallback(spark):
    df = spark.createDataFrame(
        [("n/a", "1962-X"), ("2014-06-12 16:00:00", "2014-Y"), (None, "19x2-Z"), ("2018-06-14T13:00:00", None)],
        "d string, e string",
    )
    out = [r[0] for r in df.select(date_with_fallback(F.col("d"), F.col("e"))).collect()]
    assert out == [dt.datetime(1962, 1, 1), dt.datetime(2014, 6, 12, 16), None, dt.datetime(2018, 6, 14, 13)]


def test_utc_conversion(spark):
    values = ["2001-06-14T18:00:00+03:00", "2001-06-14T18:00:00-02:30", "2001-06-14T18:00:00Z", "bad"]
    expected = [dt.datetime(2001, 6, 14, 15), dt.datetime(2001, 6, 14, 20, 30), dt.datetime(2001, 6, 14, 18), None]
    assert one_col(spark, values, utc_from_offset_text) == expected


def test_kickoff_by_profile(spark):
    values = ["12 Jun 2014 - 17:00 ", "12 Jun 2014 - 17:00", "31 Feb 2014 - 10:00"]
    assert one_col(spark, values, lambda c: kickoff(c, "etl")) == [dt.datetime(2014, 6, 12, 17), dt.datetime(2014, 6, 12, 17), None]
    assert one_col(spark, values, lambda c: kickoff(c, "mart")) == [dt.date(2014, 6, 12), None, None]


def test_rounding_rules(spark):
    df = spark.createDataFrame([(21, 8), (1, 16), (201, 200), (5, 0)], "n long, d long")
    half_up = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    assert half_up == [2.63, 0.06, 1.01, None]
    even = [r[0] for r in df.select(round_scaled_half_even(F.try_divide(F.col("n"), F.col("d")), 2)).collect()]
    assert even[0] == 2.62
    rate = [r[0] for r in df.select(round_scaled_half_even(F.lit(1.0) / F.lit(16) * 100, 1)).collect()]
    assert rate[0] == 6.2


def test_number_rows_groups_and_order(spark):
    df = spark.createDataFrame([("team", "b"), ("team", "B"), ("city", "x"), ("team", "UNKNOWN"), ("city", "a")], "kind string, name string")
    out = {(r.kind, r.name): r.id for r in number_rows(df, ["name"], "id", group_by=["kind"]).collect()}
    assert out == {("team", "B"): 1, ("team", "UNKNOWN"): 2, ("team", "b"): 3, ("city", "a"): 1, ("city", "x"): 2}


def test_number_rows_is_gap_free_with_a_huge_tie(spark):
    rows = [(1,)] * 3000 + [(i,) for i in range(2, 1002)]
    df = spark.createDataFrame(rows, "k int").repartition(7)
    out = number_rows(df, ["k"], "id", split_ties=True)
    ids = sorted(r.id for r in out.collect())
    assert ids == list(range(1, len(rows) + 1))
    firsts = out.where(F.col("k") == 1).agg(F.max("id")).first()[0]
    assert firsts == 3000


def test_a_tie_group_of_a_third_of_the_rows_is_split_over_partitions(spark):
    hot = spark.range(20_000).select(F.lit(1).alias("k"))
    rest = spark.range(40_000).select((F.col("id") + 2).cast("int").alias("k"))
    df = hot.unionByName(rest.select(F.col("k").cast("int"))).repartition(8)
    # Small test data would otherwise be coalesced into one partition after the shuffle.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = number_rows(df, ["k"], "id", split_ties=True)
        sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 60_000
    assert max(sizes) < 20_000
