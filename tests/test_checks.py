"""Every check finds violations planted in small invented tables, and stays empty on clean
ones; star building follows its edge-case rules."""

from __future__ import annotations

import datetime as dt

from matchmart.plans import etl, kpi, mart, quality

FACT = "id_match bigint, date timestamp_ntz, round string, home_result int, away_result int, result string, id_home_team bigint, id_away_team bigint, id_stadium bigint, id_edition bigint"
MART_FACT = FACT.replace("date timestamp_ntz", "date date")


def ids(df, col="id_match"):
    return sorted(r[col] for r in df.collect())


def test_range_check_finds_negative_scores_and_early_dates(spark):
    fact = spark.createDataFrame(
        [
            (1, dt.datetime(1950, 1, 1), "final", 1, 0, "A", 1, 2, 1, 1),
            (2, dt.datetime(1950, 1, 1), "final", -1, 0, "B", 1, 2, 1, 1),
            (3, dt.datetime(1899, 12, 31), "final", 1, 1, "draw", 1, 2, 1, 1),
            (4, None, "final", None, 0, "draw", 1, 2, 1, 1),
        ],
        FACT,
    )
    out = {r.id_match: r.problem for r in quality.check_range(fact).collect()}
    assert out == {2: "negative_score", 3: "early_date"}


def test_unique_check_groups_names_ignoring_case_and_accents(spark):
    # made-up names that differ only in case and accents
    team = spark.createDataFrame([(1, "Pelráan"), (2, "pelraan"), (3, "Other")], "id_team bigint, team_name string")
    assert [tuple(r) for r in quality.check_unique(team).collect()] == [("pelraan", 2)]


def test_accepted_values_and_not_null(spark):
    fact = spark.createDataFrame(
        [
            (1, dt.date(2000, 1, 1), "Final", 1, 0, "home", 1, 2, 1, 1),
            (2, dt.date(2000, 1, 1), "Final", 1, 0, "Home", 1, 2, 1, 1),
            (3, None, "Final", 1, 0, None, 1, 2, 1, 1),
            (4, dt.date(2000, 1, 1), "Final", 1, 0, "away", 1, None, 1, 1),
        ],
        MART_FACT,
    )
    assert ids(quality.check_accepted_values(fact)) == [2]
    assert ids(quality.check_not_null(fact)) == [3, 4]
    tests = {r.test_name: r.failures for r in quality.mart_data_tests(_mart_tables(spark, fact)).collect()}
    assert tests["fct_match.result.accepted_values"] == 1
    assert tests["fct_match.result.not_null"] == 1
    assert tests["fct_match.id_away_team.not_null"] == 1
    assert tests["dim_edition.year.unique"] == 2


def _mart_tables(spark, fact):
    return {
        "dim_team": spark.createDataFrame([(1, "A"), (2, "B")], "id_team bigint, team_name string"),
        "dim_city": spark.createDataFrame([(1, "X")], "id_city bigint, city_name string"),
        "dim_stadium": spark.createDataFrame([(1, "S", 1), (2, "T", None)], "id_stadium bigint, stadium_name string, id_city bigint"),
        "dim_edition": spark.createDataFrame([(1, "H", 2000), (2, "I", 2000)], "id_edition bigint, edition_name string, year int"),
        "fct_match": fact,
    }


def test_references_and_unused_members(spark):
    fact = spark.createDataFrame(
        [
            (1, dt.date(2000, 1, 1), "Final", 1, 0, "home", 1, 1, 1, 1),
            (2, dt.date(2000, 1, 1), "Final", 1, 0, "home", 1, 1, 2, 1),
            (3, dt.date(2000, 1, 1), "Final", 1, 0, "home", 1, 1, 9, 1),
            (4, dt.date(2000, 1, 1), "Final", 1, 0, "home", 1, 1, None, 1),
        ],
        MART_FACT,
    )
    t = _mart_tables(spark, fact)
    broken = {r.id_match: r.broken_at for r in quality.check_references(fact, t["dim_stadium"], t["dim_city"]).collect()}
    assert broken == {2: "city", 3: "stadium", 4: "stadium"}
    unused = {(r.kind, r.id) for r in quality.unused_members(t["dim_team"], t["dim_city"], t["dim_stadium"], t["dim_edition"], fact).collect()}
    assert unused == {("team", 2), ("edition", 2)}


def test_group_size_and_expected_years(spark):
    rows = [(i, dt.date(2000, 1, 1), "Group A", 1, 0, "home", 1, 2, 1, 1) for i in range(1, 64)]
    rows += [(64, dt.date(2000, 1, 1), "Final", 1, 0, "home", 1, 2, 1, 1), (65, dt.date(2000, 1, 1), "Final", 1, 0, "home", 1, 2, 1, 1)]
    rows += [(66, dt.date(1990, 1, 1), "Group A", 1, 0, "home", 1, 2, 1, 2)]
    fact = spark.createDataFrame(rows, MART_FACT)
    edition = spark.createDataFrame([(1, "H", 2000), (2, "I", 1990)], "id_edition bigint, edition_name string, year int")
    out = {(r.rule, r.id_edition): r.n for r in quality.check_group_size(fact, edition).collect()}
    assert out == {("match_count", 1): 65, ("final_count", 1): 2}
    missing = [r.year for r in quality.check_expected_members(spark, edition, (2000, 2014)).collect()]
    assert missing == [2014]


def test_outcome_and_self_match_checks(spark):
    view = spark.createDataFrame(
        [(1, "A", "B", 2, 1, "A"), (2, "A", "B", 2, 1, "B"), (3, "A", "A", 0, 0, "draw"), (4, "A", "B", 1, 1, None)],
        "id_match bigint, home_team string, away_team string, home_result int, away_result int, result string",
    )
    assert ids(quality.check_outcomes(view)) == [2, 4]
    fact = spark.createDataFrame(
        [(1, None, "final", 1, 0, "A", 1, 2, 1, 1), (2, None, "final", 0, 0, "draw", 3, 3, 1, 1)], FACT
    )
    assert ids(quality.check_self_matches(fact)) == [2]


def matches(spark, rows):
    schema = "line_no bigint, home_team string, away_team string, home_result int, away_result int, result string, date timestamp_ntz, round string, city string, stadium string, edition string"
    return spark.createDataFrame(rows, schema)


def test_unknown_stadiums_are_scoped_and_take_their_first_city(spark):
    d = dt.datetime(1930, 1, 1)
    rows = [
        (3, "Ana", "Bel", 1, 0, "Ana", d, "final", "Second", None, "1930-X"),
        (1, "Ana", "Bel", 1, 0, "Ana", d, "final", "First", None, "1930-X"),
        (2, "Cor", "Dun", 1, 0, "Cor", d, "final", "Third", "UNKNOWN", "1934-Y"),
        (5, "Cor", "Dun", 1, 0, "Cor", d, "final", "Fourth", None, "1934-Y"),
        (6, "A1", "Bel", 1, 0, "A1", d, "final", "Fifth", None, "1938-Z"),
        (7, "Ana", "Bel", 1, 0, "Ana", d, "Qualification", "Sixth", None, "1938-Z"),
        (8, "Ana", "Bel", None, 0, "Ana", d, "final", "Seventh", None, "1938-Z"),
        (9, "Ana", "B", 1, 0, "Ana", d, "final", "Eighth", None, "1938-Z"),
    ]
    star = etl.build_etl_star(etl.etl_rows(matches(spark, rows)))
    stadiums = {r.stadium_name: r.id_city for r in star.stadium.collect()}
    cities = {r.id_city: r.city_name for r in star.city.collect()}
    assert {k: cities[v] for k, v in stadiums.items()} == {"UNKNOWN_1930-X": "First", "UNKNOWN_1934-Y": "Third"}
    assert star.match.count() == 4
    assert ids(star.match) == [1, 2, 3, 4]


def test_dimensions_fill_nulls_before_numbering(spark):
    d = dt.datetime(1930, 1, 1)
    rows = [(1, "bo", "Bo", 1, 0, "bo", d, "final", "c", "s", "e"), (2, None, "UNKNOWN", 1, 0, "x", d, "final", None, "s", None)]
    star = etl.build_etl_star(etl.etl_rows(matches(spark, rows)))
    assert sorted((r.id_team, r.team_name) for r in star.team.collect()) == [(1, "Bo"), (2, "UNKNOWN"), (3, "bo")]
    assert sorted(r.city_name for r in star.city.collect()) == ["UNKNOWN", "c"]
    assert sorted(r.stadium_name for r in star.stadium.collect()) == ["s"]


def test_round_groups_ignore_case(spark):
    view = spark.createDataFrame([("final",), ("Final",), ("Group C",), ("group_stage",)], "round string")
    out = {r["round"]: r.nb_matches for r in kpi.matches_per_round(view).collect()}
    assert out == {"final": 2, "Group C": 1, "group_stage": 1}


def test_weighted_and_unweighted_averages_differ(spark):
    view = spark.createDataFrame([(3, 3)], "home_result int, away_result int").unionByName(
        spark.createDataFrame([(1, 1), (2, 0), (0, 2)], "home_result int, away_result int")
    )
    assert kpi.overall_avg_goals(view).first()[0] == 3.0
    wide = spark.createDataFrame([(1, 6), (2, 2), (2, 2), (2, 2)], "edition_year int, total_goals int")
    assert kpi.mean_of_edition_averages(wide).first()[0] == 4.0


def test_one_stadium_name_in_two_cities_gives_two_stadiums(spark):
    empty_history = spark.createDataFrame([], "edition string, round string, score string, team1 string, team2 string, url string, venue string, year int")
    empty_detail = spark.createDataFrame([], "edition string, year int, datetime string, stage string, stadium string, city string, home_team_name string, home_team_goals int, away_team_goals int, away_team_name string, win_conditions string, attendance double, half_time_home_goals int, half_time_away_goals int, referee string, assistant_1 string, assistant_2 string, round_id bigint, match_id bigint, home_team_initials string, away_team_initials string")
    flat = spark.createDataFrame(
        [("2018-HOST", "Group A", dt.date(2018, 6, 1), "A", "B", "Arena, North", 1, 0), ("2018-HOST", "Group A", dt.date(2018, 6, 2), "C", "D", "Arena, South", 0, 0)],
        "edition string, round string, date date, team1 string, team2 string, ground string, home_result int, away_result int",
    )
    fixture = spark.createDataFrame([], "edition string, round string, date date, time string, team1 string, team2 string, `group` string, ground string, home_result int, away_result int")
    star = mart.build_mart_star(mart.MartFeeds(empty_history, empty_detail, flat, fixture))
    assert star.dim_stadium.count() == 2
    wide = mart.match_wide(star)
    assert sorted((r.home_team, r.city_name) for r in wide.collect()) == [("A", "North"), ("C", "South")]


def test_stadium_scope_rules(spark):
    stadium = spark.createDataFrame(
        [(1, "UNKNOWN_1930-X", 1), (2, "UNKNOWN_1930-X", 1), (3, "Centenario 1930", 1), (4, "Pocitos", 1), (5, "Elsewhere", 2)],
        "id_stadium bigint, stadium_name string, id_city bigint",
    )
    city = spark.createDataFrame([(1, "Montevideo"), (2, "Other")], "id_city bigint, city_name string")
    out = sorted(tuple(r) for r in quality.check_stadium_scope(stadium, city, "Montevideo", "1930").collect())
    assert out == [("duplicate_unknown", "UNKNOWN_1930-X"), ("missing_token", "Pocitos")]


def test_row_bounds_report_tables_outside_them(spark):
    tables = {"few": spark.range(2), "many": spark.range(5), "exact": spark.range(3), "empty": spark.range(0), "free": spark.range(1)}
    found = quality.check_row_bounds(tables, {"few": (3, None), "many": (1, 4), "exact": (3, 3)})
    assert {tuple(row) for row in found.collect()} == {("few", 2, 3, None), ("many", 5, 1, 4), ("empty", 0, 1, None)}
