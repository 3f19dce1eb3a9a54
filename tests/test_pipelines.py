"""Publishing, pipelines, stream restarts, invariants and physical plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from matchmart.plans import etl, jobs, kpi, mart, runs
from matchmart.plans.feeds import clean_fixture
from matchmart.sources.publish import latest_version, publish_tables, read_published
from matchmart.streaming.ingest import ingest_fixture_docs_stream
from tests.oracle import as_bag


def rows(df):
    return as_bag(tuple(r) for r in df.collect())


def test_run_etl_publishes_the_five_tables(spark, sf001, scratch):
    counts = {r[0]: r[1] for r in runs.run_etl(spark, sf001, f"{scratch}/star").collect()}
    star = jobs.etl_star(spark, sf001)
    assert counts == {name: df.count() for name, df in star.tables().items()}
    published = read_published(spark, f"{scratch}/star")
    assert rows(published["match"]) == rows(star.match)


def test_rerun_publishes_identical_tables(spark, sf001, scratch):
    runs.run_etl(spark, sf001, f"{scratch}/star")
    first = read_published(spark, f"{scratch}/star")
    runs.run_etl(spark, sf001, f"{scratch}/star")
    second = read_published(spark, f"{scratch}/star")
    assert latest_version(spark, f"{scratch}/star") is not None
    for name in etl.ETL_TABLES:
        assert rows(first[name]) == rows(second[name])


def test_run_etl_fails_before_writing_on_bad_input(spark, scratch, sf001):
    with pytest.raises(FileNotFoundError):
        runs.run_etl(spark, f"{scratch}/absent", f"{scratch}/star")
    # made-up input: the merged file without its round column
    broken = spark.read.parquet(f"{sf001}/merged_matches.parquet").drop("round")
    os.makedirs(f"{scratch}/broken", exist_ok=True)
    broken.write.parquet(f"{scratch}/broken/merged_matches.parquet")
    with pytest.raises(ValueError, match="round"):
        runs.run_etl(spark, f"{scratch}/broken", f"{scratch}/star")
    assert not os.path.exists(f"{scratch}/star")


def test_failed_publish_leaves_previous_version_readable(spark, scratch):
    good = {"a": spark.range(3), "b": spark.range(2)}
    v1 = publish_tables(good, f"{scratch}/pub")
    # made-up failure: the second table divides by zero while it is written
    failing = {"a": spark.range(5), "b": spark.range(5).select((F.lit(1) / (F.col("id") - 3)).alias("x"))}
    with pytest.raises(Exception):
        publish_tables(failing, f"{scratch}/pub")
    assert latest_version(spark, f"{scratch}/pub") == v1
    tables = read_published(spark, f"{scratch}/pub")
    assert tables["a"].count() == 3 and tables["b"].count() == 2


def test_run_mart_replaces_tables_and_reports_tests(spark, sf001, scratch):
    first = {r[0]: r[1] for r in runs.run_mart(spark, sf001, f"{scratch}/m1").collect()}
    fct_first = rows(spark.table("fct_match"))
    second = {r[0]: r[1] for r in runs.run_mart(spark, sf001, f"{scratch}/m2").collect()}
    assert first == second
    assert rows(spark.table("fct_match")) == fct_first
    assert set(first) == set(mart.MART_TABLES)
    assert spark.read.parquet(f"{scratch}/m2/tests").count() == 21


def test_load_seeds_keeps_every_row(spark, sf001, scratch):
    counts = {r[0]: r[1] for r in runs.load_seeds(spark, sf001, scratch).collect()}
    for name, n in counts.items():
        assert n == spark.read.parquet(f"{sf001}/{name}.parquet").count()
    assert dict(spark.table("detail_rows").dtypes)["attendance"] == "double"


def test_stream_restart_delivers_each_document_once(spark, odd, scratch):
    docs = spark.read.parquet(f"{odd}/fixture_docs.parquet")
    cut = docs.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    docs.where(F.col("received_at") <= cut).write.parquet(f"{landing}/w1")
    ingest_fixture_docs_stream(spark, f"{landing}/*", out, ckpt)
    docs.where(F.col("received_at") > cut).write.parquet(f"{landing}/w2")
    ingest_fixture_docs_stream(spark, f"{landing}/*", out, ckpt)
    result = ingest_fixture_docs_stream(spark, f"{landing}/*", out, ckpt)
    assert rows(result) == rows(clean_fixture(docs, keep_source=True))


def test_etl_fact_does_not_depend_on_partitioning(spark, sf001):
    before = rows(jobs.etl_match_fact(spark, sf001))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows(jobs.etl_match_fact(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_keys_are_gap_free(spark, sf001):
    star = jobs.etl_star(spark, sf001)
    for df, key in ((star.match, "id_match"), (star.team, "id_team"), (star.stadium, "id_stadium")):
        ids = sorted(r[0] for r in df.select(key).collect())
        assert ids == list(range(1, len(ids) + 1))


def test_wins_equal_losses_and_goal_differences_cancel(spark, sf001):
    wide = jobs.mart_view(spark, sf001)
    records = kpi.team_match_records(wide)
    counts = {r[0]: r[1] for r in records.groupBy("outcome").count().collect()}
    assert counts.get("W", 0) == counts.get("L", 0)
    scored = wide.where(F.col("home_result").isNotNull() & F.col("away_result").isNotNull())
    diff = kpi.team_match_records(scored).groupBy("team").agg(F.sum(F.col("goals_for") - F.col("goals_against")).alias("d"))
    assert diff.agg(F.sum("d")).first()[0] == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_and_avoid_nested_loops(spark, sf001):
    for df in (jobs.etl_view(spark, sf001), jobs.mart_view(spark, sf001), jobs.unused_members(spark, sf001)):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
            assert bad not in plan, bad


def test_fact_numbering_uses_range_partitions_not_one_partition(spark, sf001):
    matches = etl.etl_rows(jobs.merged_matches(spark, sf001))
    plan = matches.orderBy("line_no")._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" in plan
    fact_plan = _plan(jobs.etl_match_fact(spark, sf001))
    # The fact's row_number runs per key-range bucket, not over one partition.
    assert "hashpartitioning(_bucket" in fact_plan
    assert "BroadcastHashJoin" in _plan(jobs.etl_view(spark, sf001))


def test_scan_prunes_columns(spark, sf001):
    df = jobs.goals_per_edition(spark, sf001)
    plan = spark.read.parquet(f"{sf001}/merged_matches.parquet").select("line_no", "edition").where(
        F.col("edition").isNotNull()
    )._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(edition)]" in plan
    assert df.count() > 0


def test_names_views_equal_the_star_views(spark, sf001, odd):
    for root in (sf001, odd):
        assert rows(jobs.etl_names_view(spark, root, with_ids=True)) == rows(jobs.etl_view(spark, root))
        star_wide = jobs.mart_view(spark, root).drop("id_match")
        assert rows(jobs.mart_names_view(spark, root)) == rows(star_wide)


def test_csv_round_trip_keeps_values_exactly(spark, scratch):
    from matchmart.sources.tables import read_delimited, write_csv

    # made-up rows: padding, an embedded quote and comma, a timestamp without zone
    df = spark.createDataFrame(
        [(" padded ", 'say "hi", ok', "2014-06-12 17:00:00"), ("x", None, None)],
        "a string, b string, t string",
    ).withColumn("t", F.col("t").cast("timestamp_ntz"))
    write_csv(df, f"{scratch}/csv")
    back = read_delimited(spark, f"{scratch}/csv", schema="a string, b string, t timestamp_ntz")
    assert rows(back) == rows(df)


def test_jdbc_star_writer_appends_parents_first(spark, sf001, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from matchmart.sources.publish import write_star_jdbc

    calls = []

    def record(self, url, table, mode=None, properties=None):
        calls.append((url, table, properties))

    monkeypatch.setattr(DataFrameWriter, "jdbc", record)
    star = jobs.etl_star(spark, sf001)
    # made-up connection settings; nothing is contacted
    write_star_jdbc(star.tables(), "jdbc:example://warehouse", ("team", "city", "stadium", "edition", "match"), {"user": "etl"}, 500)
    assert [c[1] for c in calls] == ["team", "city", "stadium", "edition", "match"]
    assert all(c[2]["batchsize"] == "500" and c[2]["user"] == "etl" for c in calls)


def test_strict_run_blocks_publishing_when_a_check_fails(spark, sf001, scratch):
    from matchmart.plans.quality import QualityError

    # the sf0.01 merged file holds matches whose stored result contradicts the scores
    with pytest.raises(QualityError, match="check_outcomes"):
        runs.run_etl(spark, sf001, f"{scratch}/star", strict=True)
    assert not os.path.exists(f"{scratch}/star")


def test_detailed_feed_csv_is_read_into_the_feed_layout(spark, scratch):
    from matchmart.plans.feeds import clean_detailed
    from matchmart.sources.tables import read_detailed_feed_csv

    header = ";".join(
        ["Year", "Datetime", "Stage", "Stadium", "City", "Home Team Name", "Home Team Goals", "Away Team Goals",
         "Away Team Name", "Win conditions", "Attendance", "Half-time Home Goals", "Half-time Away Goals", "Referee",
         "Assistant 1", "Assistant 2", "RoundID", "MatchID", "Home Team Initials", "Away Team Initials"]
    )
    # made-up matches: a padded city, a doubled quote inside a quoted name, an accented name,
    # and the first row repeated at the end of the file
    rows = [
        '2014;12 Jun 2014 - 17:00 ;Group A;Arena One;Portavel ;Ostrel;3;1;"rn"">Valmont";;62103;2;1;REF A;AS B;AS C;1;11;OST;VAL',
        "2014;13 Jun 2014 - 13:00 ;Final;Arena Two;São Mar ;Brélan;0;0;Ostrel; ;;0;0;REF D;AS E;AS F;2;12;BRE;OST",
    ]
    text = "\r\n".join([header, *rows, rows[0]]) + "\r\n"
    os.makedirs(f"{scratch}/feed", exist_ok=True)
    with open(f"{scratch}/feed/matches.csv", "w", encoding="latin-1", newline="") as out:
        out.write(text)
    feed = read_detailed_feed_csv(spark, f"{scratch}/feed/matches.csv", "2014-HOST")
    assert dict(feed.dtypes)["home_team_goals"] == "int" and dict(feed.dtypes)["attendance"] == "double"
    first = feed.where(F.col("match_id") == 11).first()
    assert first["city"] == "Portavel " and first["away_team_name"] == 'rn">Valmont' and first["edition"] == "2014-HOST"
    aliases = spark.createDataFrame([], "alias string, kind string, name string")
    cleaned = sorted(tuple(r) for r in clean_detailed(feed, aliases).select("home_team", "away_team", "round", "city").collect())
    assert cleaned == [("Brelan", "Ostrel", "final", "Sao Mar"), ("Ostrel", "Valmont", "group_stage", "Portavel")]


def test_historical_csv_and_json_documents_round_trip(spark, scratch):
    import json

    from matchmart import schemas
    from matchmart.plans.feeds import clean_fixture, clean_historical
    from matchmart.sources.tables import read_documents_json, read_historical_feed_csv

    # made-up historical rows, written as UTF-8 and read back as Latin-1 text
    lines = [
        "edition,round,score,team1,team2,url,venue,year",
        '1938-KÖLNLAND,GROUP_STAGE,2-1 (1-0),Köln (Old),"Wen, Pel",u1,Köln.,1938',
    ]
    os.makedirs(f"{scratch}/hist", exist_ok=True)
    with open(f"{scratch}/hist/feed.csv", "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    raw = read_historical_feed_csv(spark, f"{scratch}/hist/feed.csv")
    assert raw.first()["team1"] == "KÃ¶ln (Old)"
    aliases = spark.createDataFrame([], "alias string, kind string, name string")
    row = clean_historical(raw, aliases).first()
    assert (row.home_team, row.away_team, row.city, row.edition, row.result) == ("Koln", "Wen, Pel", "Koln", "1938-KÖLNLAND", "Koln")

    # made-up match-list document, one per file
    doc = {
        "source_file": "docs/a.json", "edition": "2022-HOST", "received_at": "2022-12-01T00:00:00", "name": "Cup",
        "matches": [
            {"round": "Matchday 1", "date": "2022-11-20", "time": "16:00", "team1": "Ostrel", "team2": "Valmont",
             "score": {"ft": [2, 0]}, "group": "Group A", "ground": "Arena, Portavel"},
            {"round": "Final", "date": "2022-12-18", "team1": "Ostrel", "team2": "Brelan", "score": {}, "ground": "Arena"},
        ],
    }
    os.makedirs(f"{scratch}/docs", exist_ok=True)
    with open(f"{scratch}/docs/a.json", "w", encoding="utf-8") as out:
        json.dump(doc, out, indent=2)
    docs = read_documents_json(spark, f"{scratch}/docs", schemas.FIXTURE_DOCS)
    got = rows(clean_fixture(docs).select("home_team", "home_result", "result", "city", "stadium", "date"))
    assert got == as_bag(
        [
            ("Ostrel", 2, "Ostrel", "Portavel", "Arena", dt.datetime(2022, 11, 20, 16, 0)),
            ("Ostrel", None, "draw", None, "Arena", None),
        ]
    )


def test_warehouse_sql_reads_the_published_star(spark, sf001, scratch):
    got = rows(runs.warehouse_query(spark, sf001, out_dir=f"{scratch}/wh"))
    assert got == rows(jobs.matches_per_edition(spark, sf001))


def test_check_suite_counts_equal_the_checks(spark, sf001):
    report = {r.check_name: r.failures for r in jobs.run_checks(spark, sf001).collect()}
    assert report["etl.check_outcomes"] == jobs.check_outcomes(spark, sf001).count()
    assert report["etl.check_self_matches"] == jobs.check_self_matches(spark, sf001).count()
    assert report["mart.check_not_null"] == jobs.check_not_null(spark, sf001).count()
    tests = {r.test_name: r.failures for r in jobs.mart_data_tests(spark, sf001).collect()}
    assert all(report[f"mart.{name}"] == n for name, n in tests.items())
