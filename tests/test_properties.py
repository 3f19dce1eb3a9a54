"""Property checks of column functions against plain Python on generated values."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchmart.functions import int_from_text, trim_space
from matchmart.functions.values import ratio_half_up

SPACES = st.sampled_from([" ", "\t", "\n", " ", " ", "　", "\x1c", " "])
TEXT = st.lists(st.one_of(SPACES, st.characters(codec="utf-8")), max_size=12).map("".join)


@settings(max_examples=5, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=200))
def test_etl_trim_matches_python_strip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(trim_space(F.col("x"))).collect()]
    assert got == [v.strip() for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**6)), min_size=1, max_size=200))
def test_ratio_half_up_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"), 2)).collect()]
    expected = [float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == expected


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-(10**6), 10**6), min_size=1, max_size=100))
def test_goals_text_round_trip(spark, numbers):
    texts = [str(n) for n in numbers] + [f"{n}.0" for n in numbers]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    got = [r[0] for r in df.select(int_from_text(F.col("x"))).collect()]
    assert got == numbers + numbers
