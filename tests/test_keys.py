"""Numbering by a unique key, for dense keys and for keys with an outlier."""

from __future__ import annotations

import pytest

from matchmart.operators.keys import number_by_unique_key


@pytest.mark.parametrize("outliers", [[], [9_000_000_000_000_000_000], [-(2**62), 2**62]])
def test_numbers_follow_the_key(spark, outliers):
    keys = [*range(0, 900, 3), *outliers]
    df = spark.createDataFrame([(key, str(key)) for key in reversed(keys)], "line long, text string")
    found = number_by_unique_key(df, "line", "place", rows_per_bucket=50)
    assert sorted(map(tuple, found.collect())) == [(key, str(key), place) for place, key in enumerate(sorted(keys), 1)]
    # Rows are spread by their number, not by the range that an outlier stretches.
    assert ("_bucket" in found._jdf.queryExecution().toString()) == (not outliers)
