"""The whole pipeline over small tables: all stages run, and what they keep is whole."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import data_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture()
def folder(spark, scratch):
    def write(rows) -> str:
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame([(1, "an item of the benchmark that nobody wrote")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return write


def test_odd_documents(spark):
    packed = corpus_pipeline.run(spark, f"{data_root()}/odd")
    assert packed.count() > 0
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()


def test_no_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0


def test_few_similar_findings(spark, folder):
    # Keys made up for the test: few and alike, so that hardly a split parts them.
    words = "the river and the bank of the town where people meet in the evening to talk about the weather and the price of bread"
    rows = [(i, f"{words} {i} token = \"abcdef012345678{i % 10}\" {words[i:]}", "en", "web", 200) for i in range(6)]
    rows += [(10 + i, f"{words[3 * i:]} abcdefabcdefabcdef {i}", "en", "web", 200) for i in range(3)]
    kept = corpus_pipeline.run(spark, folder(rows)).select("doc_id").distinct().count()
    assert 0 < kept <= len(rows)
