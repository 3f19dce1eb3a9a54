"""From raw documents to packed training sequences.

Each stage takes (session, documents, folder of Parquet tables) and returns the documents it
keeps, cleaned, with all their columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import decontaminate, language, packing, secret_scan, simhash
from matchmart.llm.common import read_columns, stored


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the language found into ``lang``; texts that have none, such as bare numbers, go."""
    return language.relabel(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(spark, docs, shingle_words=3, max_bits=2)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out; documents that are mostly such passages go."""
    benchmark = read_columns(spark, sf_dir, "benchmark", "item_id", "text")
    return _recounted(decontaminate.remove_passages(spark, docs, benchmark))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords by a placeholder."""
    scanner = secret_scan.train_scanner(docs.select("doc_id", "text", F.col("source").alias("path")))
    return _recounted(secret_scan.redact_secrets(spark, docs, scanner, path="source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4,096 tokens."""
    return packing.pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each to what the one before stored."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
