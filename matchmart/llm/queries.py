"""Runnable text jobs of (session, folder of Parquet tables) with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.llm import (
    archive,
    centroids,
    decontaminate,
    language,
    language_model,
    neighbours,
    packing,
    repeats,
    secret_scan,
    simhash,
    similar_sets,
    toxicity,
)
from matchmart.llm.common import read_columns, remainder


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(spark, read_columns(spark, folder, "documents", "doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    return packing.pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "lang")
    found = language.identify_languages(spark, docs, docs.where(remainder("doc_id", 4) != 2))
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    benchmark = read_columns(spark, folder, "benchmark", "item_id", "text")
    found = decontaminate.find_passages(spark, docs, benchmark)
    return decontaminate.contamination_report(found.withColumn("doc_id", F.col("doc_id").cast("long")))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Keys, tokens and passwords in all documents."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text", F.col("source").alias("path"))
    return secret_scan.find_secrets(spark, docs, secret_scan.train_scanner(docs))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = read_columns(spark, folder, "embeddings", "vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back."""
    pages, bundles = read_columns(spark, folder, "pages", "page_id", "url", "html"), archive.archive_folder(spark)
    index = archive.write_bundles(spark, pages, bundles, date="2024-01-01T00:00:00Z")
    records = archive.read_records(index, bundles)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    labels = read_columns(spark, folder, "labels", "doc_id", F.col("toxic").alias("label")).where(remainder("doc_id", 4) != 2)
    found = toxicity.score_toxicity(spark, docs, labels)
    held_out = (remainder("doc_id", 4) == 2).alias("held_out")
    return found.select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document under a language model of four fifths of them."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    found = language_model.score_documents(spark, docs, docs.where(remainder("doc_id", 5) != 1))
    return found.withColumn("held_out", remainder("doc_id", 5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeats.remove_repeats(spark, read_columns(spark, folder, "documents", "doc_id", "text"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return similar_sets.similar_documents(spark, read_columns(spark, folder, "documents", "doc_id", "text"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings in 40 clusters."""
    return centroids.cluster_vectors(spark, read_columns(spark, folder, "embeddings", "vec_id", "embedding"))
