"""Continuous cleaning of match documents as their files arrive.

A file stream source picks up new Parquet files of documents (oldest first); each micro-batch
is flattened and cleaned exactly as the batch jobs do it, and appended to a Parquet sink. The
sink's commit log and the query's checkpoint record progress, so a restarted query resumes
after the last committed batch and delivers every document's rows exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchmart import schemas
from matchmart.plans.feeds import clean_bracket, clean_fixture


def ingest_documents(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    clean: Callable[[DataFrame], DataFrame],
    output_dir: str,
    checkpoint_location: str,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
) -> DataFrame:
    """Run the cleaning stream over the files in ``source_dir``.

    With ``available_now`` the query processes every file present, in bounded micro-batches,
    then stops; otherwise it keeps running and the caller manages the returned query's
    lifetime. Returns the cleaned rows committed so far.
    """
    documents = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .parquet(source_dir)
    )
    writer = (
        clean(documents)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()
    return spark.read.parquet(output_dir)


def ingest_fixture_docs_stream(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_location: str, available_now: bool = True
) -> DataFrame:
    """Clean arriving match-list documents; each row keeps its document's ``source_file``."""
    return ingest_documents(
        spark,
        source_dir,
        schemas.FIXTURE_DOCS,
        lambda docs: clean_fixture(docs, keep_source=True),
        output_dir,
        checkpoint_location,
        available_now=available_now,
    )


def ingest_bracket_docs_stream(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_location: str, available_now: bool = True
) -> DataFrame:
    """Clean arriving bracket documents; ids resolve within each document's own row."""
    return ingest_documents(
        spark,
        source_dir,
        schemas.BRACKET_DOCS,
        lambda docs: clean_bracket(docs, keep_source=True),
        output_dir,
        checkpoint_location,
        available_now=available_now,
    )
