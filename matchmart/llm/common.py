"""Helpers shared by the text jobs: table columns, Arrow batches, stored results, held-out rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from matchmart.session import fresh_dir


def read_columns(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table in ``folder``; other columns are never read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage and keeps the rows when executors are lost.
    """
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the column's text modulo ``divisor``; a NULL counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % divisor


def hashed_sample(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of all their columns."""
    share = min(1.0, rows / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(*df.columns), F.lit(1_000_003)) < share * 1_000_003)


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """A text column of a batch as UTF-8 bytes, NULL as empty."""
    return [value or b"" for value in batch.column(column).cast(pa.binary()).to_pylist()]


class _WordHashes(dict):
    """Hashes of words, each computed once and forgotten when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """The 64-bit hash of every word."""
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def map_slices(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    rows: int = 2000,
) -> DataFrame:
    """Apply ``function`` to Arrow slices of at most ``rows`` rows, so a task's memory is bounded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield function(batch.slice(start, rows))
        # Workers stay for later tasks; their free memory should not.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
