"""Reading the feeds and writing cleaned tables: Parquet, CSV, catalog tables and JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmart import schemas, vocab
from matchmart.functions import date_with_fallback, int_from_text
from matchmart.operators.relational import rename_columns, require_columns


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of one Parquet table per name."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read Parquet, with a declared schema when one is given. A missing path raises
    ``FileNotFoundError``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            raise FileNotFoundError(path) from err
        raise


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the raw feeds by name with its declared schema; a column that the file lacks
    raises ``ValueError``."""
    path, schema = table_path(root, name), schemas.RAW_TABLES.get(name)
    if schema is not None:
        require_columns(read_parquet(spark, path), StructType.fromDDL(schema).fieldNames())
    return read_parquet(spark, path, schema)


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    encoding: str = "UTF-8",
    schema: str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read a headed delimited file; doubled quotes inside a quoted field are escapes.

    Values are read as given: surrounding spaces kept, an empty field is NULL, and so is the
    text ``null_value`` when one is named.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", "ISO-8859-1" if encoding.lower() in ("latin1", "latin-1") else encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def typed_merged_matches(raw: DataFrame) -> DataFrame:
    """Canonical typed rows from the merged match file read as text.

    Fails naming any missing canonical column. Goals become integers (``2.0`` counts, bad text
    is NULL); each date is parsed on its own, falling back to 1 January of the edition's year.
    Other columns, ``line_no`` included, pass unchanged.
    """
    require_columns(raw, vocab.CANONICAL_COLUMNS)
    extra = [c for c in raw.columns if c not in vocab.CANONICAL_COLUMNS]
    typed = {
        "home_result": int_from_text(F.col("home_result")),
        "away_result": int_from_text(F.col("away_result")),
        "date": date_with_fallback(F.col("date"), F.col("edition")),
    }
    leading = [c for c in extra if c == "line_no"]
    trailing = [c for c in extra if c != "line_no"]
    return raw.select(
        *leading,
        *[typed.get(c, F.col(c)).alias(c) for c in vocab.CANONICAL_COLUMNS],
        *trailing,
    )


def read_merged_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read the merged match file (Parquet, all values as text) as typed canonical rows."""
    raw = read_parquet(spark, path)
    return typed_merged_matches(raw)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """UTF-8 CSV with a header; values written exactly (no trimming), timestamps with a space."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .option("dateFormat", "yyyy-MM-dd")
        .option("escape", '"')
        .csv(path)
    )


def load_seed(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    location: str,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Store ``df`` as catalog table ``name`` at ``location``, replacing an earlier table of
    that name. Listed columns are cast (strictly) to the given types."""
    if column_types:
        df = df.select(*[F.col(c).cast(column_types[c]).alias(c) if c in column_types else F.col(c) for c in df.columns])
    df.write.mode("overwrite").option("path", location).format("parquet").saveAsTable(name)
    return spark.table(name)


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, batch_size: int = 1000) -> None:
    """Append rows to a relational table by column name, in parameterised batches.

    Each partition commits on its own, so a failed job may leave a partial append; callers that
    need all-or-nothing publish to Parquet versions instead.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode("append").jdbc(url, table, properties=props)


def read_detailed_feed_csv(
    spark: SparkSession, path: str, edition: str, sep: str = ";", encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Read the detailed feed's delimited file (headed, ``;``-separated, Latin-1 by default)
    into the layout of ``detail_rows``: headers checked and renamed, goals, years and ids read
    as integers, attendance as a double, and the file's ``edition`` added. Text is kept as
    written, spaces included; an empty field is NULL."""
    raw = read_delimited(spark, path, sep=sep, encoding=encoding)
    renamed = rename_columns(raw, vocab.DETAILED_FEED_HEADERS)
    types = dict(
        (f.split(" ")[0], f.split(" ")[1]) for f in (part.strip() for part in schemas.DETAIL_ROWS.split(","))
    )
    return renamed.select(
        *[
            (F.lit(edition) if name == "edition" else F.col(name)).cast(types[name]).alias(name)
            for name in types
        ]
    )


def read_historical_feed_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read the historical feed's comma-separated file with its declared columns. The file's
    UTF-8 bytes are decoded as Latin-1 by default, as the feed has always been read; the
    cleaning job repairs the resulting text."""
    return read_delimited(spark, path, sep=",", encoding=encoding, schema=schemas.HISTORY_ROWS)


def read_documents_json(spark: SparkSession, path: str, schema: str, multi_line: bool = True) -> DataFrame:
    """Read match documents from JSON files with a declared nested schema: one document per
    file (``multi_line``) or one per line. Maps keep their keys; absent keys are NULL. A
    whole-file document is read by one task, so parallelism comes from many files."""
    return spark.read.schema(schema).option("multiLine", multi_line).option("mode", "PERMISSIVE").json(path)
