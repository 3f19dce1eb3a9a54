"""All-or-nothing publishing of a set of tables as one version.

Each run writes its tables under ``<root>/tables/<table>/version=<version>`` and, only after every
table is written, a one-row commit record under ``<root>/commits/version=<version>``. Readers
take the newest committed version, so a run that stops midway is never seen and the previous
version stays readable and complete. Earlier versions are left in place. A version can extend an
earlier one: its record then lists the versions whose files make it up, and only new rows are
written. In the catalog, each table is a view of the newest committed version, so that one record
moves all of them together.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmart.sources.tables import write_jdbc


def new_version() -> str:
    """A version id that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _location(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/tables/{table}/version={version}"


def publish_tables(tables: Mapping[str, DataFrame], root: str, version: str | None = None, extends: str | None = None) -> str:
    """Write every table of one version, then its commit record; returns the version id.

    With ``extends``, the tables hold rows to add to that committed version, whose files stay as
    they are and become part of the new one.
    """
    version = version or new_version()
    spark = next(iter(tables.values())).sparkSession
    parts, before = [version], {}
    if extends is not None:
        earlier = committed_versions(spark, root).where(F.col("version") == extends).collect()
        if {row["table_name"] for row in earlier} != set(tables):
            raise ValueError(f"version {extends} does not hold the tables {', '.join(tables)}")
        parts = earlier[0]["parts"] + parts
        before = {row["table_name"]: row["row_count"] for row in earlier}
    counts = []
    for name, df in tables.items():
        path = _location(root, name, version)
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, before.get(name, 0) + spark.read.schema(df.schema).parquet(path).count(), parts))
    record = spark.createDataFrame(counts, "table_name string, row_count bigint, parts array<string>").withColumn(
        "published_at", F.current_timestamp()
    )
    record.coalesce(1).write.mode("errorifexists").json(f"{root.rstrip('/')}/commits/version={version}")
    return version


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """``version, table_name, row_count, parts`` of every committed version; ``parts`` are the versions
    whose files make it up."""
    schema = "table_name string, row_count bigint, parts array<string>, published_at timestamp, version string"
    records = spark.read.schema(schema).json(f"{root.rstrip('/')}/commits")
    return records.select("version", "table_name", "row_count", F.coalesce("parts", F.array("version")).alias("parts"))


def latest_version(spark: SparkSession, root: str) -> str | None:
    try:
        row = committed_versions(spark, root).agg(F.max("version")).collect()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise
    return row[0][0] if row else None


def read_published(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame]:
    """The tables of one committed version (the newest by default)."""
    version = version or latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    tables = committed_versions(spark, root).where(F.col("version") == version).collect()
    return {t["table_name"]: spark.read.parquet(*[_location(root, t["table_name"], part) for part in t["parts"]]) for t in tables}


def published_counts(spark: SparkSession, root: str, version: str) -> DataFrame:
    """``table_name, row_count`` recorded in the commit of ``version``."""
    return committed_versions(spark, root).where(F.col("version") == version).select("table_name", "row_count")


def register_newest(spark: SparkSession, root: str, names: Iterable[str], database: str | None = None) -> None:
    """Make each table of ``root`` visible in the catalog under its own name.

    Every name becomes a view of the newest committed version, looked up when a query runs.
    Publishing another version therefore changes all of them at once, without touching the
    catalog. Only names that do not yet lead to ``root`` are replaced.
    """
    base = root.rstrip("/")
    for name in names:
        qualified = f"{database}.{name}" if database else name
        columns = ", ".join(f"`{c}`" for c in spark.read.parquet(f"{base}/tables/{name}").columns if c != "version")
        text = (
            f"SELECT {columns} FROM parquet.`{base}/tables/{name}` "
            f"WHERE array_contains((SELECT max_by(parts, version) FROM json.`{base}/commits`), version)"
        )
        if spark.catalog.tableExists(qualified):
            found = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}
            if found.get("View Text") == text:
                continue
            if found.get("Type") != "VIEW":
                spark.sql(f"DROP TABLE {qualified}")
        spark.sql(f"CREATE OR REPLACE VIEW {qualified} AS {text}")


def query_warehouse(spark: SparkSession, sql: str, root: str, version: str | None = None) -> DataFrame:
    """Run ad-hoc SQL over a published star; its tables are visible under their own names."""
    for name, df in read_published(spark, root, version).items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def write_star_jdbc(
    tables: Mapping[str, DataFrame],
    url: str,
    order: tuple[str, ...],
    properties: Mapping[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Append each table to a relational database, parents before children (``order``), by
    column name in parameterised batches."""
    for name in order:
        write_jdbc(tables[name], url, name, properties, batch_size)
