"""Publishing Parquet locations as named catalog tables, and reading them back."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from paylens.operators.cleaning import derive_date_hour


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _view_over(location: str) -> str:
    return f"AS SELECT * FROM parquet.`{location}`"


def _can_move(spark: SparkSession, location: str, name: str) -> bool:
    """Whether the table is an unpartitioned one over Parquet files kept elsewhere, with the columns of ``location``."""
    told = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)}").collect()}
    plain = told.get("Type") == "EXTERNAL" and told.get("Provider") == "parquet" and "# Partition Information" not in told and "Num Buckets" not in told
    columns = lambda df: [(f.name, f.dataType) for f in df.schema]
    return plain and columns(spark.table(name)) == columns(spark.read.parquet(location))


def publish_table_replace(spark: SparkSession, location: str, name: str = "transactions") -> DataFrame:
    """Let the name stand for the Parquet ``location``, whatever it stood for before.

    Replacing a view is one catalog update, whatever columns the old and the new
    location have: readers see the one or the other. So is moving a table over
    Parquet files to the new location, where the columns are the same. Any other
    table that holds the name is kept under another name with its data; if the
    view can't be created then, it gets its name back.
    """
    held = spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW"
    if held and _can_move(spark, location, name):
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        return spark.table(name)
    kept = f"{name}_before_{uuid.uuid4().hex[:8]}"
    if held:
        spark.sql(f"ALTER TABLE {_quoted(name)} RENAME TO {_quoted(kept)}")
    try:
        spark.sql(f"CREATE OR REPLACE VIEW {_quoted(name)} {_view_over(location)}")
    except BaseException:
        if held:
            spark.sql(f"ALTER TABLE {_quoted(kept)} RENAME TO {_quoted(name)}")
        raise
    return spark.table(name)


def publish_table_if_absent(spark: SparkSession, location: str, name: str = "transactions") -> DataFrame:
    """Let the name stand for ``location`` only if no table or view has it."""
    spark.sql(f"CREATE VIEW IF NOT EXISTS {_quoted(name)} {_view_over(location)}")
    return spark.table(name)


def read_catalog_table(spark: SparkSession, name: str = "transactions") -> DataFrame:
    """The whole named table from the catalog."""
    return spark.table(name)


class NoDataSourceError(FileNotFoundError):
    """Neither the named table nor the Parquet location exists."""


def read_first_available(spark: SparkSession, name: str, location: str) -> DataFrame:
    """The named table if it exists, else the Parquet ``location``; with date and hour added."""
    if spark.catalog.tableExists(name):
        return derive_date_hour(spark.table(name))
    try:
        df = spark.read.parquet(location)
    except AnalysisException as err:
        raise NoDataSourceError(
            f"no data source found: table {name!r} does not exist and {location!r} cannot be read"
        ) from err
    return derive_date_hour(df)
