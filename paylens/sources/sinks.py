"""Writers: Parquet tables, CSV reports, a date/merchant layout and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep text exactly: no trimming, quotes escaped by doubling.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": '""',
}


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; the default mode replaces earlier contents in full."""
    df.write.mode(mode).parquet(path)


def write_report_csv(df: DataFrame, path: str, single_file: bool = True, mode: str = "overwrite") -> None:
    """Write a report as CSV with a header row and no index column.

    ``single_file`` gathers the report into one part file; use it only for
    reports whose row count is bounded (days, hours, channels, countries), not
    for per-merchant reports, which are written in parallel.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV report written by :func:`write_report_csv` with its schema."""
    opts = dict(_CSV_OPTIONS)
    # An unquoted empty field is NULL and a quoted one ("") the empty string; the
    # NUL character never occurs in a report, so no real value is read as NULL.
    opts.update(emptyValue="", nullValue="\u0000")
    return spark.read.schema(schema).options(**opts).csv(path)


def write_day_merchant_layout(
    df: DataFrame,
    path: str,
    ts: str = "tx_timestamp",
    cluster_by: str = "merchant_id",
    spread_by: str = "tx_id",
    partitions: int | None = None,
    max_records_per_file: int = 5_000_000,
    mode: str = "overwrite",
) -> None:
    """Store rows partitioned by wall-clock ``date`` and sorted by ``cluster_by`` within a day.

    Rows are range-partitioned on (date, merchant, ``spread_by``), so each task
    writes a contiguous slice of one or two days, a day gets a few large files
    rather than one small file per task, and a merchant that holds much of a
    day is split over several tasks. Sorting by merchant inside each file gives
    Parquet row groups narrow merchant ranges, which lets a merchant filter
    skip row groups by their min/max statistics.
    """
    laid = df.withColumn("date", F.to_date(F.col(ts)))
    keys = [F.col("date"), F.col(cluster_by), F.col(spread_by)]
    ranged = laid.repartitionByRange(partitions, *keys) if partitions else laid.repartitionByRange(*keys)
    (
        ranged.sortWithinPartitions("date", cluster_by)
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("date")
        .parquet(path)
    )


def write_jdbc_table(
    df: DataFrame,
    url: str,
    table: str = "transactions",
    properties: dict | None = None,
    num_partitions: int | None = None,
) -> None:
    """Replace a relational table with ``df`` (rows of earlier runs are gone).

    Spark writes in parallel, one connection per partition; ``num_partitions``
    caps the connections the database sees. Indexes on ``tx_timestamp`` and
    ``merchant_id`` belong to the table's DDL on the database side: create the
    table once with them and this writer keeps them by truncating instead of
    dropping (``truncate=true``).
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    out.write.mode("overwrite").option("truncate", True).jdbc(url, table, properties=properties or {})


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str = "transactions",
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole relational table, in parallel ranges of ``partition_column`` if given.

    Timestamps are read without a zone (``preferTimestampNTZ``), so wall-clock
    values stay as stored.
    """
    props = {"preferTimestampNTZ": "true", **(properties or {})}
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)

