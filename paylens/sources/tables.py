"""The input tables of a data folder: one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYMENTS_RAW = "payments_raw"
MERCHANTS = "merchants"
OPS_CASES = "ops_cases"
CARDS = "cards"
CARD_ATTEMPTS = "card_attempts"


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
