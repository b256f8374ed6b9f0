"""Readers of landed payment lines.

A landed line stays text until cleaning types it. Columns bind by name: the
declared raw schema says which columns are expected and of what type, the
feed's own header or Parquet schema says where they are. A column the feed
lacks reads as NULL and one it adds is left out; both are reported by
:func:`feed_schema_report`.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.parsing import MISSING_TOKENS, null_if_token_named
from paylens.schema import RAW_SCHEMA, TRANSACTION_COLUMNS


@dataclass(frozen=True)
class FeedSchemaReport:
    missing: tuple[str, ...]
    extra: tuple[str, ...]


def feed_schema_report(columns: Iterable[str], schema: T.StructType = RAW_SCHEMA) -> FeedSchemaReport:
    """Declared columns the feed lacks, and feed columns not declared (exact names)."""
    columns = list(columns)
    declared = schema.fieldNames()
    return FeedSchemaReport(
        missing=tuple(c for c in declared if c not in columns),
        extra=tuple(c for c in columns if c not in declared),
    )


def bind_by_name(df: DataFrame, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Project ``df`` onto ``schema`` by column name, casting where types differ."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def null_missing_tokens(
    df: DataFrame, tokens: Iterable[str] = MISSING_TOKENS, columns: Iterable[str] | None = None
) -> DataFrame:
    """Turn exact missing-value tokens into NULL in every text column."""
    tokens = tuple(tokens)
    text_cols = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select(
        *[
            null_if_token_named(c, tokens).alias(c) if c in text_cols else F.col(c)
            for c in df.columns
        ]
    )


def read_landed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landed CSV files with a header, every field read as text.

    The header is taken as written (no schema inference pass) and values are not
    trimmed, so padded values reach cleaning unchanged.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .csv(path)
    )


def scan_raw(landed: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Landed lines bound to the raw schema, with missing tokens as NULL.

    Every line is kept, repeated deliveries included; ``src_file``,
    ``src_line`` and ``landed_at`` pass unchanged and give feed order.
    """
    text_cols = [*TRANSACTION_COLUMNS, "descriptor"]
    bound = bind_by_name(landed, RAW_SCHEMA)
    return null_missing_tokens(bound, tokens, text_cols)
