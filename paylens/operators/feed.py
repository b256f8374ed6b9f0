"""Monitoring of the landed feed: per-file counts, lateness, column profiles, copies."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.parsing import MISSING_TOKENS, parse_timestamp_text
from paylens.operators.cleaning import annotate_reasons

TEXT_COLUMNS = (
    "tx_id",
    "merchant_id",
    "channel",
    "country",
    "amount",
    "status",
    "tx_timestamp",
    "descriptor",
)


def landing_file_summary(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Per landed file: lines, distinct and repeated lines, NULL keys, bad times, kept lines.

    ``raw`` is the scanned feed (missing tokens as NULL, time still text);
    ``kept`` counts the file's lines whose (src_file, src_line) is in ``clean``.
    """
    kept_keys = clean.select("src_file", "src_line", F.lit(True).alias("_kept"))
    lines = raw.select(
        "src_file",
        "src_line",
        "landed_at",
        F.col("tx_id").isNull().alias("_null_key"),
        parse_timestamp_text(F.col("tx_timestamp")).isNull().alias("_bad_time"),
    )
    # One row per distinct line first: copies collapse before the join.
    per_line = lines.groupBy("src_file", "src_line").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max("landed_at").alias("landed_at"),
        F.count_if("_null_key").alias("_null_key"),
        F.count_if("_bad_time").alias("_bad_time"),
    )
    joined = per_line.join(kept_keys, ["src_file", "src_line"], "left")
    return joined.groupBy("src_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.sum("_copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_lines"),
        F.sum("_null_key").alias("null_tx_id"),
        F.sum("_bad_time").alias("bad_timestamp"),
        F.coalesce(F.sum(F.when(F.col("_kept"), F.col("_copies"))), F.lit(0)).alias("kept"),
    )


# Lateness buckets: label and exclusive upper bound in hours (None for the last).
LAG_BUCKETS = (("0-2h", 2), ("2-24h", 24), ("1-3d", 72), ("3-7d", 168), ("7d+", None))


def late_arrival_profile(parsed: DataFrame, buckets: Sequence[tuple[str, float | None]] = LAG_BUCKETS) -> DataFrame:
    """Lines by how long after their event time they landed, with each bucket's share."""
    rows = parsed.where(F.col("tx_timestamp").isNotNull())
    lag_us = F.timestamp_diff("MICROSECOND", F.col("tx_timestamp"), F.col("landed_at"))
    bucket = F.when(lag_us < 0, F.lit("negative"))
    for label, hours in buckets:
        if hours is None:
            bucket = bucket.otherwise(F.lit(label))
        else:
            bucket = bucket.when(lag_us < F.lit(int(hours * 3_600_000_000)), F.lit(label))
    counts = rows.groupBy(bucket.alias("lag_bucket")).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return counts.select("lag_bucket", "rows", (F.col("rows") / total).alias("share"))


def raw_column_profile(
    stored: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, tokens: Iterable[str] = MISSING_TOKENS
) -> DataFrame:
    """Per text column of the stored feed: NULLs, missing tokens, distinct values, longest value.

    The feed is unpivoted to (column, value) and first counted per distinct
    value, so frequent values collapse on the map side; the per-column profile
    is then a small second aggregation.
    """
    long = stored.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value"
    )
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    return per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("_n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value").isin(list(tokens)), F.col("_n"))), F.lit(0)).alias("token_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.char_length("value")).cast("int").alias("max_length"),
    )


def exact_duplicate_lines(stored: DataFrame) -> DataFrame:
    """Groups of lines equal in every column (NULLs equal) with more than one member.

    Lines are grouped by their position (src_file, src_line), their tx_id and a
    64-bit hash of the whole line instead of by every column: the feed promises
    that lines at the same position are copies, and the hash keeps lines apart
    should a position ever carry two different lines. The shuffle then moves a
    few small keys per line rather than its full text (descriptors can be
    kilobytes long).
    """
    row_hash = F.xxhash64(*[F.col(c) for c in stored.columns])
    groups = stored.groupBy("src_file", "src_line", "tx_id", row_hash.alias("_row")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return groups.where(F.col("copies") > 1).select("src_file", "src_line", "tx_id", "copies")


def rejects_by_reason(raw: DataFrame) -> DataFrame:
    """Landed lines per cleaning outcome: the removing step, or kept."""
    return annotate_reasons(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
