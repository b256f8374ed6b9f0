"""Approximate aggregates for data too large for exact answers.

* Medians come from ``percentile_approx`` (a Greenwald-Khanna summary per
  group, merged across tasks): the result is one of the group's values and its
  rank is within n / accuracy of the middle.
* Distinct counts come from DataSketches HLL sketches. With 2^14 buckets the
  estimate is exact for small counts and within about 1% otherwise, and the
  sketches merge, so per-day sketches can be rolled up without rescanning.
* Heavy hitters need no sketch: one partial-aggregated count per merchant is
  already distributed, and the share threshold is a scalar subquery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEDIAN_ACCURACY = 10_000
HLL_LG_BUCKETS = 14


def approx_median_by(df: DataFrame, by: Sequence[str] = ("date",), accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Row count and approximate median amount per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_tx"),
        F.percentile_approx("amount", 0.5, accuracy).alias("median_ticket"),
    )


def approx_distinct_by(
    df: DataFrame, value: str, by: Sequence[str], name: str, lg_buckets: int = HLL_LG_BUCKETS
) -> DataFrame:
    """Estimated number of distinct non-NULL ``value`` per group."""
    return df.groupBy(*by).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), lg_buckets)), F.lit(0)).alias(name)
    )


def frequent_merchants(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Merchants (NULL its own) holding at least ``min_share`` of all rows, with their row counts."""
    counts = df.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(min_share) * total)
