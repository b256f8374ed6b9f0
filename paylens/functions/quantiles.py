"""Exact quantiles that hold up on skewed, very large groups.

Spark's ``percentile`` keeps a map of distinct values per group. Fed raw rows,
every map task ships its own map of a hot group to one reducer. Here the rows
are first counted per (group, value) with a partial-aggregated shuffle, so the
final ``percentile(value, p, frequency)`` sees each distinct value once. The
memory of the last step is bounded by the number of distinct values in a group
(for amounts in cents up to 10,000 at most about a million), not by its rows.

Quantiles interpolate linearly at 0-based position (n - 1) * p, the same rule
as pandas, NumPy and DuckDB's ``quantile_cont``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQ = "_freq"


def value_histogram(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per group and distinct non-NULL value with its row count."""
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, value)
        .agg(F.count(F.lit(1)).alias(FREQ))
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: dict[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group.

    ``probs`` maps output column names to probabilities. Groups whose values are
    all NULL do not appear.
    """
    hist = value_histogram(df, value, group_cols)
    names = list(probs)
    pct = F.percentile(F.col(value), F.array(*[F.lit(float(probs[n])) for n in names]), F.col(FREQ))
    out = hist.groupBy(*group_cols).agg(pct.alias("_q"), F.sum(FREQ).alias("_n"))
    return out.select(*group_cols, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
