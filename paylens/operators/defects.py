"""Planting realistic defects into a payments table, reproducibly.

A row's fate depends only on its key and the seed: uniforms come from
``xxhash64(key, seed, tag)``, not from ``rand()``, whose stream changes with
the partitioning. The share of changed rows converges to each rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def hashed_uniform(key: Column, seed: int, tag: str) -> Column:
    """A uniform draw in [0, 1) determined by ``key``, ``seed`` and ``tag``."""
    h = F.xxhash64(F.coalesce(key.cast("string"), F.lit("\u0000null")), F.lit(int(seed)), F.lit(tag))
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def inject_defects(
    df: DataFrame,
    p_null_country: float = 0.01,
    p_outlier: float = 0.005,
    seed: int = 42,
    key: str = "tx_id",
    outlier_factor: float = 6.0,
) -> DataFrame:
    """NULL the country with probability ``p_null_country``; multiply the amount by
    ``outlier_factor`` with probability ``p_outlier``; leave everything else."""
    u_country = hashed_uniform(F.col(key), seed, "country")
    u_amount = hashed_uniform(F.col(key), seed, "amount")
    return df.withColumns(
        {
            "country": F.when(u_country < F.lit(float(p_null_country)), F.lit(None).cast("string")).otherwise(
                F.col("country")
            ),
            "amount": F.when(u_amount < F.lit(float(p_outlier)), F.col("amount") * F.lit(outlier_factor)).otherwise(
                F.col("amount")
            ),
        }
    )
