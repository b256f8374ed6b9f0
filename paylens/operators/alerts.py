"""Alerts on merchants whose chargeback rate rose from one month to the next."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

ALPHA = 0.05


def binomial_tail(trials: int, least: int, chance: float) -> float:
    """The probability of at least ``least`` successes in ``trials``.

    That is the regularised incomplete beta function I(chance; least, trials -
    least + 1), taken from its continued fraction on the side where it converges fast.
    """
    if least <= 0:
        return 1.0
    if least > trials or chance <= 0:
        return 0.0
    if chance >= 1:
        return 1.0
    a, b, x = float(least), float(trials - least + 1), chance
    flipped = x > (a + 1) / (a + b + 2)
    if flipped:
        a, b, x = b, a, 1 - x
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    tiny = 1e-300
    c, d = 1.0, 1 / (1 - (a + b) * x / (a + 1) or tiny)
    total, m = d, 0
    while True:
        m += 1
        before = total
        for term in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)), -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d = 1 / (1 + term * d or tiny)
            c = 1 + term / c or tiny
            total *= c * d
        if abs(total - before) <= 1e-15 * abs(total):
            return 1 - front * total if flipped else front * total


@pandas_udf(DoubleType())
def rise_p_value(total: pd.Series, hits: pd.Series, total_before: pd.Series, hits_before: pd.Series) -> pd.Series:
    """How likely at least ``hits`` fall into the later month if the rate didn't change."""
    return pd.Series([
        binomial_tail(int(h + h0), int(h), t / (t + t0)) for t, h, t0, h0 in zip(total, hits, total_before, hits_before)
    ], dtype=float)


def chargeback_alerts(clean: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Merchants and months whose chargeback rate is significantly above that of the month before.

    Only merchants with transactions in both months are compared. Each
    comparison stands alone; ``alpha`` is not corrected for their number.
    """
    month = F.trunc("tx_timestamp", "month").alias("month")
    months = clean.where("tx_timestamp is not null").groupBy("merchant_id", month).agg(
        F.count(F.lit(1)).alias("total_tx"), F.count_if(F.col("status") == "CHARGEBACK").alias("chargeback_tx")
    )
    rate = lambda prefix: (F.col(f"{prefix}chargeback_tx") / F.col(f"{prefix}total_tx")).alias(f"{prefix}chargeback_rate")
    before = months.select(
        F.col("merchant_id").alias("_merchant"), F.add_months("month", 1).alias("_month"),
        F.col("total_tx").alias("previous_total_tx"), F.col("chargeback_tx").alias("previous_chargeback_tx"),
    )
    both = months.join(before, months["merchant_id"].eqNullSafe(before["_merchant"]) & (months["month"] == before["_month"]))
    counts = ("total_tx", "chargeback_tx", "previous_total_tx", "previous_chargeback_tx")
    return both.select(
        "merchant_id", "month", *counts[:2], rate(""), *counts[2:], rate("previous_"), rise_p_value(*counts).alias("p_value")
    ).where(F.col("p_value") <= alpha + 1e-9)
