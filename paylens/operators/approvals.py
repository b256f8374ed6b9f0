"""Why and when approvals fell: hours far below a channel's usual rate, and what moved the rate between months."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from paylens.functions.measures import status_is
from paylens.operators.alerts import binomial_tail
from paylens.schema import APPROVED

ALPHA = 0.01


@pandas_udf(DoubleType())
def shortfall_p_value(total: pd.Series, approved: pd.Series, usual_rate: pd.Series) -> pd.Series:
    """How likely at most ``approved`` of ``total`` are approved at the usual rate."""
    return pd.Series([binomial_tail(int(n), int(n - a), 1 - p) for n, a, p in zip(total, approved, usual_rate)], dtype=float)


def approval_incidents(clean: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Stretches of hours in which a channel's approvals fell significantly below its usual rate.

    ``clean`` has ``date`` and ``hour``. Payments are counted per channel and clock
    hour first, so what is joined and ordered grows with time, not with volume.
    Hours that directly follow each other form one incident, across midnight too;
    an hour at the usual rate or without payments ends it. Each hour stands
    alone; ``alpha`` is not corrected for their number.
    """
    hours = clean.groupBy("channel", "date", "hour").agg(F.count("*").alias("total_tx"), F.count_if(status_is(APPROVED)).alias("approved_tx"))
    channel = Window.partitionBy("channel")
    usual = F.sum("approved_tx").over(channel) / F.sum("total_tx").over(channel)
    starts = F.expr("cast(date as timestamp_ntz) + make_dt_interval(0, hour)")
    judged = hours.select("channel", starts.alias("started_at"), "total_tx", "approved_tx", usual.alias("usual_rate"))
    low = judged.where(shortfall_p_value("total_tx", "approved_tx", "usual_rate") <= alpha + 1e-9)

    in_time = channel.orderBy("started_at")
    follows = F.lag("started_at").over(in_time) == F.expr("started_at - interval 1 hour")
    numbered = low.withColumn("_first", F.when(follows, 0).otherwise(1)).withColumn("_incident", F.sum("_first").over(in_time))
    incidents = numbered.groupBy("channel", "_incident").agg(
        F.min("started_at").alias("started_at"), (F.max("started_at") + F.expr("interval 1 hour")).alias("ended_at"),
        F.sum("total_tx").alias("total_tx"), F.sum("approved_tx").alias("approved_tx"), F.max("usual_rate").alias("usual_rate"),
    )
    rate = (F.col("approved_tx") / F.col("total_tx")).alias("approval_rate")
    return incidents.select("channel", "started_at", "ended_at", "total_tx", "approved_tx", rate, "usual_rate")


def approval_change_drivers(clean: DataFrame, month_a: dt.date, month_b: dt.date) -> DataFrame:
    """How much each channel and country moved the approval rate from one month to another.

    The change splits exactly into a mix effect (the segment's share of volume
    moved) and a rate effect (its own approval rate moved). A segment that trades
    in one month only has the same rate in both, so all of its effect is mix.
    Without payments in either month there is nothing to compare and no row.
    """
    month = F.trunc("tx_timestamp", "month")
    counts = [
        measure.alias(f"{name}_{side}")
        for side, start in (("a", month_a), ("b", month_b))
        for name, measure in (("tx", F.count_if(month == F.lit(start))), ("approved", F.count_if((month == F.lit(start)) & status_is(APPROVED))))
    ]
    segments = clean.where(month.isin(month_a, month_b)).groupBy("channel", "country").agg(*counts)
    every = Window.partitionBy(F.lit(1))
    totals = {name: F.sum(name).over(every) for name in ("tx_a", "tx_b", "approved_a")}
    with_totals = segments.select("*", *(total.alias(f"all_{name}") for name, total in totals.items())).where("all_tx_a > 0 and all_tx_b > 0")
    own_rate = lambda side: F.when(F.col(f"tx_{side}") > 0, F.col(f"approved_{side}") / F.col(f"tx_{side}"))
    rates = with_totals.withColumns({"rate_a": F.coalesce(own_rate("a"), own_rate("b")), "rate_b": F.coalesce(own_rate("b"), own_rate("a"))})
    share_a, share_b = F.col("tx_a") / F.col("all_tx_a"), F.col("tx_b") / F.col("all_tx_b")
    return rates.select(
        "channel", "country", "tx_a", "tx_b", "rate_a", "rate_b",
        ((share_b - share_a) * (F.col("rate_a") - F.col("all_approved_a") / F.col("all_tx_a"))).alias("mix_effect"),
        (share_b * (F.col("rate_b") - F.col("rate_a"))).alias("rate_effect"),
    )
