"""Loss, dispute and merchant-risk analytics over clean transactions.

Loss is the amount of REFUNDED and CHARGEBACK rows; a dispute is a
CHARGEBACK row. Everything here first aggregates to one row per merchant,
channel or day (partial aggregation absorbs a merchant that holds a large
share of the rows) and only then ranks, windows or joins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.measures import grouped_kpi_aggs, grouped_kpi_select, is_loss, loss_amount_agg, ratio, status_is, sum_or_zero
from paylens.functions.quantiles import exact_quantiles
from paylens.functions.ranking import global_rank_running_sum
from paylens.operators.kpis import kpi_overall
from paylens.schema import APPROVED, CHARGEBACK, HOME_COUNTRIES


def loss_amount(df: DataFrame) -> DataFrame:
    """One row: the total loss, 0.0 when there is none."""
    return df.agg(loss_amount_agg())


def merchant_loss_totals(df: DataFrame) -> DataFrame:
    """Per merchant_id (NULL its own merchant): loss, disputes and row count."""
    return df.groupBy("merchant_id").agg(
        loss_amount_agg(),
        F.count_if(status_is(CHARGEBACK)).alias("disputes"),
        F.count(F.lit(1)).alias("total_tx"),
    )


def risk_order() -> list[Column]:
    """Loss descending, then disputes descending, then merchant_id with NULL last."""
    return [F.col("loss_amount").desc(), F.col("disputes").desc(), F.col("merchant_id").asc_nulls_last()]


def merchant_risk_rank(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` riskiest merchants by loss, then disputes, then id.

    ``orderBy().limit(k)`` plans as a distributed top-k (each partition keeps
    its best ``k``), so only ``k`` rows reach the single-partition ranking.
    """
    top = merchant_loss_totals(df).orderBy(*risk_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*risk_order())).cast("int").alias("risk_rank"),
        "merchant_id",
        "loss_amount",
        "disputes",
        "total_tx",
    )


def loss_concentration(df: DataFrame) -> DataFrame:
    """Each merchant's share of total loss and the cumulative share, largest first."""
    per = merchant_loss_totals(df).where(F.col("loss_amount") > 0).select("merchant_id", "loss_amount")
    order = [F.col("loss_amount").desc(), F.col("merchant_id").asc_nulls_last()]
    ranked = global_rank_running_sum(per, order, "loss_amount", "loss_rank", "_running")
    # Scalar subquery: the total is computed once and inlined, no join needed.
    total = per.agg(F.sum("loss_amount")).scalar()
    return ranked.withColumn("_total", total).select(
        "loss_rank",
        "merchant_id",
        "loss_amount",
        (F.col("loss_amount") / F.col("_total")).alias("loss_share"),
        (F.col("_running") / F.col("_total")).alias("cumulative_share"),
    )


def channel_loss_dispersion(df: DataFrame) -> DataFrame:
    """Per channel: loss over amount, mean ticket and sample deviation of tickets."""
    return (
        df.groupBy("channel")
        .agg(
            sum_or_zero(F.col("amount")).alias("total_amount"),
            loss_amount_agg(),
            F.avg("amount").alias("avg_ticket"),
            F.stddev_samp("amount").alias("ticket_stddev"),
        )
        .select(
            "channel",
            "total_amount",
            "loss_amount",
            ratio(F.col("loss_amount"), F.col("total_amount")).alias("loss_ratio"),
            "avg_ticket",
            "ticket_stddev",
        )
    )


def channel_hour_approval(df: DataFrame) -> DataFrame:
    """Approval share per channel and hour of day, and its gap to the channel's share."""
    per = df.groupBy("channel", "hour").agg(
        F.count(F.lit(1)).alias("total_tx"), F.count_if(status_is(APPROVED)).alias("_approved")
    )
    ch = Window.partitionBy("channel")
    return per.select(
        "channel",
        "hour",
        "total_tx",
        ratio(F.col("_approved"), F.col("total_tx")).alias("approval_rate"),
        ratio(F.sum("_approved").over(ch), F.sum("total_tx").over(ch)).alias("channel_rate"),
    ).withColumn("gap", F.col("approval_rate") - F.col("channel_rate"))


def channel_country_pivot(df: DataFrame, countries: Sequence[str] = HOME_COUNTRIES) -> DataFrame:
    """Row counts per channel with one column per home country and one for the rest."""
    known = [F.count_if(F.col("country") == F.lit(c)).alias(f"tx_{c.lower()}") for c in countries]
    agg = df.groupBy("channel").agg(*known, F.count(F.lit(1)).alias("_all"))
    rest = F.col("_all")
    for c in countries:
        rest = rest - F.col(f"tx_{c.lower()}")
    return agg.select("channel", *[f"tx_{c.lower()}" for c in countries], rest.alias("tx_other"))


def month_of(ts: str = "tx_timestamp") -> Column:
    """First day of the wall-clock calendar month."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def monthly_snapshot(df: DataFrame) -> DataFrame:
    """The eleven grouped KPI measures plus loss per calendar month, by month."""
    monthly = df.withColumn("month", month_of())
    agg = monthly.groupBy("month").agg(*grouped_kpi_aggs(), loss_amount_agg())
    return agg.select(*grouped_kpi_select(["month"]), "loss_amount").orderBy(
        F.col("month").asc_nulls_last()
    )


def merchant_monthly_snapshot(df: DataFrame) -> DataFrame:
    """Per merchant and month: volume, amount, loss, disputes and dispute rate."""
    agg = df.withColumn("month", month_of()).groupBy("merchant_id", "month").agg(
        F.count(F.lit(1)).alias("total_tx"),
        sum_or_zero(F.col("amount")).alias("total_amount"),
        loss_amount_agg(),
        F.count_if(status_is(CHARGEBACK)).alias("disputes"),
    )
    return agg.withColumn("dispute_rate", ratio(F.col("disputes"), F.col("total_tx")))


def merchant_rolling_loss(df: DataFrame, days: int = 7) -> DataFrame:
    """Per merchant and trading day: rows and loss over the trailing ``days`` calendar days.

    Rows are first reduced to one per merchant and day, so the range window
    sorts at most one row per day of a merchant's history.
    """
    daily = df.groupBy("merchant_id", "date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(is_loss(), F.col("amount"))).alias("_loss"),
    )
    w = (
        Window.partitionBy("merchant_id")
        .orderBy(F.unix_date(F.col("date")))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "merchant_id",
        "date",
        F.sum("_n").over(w).alias("tx_7d"),
        F.coalesce(F.sum("_loss").over(w), F.lit(0.0)).alias("loss_7d"),
    )


def weekday_hour_volume(df: DataFrame) -> DataFrame:
    """Volume and approval share per channel, ISO weekday (1 = Monday) and hour."""
    return (
        df.withColumn("weekday", (F.weekday(F.col("date")) + 1).cast("int"))
        .groupBy("channel", "weekday", "hour")
        .agg(F.count(F.lit(1)).alias("total_tx"), F.count_if(status_is(APPROVED)).alias("_approved"))
        .select(
            "channel",
            "weekday",
            "hour",
            "total_tx",
            ratio(F.col("_approved"), F.col("total_tx")).alias("approval_rate"),
        )
    )


def ticket_percentiles(df: DataFrame, by: Sequence[str] = ("channel",)) -> DataFrame:
    """Exact p50, p90 and p99 of amount per group."""
    q = exact_quantiles(df, "amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, by)
    return q.select(*by, "p50", "p90", "p99")


def ticket_outliers(df: DataFrame, min_rows: int = 20, fence: float = 3.0) -> DataFrame:
    """Rows whose amount is above q3 + fence * iqr of their merchant's amounts.

    Only merchants with at least ``min_rows`` amounts are judged. The quartiles
    come from per-merchant value counts; the per-merchant table is joined back
    on the merchant key (NULL its own merchant), where adaptive execution
    splits the partition of a dominant merchant.
    """
    q = exact_quantiles(df, "amount", {"q1": 0.25, "q3": 0.75}, ["merchant_id"])
    limits = q.where(F.col("_n") >= min_rows).select(
        F.col("merchant_id").alias("_m"), "q3", (F.col("q3") - F.col("q1")).alias("iqr")
    )
    joined = df.join(limits, df["merchant_id"].eqNullSafe(F.col("_m")))
    return joined.where(F.col("amount") > F.col("q3") + F.lit(fence) * F.col("iqr")).select(
        "tx_id", "merchant_id", "amount", "q3", "iqr"
    )


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal, independent of any time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def kpi_filtered(
    df: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    channels: Sequence[str] | None = None,
    merchants: Sequence[str] | None = None,
) -> DataFrame:
    """Headline KPIs of the rows in [start, end) and the given channels and merchants.

    On a table laid out by ``date`` the matching day range is added to the
    filter, so only the window's day folders are read.
    """
    ts = F.col("tx_timestamp")
    cond = (ts >= ntz_literal(start)) & (ts < ntz_literal(end))
    if "date" in df.columns:
        cond = cond & F.col("date").between(F.lit(start.date()), F.lit(end.date()))
    if channels is not None:
        cond = cond & F.col("channel").isin(list(channels))
    if merchants is not None:
        cond = cond & F.col("merchant_id").isin(list(merchants))
    return kpi_overall(df.where(cond))
