"""Shared KPI measures, each defined once as a Spark ``Column``.

All measures are built-in aggregate expressions, so grouped reports run as a
two-phase hash aggregation (partial on the map side, final after the shuffle)
and a skewed group key costs one partial row per map task, not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.schema import APPROVED, CHARGEBACK, DECLINED, LOSS_STATUSES, REFUNDED

# Status count column -> status value, in report order.
STATUS_COUNTS = (
    ("approved_tx", APPROVED),
    ("declined_tx", DECLINED),
    ("refunded_tx", REFUNDED),
    ("chargeback_tx", CHARGEBACK),
)
# Rate column -> status count column.
RATES = (
    ("approval_rate", "approved_tx"),
    ("decline_rate", "declined_tx"),
    ("refund_rate", "refunded_tx"),
    ("chargeback_rate", "chargeback_tx"),
)

# Column order of every grouped KPI report after its dimensions.
GROUPED_MEASURES = (
    "total_tx",
    "total_amount",
    "approved_tx",
    "declined_tx",
    "refunded_tx",
    "chargeback_tx",
    "avg_ticket",
    "approval_rate",
    "decline_rate",
    "refund_rate",
    "chargeback_rate",
)

# Column order of the one-row headline KPIs.
OVERALL_MEASURES = (
    "total_tx",
    "approved_tx",
    "declined_tx",
    "refunded_tx",
    "chargeback_tx",
    "approval_rate",
    "decline_rate",
    "refund_rate",
    "chargeback_rate",
    "total_amount",
    "avg_ticket",
    "median_ticket",
)


def status_is(status: str, col: str = "status") -> Column:
    """True where the status column equals ``status`` exactly."""
    return F.col(col) == F.lit(status)


def is_loss(col: str = "status") -> Column:
    """True for REFUNDED and CHARGEBACK rows."""
    return F.col(col).isin(list(LOSS_STATUSES))


def status_count_aggs(col: str = "status") -> list[Column]:
    """``count_if`` of each of the four statuses, exact match."""
    return [F.count_if(status_is(s, col)).alias(name) for name, s in STATUS_COUNTS]


def sum_or_zero(c: Column) -> Column:
    """Sum that is 0.0 rather than NULL when there is nothing to add."""
    return F.coalesce(F.sum(c), F.lit(0.0))


def loss_amount_agg(amount: str = "amount", status: str = "status") -> Column:
    """Summed amount of refunded and charged-back rows, 0.0 when none."""
    return sum_or_zero(F.when(is_loss(status), F.col(amount))).alias("loss_amount")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def rate_columns(total: str = "total_tx") -> list[Column]:
    """The four status rates as status count / total, NULL when the total is 0."""
    return [ratio(F.col(count), F.col(total)).alias(rate) for rate, count in RATES]


def grouped_kpi_aggs() -> list[Column]:
    """Aggregates behind the eleven grouped measures (rates are added after)."""
    return [
        F.count("tx_id").alias("total_tx"),
        sum_or_zero(F.col("amount")).alias("total_amount"),
        *status_count_aggs(),
        F.avg("amount").alias("avg_ticket"),
    ]


def grouped_kpi_select(dims: Sequence[str]) -> list[Column]:
    """The dimensions followed by the eleven grouped measures in report order."""
    rates = {rate: expr for rate, expr in zip((r for r, _ in RATES), rate_columns())}
    cols = [F.col(d) for d in dims]
    for m in GROUPED_MEASURES:
        cols.append(rates[m] if m in rates else F.col(m))
    return cols
