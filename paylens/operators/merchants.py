"""Joins of transactions with the merchant register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.measures import GROUPED_MEASURES, STATUS_COUNTS, ratio, status_count_aggs, sum_or_zero


def unknown_merchant_rows(clean: DataFrame, merchants: DataFrame) -> DataFrame:
    """Clean rows per merchant_id that the register does not know (exact match; NULL unknown).

    Rows are reduced to one per merchant before the anti-join, so the join
    moves per-merchant totals, not transactions.
    """
    per = clean.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("rows"), sum_or_zero(F.col("amount")).alias("total_amount")
    )
    known = merchants.select("merchant_id")
    return per.join(known, "merchant_id", "left_anti")


def with_merchant_names(ranked: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add legal name (trimmed), category and risk tier to a short ranked list.

    ``ranked`` is a top-k list, so its keys are broadcast to cut the register
    down to at most k rows before the final lookup.
    """
    wanted = F.broadcast(ranked.select("merchant_id").where(F.col("merchant_id").isNotNull()))
    names = merchants.join(wanted, "merchant_id", "left_semi").select(
        "merchant_id", F.trim(F.col("legal_name")).alias("legal_name"), "category", "risk_tier"
    )
    return ranked.join(names, "merchant_id", "left")


def kpi_by_category(clean: DataFrame, merchants: DataFrame) -> DataFrame:
    """The eleven grouped KPI measures per merchant category (NULL for unregistered merchants).

    Transactions are reduced to one row of additive partial sums per merchant
    before joining the register, so the join moves per-merchant rows, and the
    category totals are sums of those partials.
    """
    per_merchant = clean.groupBy("merchant_id").agg(
        F.count("tx_id").alias("total_tx"),
        F.sum("amount").alias("_amount"),
        F.count("amount").alias("_amount_n"),
        *status_count_aggs(),
    )
    register = merchants.select("merchant_id", "category")
    joined = per_merchant.join(register, "merchant_id", "left")
    counts = [name for name, _ in STATUS_COUNTS]
    cat = joined.groupBy("category").agg(
        F.sum("total_tx").alias("total_tx"),
        F.coalesce(F.sum("_amount"), F.lit(0.0)).alias("total_amount"),
        F.sum("_amount").alias("_amount"),
        F.sum("_amount_n").alias("_amount_n"),
        *[F.sum(c).alias(c) for c in counts],
    )
    rates = {
        "approval_rate": "approved_tx",
        "decline_rate": "declined_tx",
        "refund_rate": "refunded_tx",
        "chargeback_rate": "chargeback_tx",
    }
    cols = [F.col("category")]
    for m in GROUPED_MEASURES:
        if m == "avg_ticket":
            cols.append(F.try_divide(F.col("_amount"), F.col("_amount_n").cast("double")).alias(m))
        elif m in rates:
            cols.append(ratio(F.col(rates[m]), F.col("total_tx")).alias(m))
        else:
            cols.append(F.col(m))
    return cat.select(*cols)
