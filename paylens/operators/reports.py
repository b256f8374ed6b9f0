"""Named SQL reports and the exploratory daily and channel summaries.

The five SQL reports are Spark SQL text over a relation named
``{transactions}``; :func:`run_sql_report` binds that name to any DataFrame
(a temporary view that Spark registers for the one statement), and the
publishing job binds it to the catalog table. Percentages in the SQL reports
run from 0 to 100; the exploratory summaries use fractions from 0 to 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.measures import status_is, sum_or_zero
from paylens.schema import APPROVED, DECLINED

DAILY_STATUS_VOLUME = """
SELECT CAST(to_date(tx_timestamp) AS TIMESTAMP_NTZ) AS day,
       status,
       count(*) AS tx_count,
       sum(amount) AS amount_sum
FROM {transactions}
GROUP BY 1, 2
ORDER BY day ASC NULLS LAST, status ASC NULLS LAST
"""

CHANNEL_APPROVAL_PCT = """
SELECT channel,
       100e0 * count_if(status = 'APPROVED') / count(*) AS approval_rate
FROM {transactions}
GROUP BY channel
ORDER BY approval_rate DESC NULLS LAST, channel ASC NULLS LAST
"""

COUNTRY_AVG_TICKET = """
SELECT country, avg(amount) AS avg_ticket
FROM {transactions}
GROUP BY country
ORDER BY avg_ticket DESC NULLS LAST, country ASC NULLS LAST
"""

DAILY_APPROVAL_PCT = """
SELECT to_date(tx_timestamp) AS d,
       100e0 * avg(CASE WHEN status = 'APPROVED' THEN 1 ELSE 0 END) AS approval_rate
FROM {transactions}
GROUP BY 1
ORDER BY d ASC NULLS LAST
"""

LOSS_BY_STATUS = """
SELECT status, sum(amount) AS total_amount
FROM {transactions}
WHERE status IN ('CHARGEBACK', 'REFUNDED')
GROUP BY status
"""

# The named SQL reports, in the order they run.
SQL_REPORTS = (
    ("daily_status_volume", DAILY_STATUS_VOLUME),
    ("channel_approval_pct", CHANNEL_APPROVAL_PCT),
    ("country_avg_ticket", COUNTRY_AVG_TICKET),
    ("daily_approval_pct", DAILY_APPROVAL_PCT),
    ("loss_by_status", LOSS_BY_STATUS),
)


def run_sql_report(transactions: DataFrame, sql: str) -> DataFrame:
    """Run one report's SQL with ``{transactions}`` bound to ``transactions``."""
    return transactions.sparkSession.sql(sql, transactions=transactions)


def _all_status_known() -> Column:
    """True when no row of the group has a NULL status."""
    return F.count("status") == F.count(F.lit(1))


def _share(cond: Column) -> Column:
    return F.avg(F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("double"))


def daily_summary(df: DataFrame) -> DataFrame:
    """Volume, amount, approvals, decline share and mean ticket per date.

    A day with any NULL status gets NULL approvals and decline share.
    """
    return (
        df.groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("total_tx"),
            sum_or_zero(F.col("amount")).alias("total_amount"),
            F.when(_all_status_known(), F.count_if(status_is(APPROVED))).alias("approved_tx"),
            F.when(_all_status_known(), _share(status_is(DECLINED))).alias("decline_rate"),
            F.avg("amount").alias("avg_ticket"),
        )
        .orderBy(F.col("date").asc_nulls_last())
    )


def channel_funnel(df: DataFrame) -> DataFrame:
    """Volume with approval and decline shares per channel (no event sequencing)."""
    return (
        df.groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("total_tx"),
            F.when(_all_status_known(), _share(status_is(APPROVED))).alias("approval_rate"),
            F.when(_all_status_known(), _share(status_is(DECLINED))).alias("decline_rate"),
        )
        .orderBy(F.col("channel").asc_nulls_last())
    )


def daily_series(df: DataFrame) -> DataFrame:
    """Daily count and amount in date order; days without rows are absent."""
    return (
        df.groupBy("date")
        .agg(F.count(F.lit(1)).alias("total_tx"), sum_or_zero(F.col("amount")).alias("total_amount"))
        .orderBy(F.col("date").asc_nulls_last())
    )


EDA_COLUMNS = (
    "report",
    "date",
    "channel",
    "total_tx",
    "total_amount",
    "approved_tx",
    "approval_rate",
    "decline_rate",
    "avg_ticket",
)


def eda_union(by_date: DataFrame, by_channel: DataFrame) -> DataFrame:
    """The daily summary and the channel funnel as one table with a report column."""
    a = by_date.select(
        F.lit("by_date").alias("report"),
        "date",
        F.lit(None).cast("string").alias("channel"),
        "total_tx",
        "total_amount",
        "approved_tx",
        F.lit(None).cast("double").alias("approval_rate"),
        "decline_rate",
        "avg_ticket",
    )
    b = by_channel.select(
        F.lit("by_channel").alias("report"),
        F.lit(None).cast("date").alias("date"),
        "channel",
        "total_tx",
        F.lit(None).cast("double").alias("total_amount"),
        F.lit(None).cast("bigint").alias("approved_tx"),
        "approval_rate",
        "decline_rate",
        F.lit(None).cast("double").alias("avg_ticket"),
    )
    return a.unionByName(b)
