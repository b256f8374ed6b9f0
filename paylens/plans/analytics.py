"""Jobs for the SQL reports, exploratory summaries, loss and risk analytics.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame over the clean transactions it derives. The
``*_SQL`` constants state the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import merchants as M
from paylens.operators.approx import approx_distinct_by, approx_median_by, frequent_merchants
from paylens.operators.cleaning import default_status, parse_timestamp
from paylens.operators.lifecycle import merchant_chargeback_trend as chargeback_trend
from paylens.operators.lifecycle import status_transitions
from paylens.operators import reports as R
from paylens.operators import risk
from paylens.plans.payments import (
    CLEAN_PAYMENTS_SQL,
    CLEAN_WITH_DATE_HOUR_SQL,
    PARSED_TIME_SQL,
    clean_payments,
    clean_with_date_hour,
    raw_payments,
)
from paylens.sources.tables import MERCHANTS, read_table
from paylens.workspace import cut_lineage


def daily_status_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction count and amount per day and status, ordered by day then status (SQL report)."""
    return R.run_sql_report(clean_payments(spark, data_dir), R.DAILY_STATUS_VOLUME)


def channel_approval_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval percentage (0-100) per channel, highest first (SQL report)."""
    return R.run_sql_report(clean_payments(spark, data_dir), R.CHANNEL_APPROVAL_PCT)


def country_avg_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount per country, highest first (SQL report)."""
    return R.run_sql_report(clean_payments(spark, data_dir), R.COUNTRY_AVG_TICKET)


def daily_approval_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval percentage (0-100) per calendar day, in date order (SQL report)."""
    return R.run_sql_report(clean_payments(spark, data_dir), R.DAILY_APPROVAL_PCT)


def loss_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed amount of CHARGEBACK and of REFUNDED rows, one row per loss status (SQL report)."""
    return R.run_sql_report(clean_payments(spark, data_dir), R.LOSS_BY_STATUS)


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, amount, approvals, decline share and mean ticket per day, in date order."""
    return R.daily_summary(clean_with_date_hour(spark, data_dir))


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume with approval and decline shares per channel, in channel order."""
    return R.channel_funnel(clean_payments(spark, data_dir))


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and amount in date order, the data of the two trend charts."""
    return R.daily_series(clean_with_date_hour(spark, data_dir))


def total_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the total loss (refunded plus charged-back amount)."""
    return risk.loss_amount(clean_payments(spark, data_dir))


def merchant_risk_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants with the highest loss, then disputes, ranked from 1."""
    return risk.merchant_risk_rank(clean_payments(spark, data_dir), k=10)


def merchant_loss_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's share of total loss and the cumulative share, largest first."""
    return risk.loss_concentration(clean_payments(spark, data_dir))


def channel_loss_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: loss over amount, mean ticket and sample deviation of tickets."""
    return risk.channel_loss_dispersion(clean_payments(spark, data_dir))


def channel_hour_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval share per channel and hour of day, and the gap to the channel's share."""
    return risk.channel_hour_approval(clean_with_date_hour(spark, data_dir))


def channel_country_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per channel with one column per home country and one for the rest."""
    return risk.channel_country_pivot(clean_payments(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven grouped KPI measures plus loss per calendar month."""
    return risk.monthly_snapshot(clean_payments(spark, data_dir))


def merchant_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and month: volume, amount, loss, disputes and dispute rate."""
    return risk.merchant_monthly_snapshot(clean_payments(spark, data_dir))


def merchant_rolling_loss_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and trading day: rows and loss over the trailing seven calendar days."""
    return risk.merchant_rolling_loss(clean_with_date_hour(spark, data_dir), days=7)


def weekday_hour_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and approval share per channel, ISO weekday and hour of day."""
    return risk.weekday_hour_volume(clean_with_date_hour(spark, data_dir))


def ticket_percentiles_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact p50, p90 and p99 ticket per channel."""
    return risk.ticket_percentiles(clean_payments(spark, data_dir), ["channel"])


def ticket_outliers_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions above q3 + 3 * iqr of their merchant's amounts (merchants with 20+ rows)."""
    tickets = cut_lineage(clean_payments(spark, data_dir).select("tx_id", "merchant_id", "amount"))
    return risk.ticket_outliers(tickets, min_rows=20, fence=3.0)


# The dashboard filter used as the example: February 2025, APP and POS, every merchant.
EXAMPLE_FILTER = dict(
    start=dt.datetime(2025, 2, 1), end=dt.datetime(2025, 3, 1), channels=["APP", "POS"], merchants=None
)


def february_app_pos_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline KPIs of APP and POS payments in February 2025 (the dashboard filter example)."""
    return risk.kpi_filtered(clean_payments(spark, data_dir), **EXAMPLE_FILTER)


def unknown_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows and amount per merchant_id that the merchant register does not know."""
    return M.unknown_merchant_rows(clean_payments(spark, data_dir), read_table(spark, data_dir, MERCHANTS))


def top_merchants_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten riskiest merchants with their registered name, category and risk tier."""
    ranked = risk.merchant_risk_rank(clean_payments(spark, data_dir), k=10)
    named = M.with_merchant_names(ranked, read_table(spark, data_dir, MERCHANTS))
    return named.select(
        "risk_rank", "merchant_id", "legal_name", "category", "risk_tier", "loss_amount", "disputes"
    ).orderBy("risk_rank")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_CLEAN = "(" + CLEAN_PAYMENTS_SQL + ")"
_CLEAN_DH = "(" + CLEAN_WITH_DATE_HOUR_SQL + ")"

DAILY_STATUS_VOLUME_SQL = f"""
SELECT CAST(CAST(tx_timestamp AS DATE) AS TIMESTAMP) AS day, status,
       count(*) AS tx_count, sum(amount) AS amount_sum
FROM {_CLEAN} GROUP BY 1, 2 ORDER BY 1, 2"""

CHANNEL_APPROVAL_PCT_SQL = f"""
SELECT channel, 100e0 * count(*) FILTER (WHERE status = 'APPROVED') / count(*) AS approval_rate
FROM {_CLEAN} GROUP BY channel ORDER BY approval_rate DESC, channel"""

COUNTRY_AVG_TICKET_SQL = f"""
SELECT country, avg(amount) AS avg_ticket FROM {_CLEAN} GROUP BY country ORDER BY avg_ticket DESC, country"""

DAILY_APPROVAL_PCT_SQL = f"""
SELECT CAST(tx_timestamp AS DATE) AS d,
       100e0 * avg(CASE WHEN status = 'APPROVED' THEN 1 ELSE 0 END) AS approval_rate
FROM {_CLEAN} GROUP BY 1 ORDER BY 1"""

LOSS_BY_STATUS_SQL = f"""
SELECT status, sum(amount) AS total_amount FROM {_CLEAN}
WHERE status IN ('CHARGEBACK', 'REFUNDED') GROUP BY status"""

DAILY_SUMMARY_SQL = f"""
SELECT date, count(*) AS total_tx, COALESCE(sum(amount), 0.0) AS total_amount,
       CASE WHEN count(status) = count(*) THEN count(*) FILTER (WHERE status = 'APPROVED') END AS approved_tx,
       CASE WHEN count(status) = count(*) THEN avg(CASE WHEN status = 'DECLINED' THEN 1.0 ELSE 0.0 END) END AS decline_rate,
       avg(amount) AS avg_ticket
FROM {_CLEAN_DH} GROUP BY date ORDER BY date"""

CHANNEL_FUNNEL_SQL = f"""
SELECT channel, count(*) AS total_tx,
       CASE WHEN count(status) = count(*) THEN avg(CASE WHEN status = 'APPROVED' THEN 1.0 ELSE 0.0 END) END AS approval_rate,
       CASE WHEN count(status) = count(*) THEN avg(CASE WHEN status = 'DECLINED' THEN 1.0 ELSE 0.0 END) END AS decline_rate
FROM {_CLEAN} GROUP BY channel ORDER BY channel"""

DAILY_SERIES_SQL = f"""
SELECT date, count(*) AS total_tx, COALESCE(sum(amount), 0.0) AS total_amount
FROM {_CLEAN_DH} GROUP BY date ORDER BY date"""

TOTAL_LOSS_SQL = f"""
SELECT COALESCE(sum(amount) FILTER (WHERE status IN ('REFUNDED', 'CHARGEBACK')), 0.0) AS loss_amount FROM {_CLEAN}"""

_MERCHANT_TOTALS_SQL = f"""
SELECT merchant_id,
       COALESCE(sum(amount) FILTER (WHERE status IN ('REFUNDED', 'CHARGEBACK')), 0.0) AS loss_amount,
       count(*) FILTER (WHERE status = 'CHARGEBACK') AS disputes,
       count(*) AS total_tx
FROM {_CLEAN} GROUP BY merchant_id"""

MERCHANT_RISK_TOP10_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY loss_amount DESC, disputes DESC, merchant_id ASC NULLS LAST) AS INTEGER) AS risk_rank,
       merchant_id, loss_amount, disputes, total_tx
FROM ({_MERCHANT_TOTALS_SQL})
ORDER BY risk_rank LIMIT 10"""

MERCHANT_LOSS_CONCENTRATION_SQL = f"""
WITH m AS (SELECT merchant_id, loss_amount FROM ({_MERCHANT_TOTALS_SQL}) WHERE loss_amount > 0),
r AS (SELECT *, row_number() OVER (ORDER BY loss_amount DESC, merchant_id ASC NULLS LAST) AS loss_rank FROM m)
SELECT CAST(loss_rank AS INTEGER) AS loss_rank, merchant_id, loss_amount,
       loss_amount / (SELECT sum(loss_amount) FROM m) AS loss_share,
       sum(loss_amount) OVER (ORDER BY loss_rank) / (SELECT sum(loss_amount) FROM m) AS cumulative_share
FROM r"""

CHANNEL_LOSS_DISPERSION_SQL = f"""
SELECT channel, COALESCE(sum(amount), 0.0) AS total_amount,
       COALESCE(sum(amount) FILTER (WHERE status IN ('REFUNDED', 'CHARGEBACK')), 0.0) AS loss_amount,
       COALESCE(sum(amount) FILTER (WHERE status IN ('REFUNDED', 'CHARGEBACK')), 0.0) / NULLIF(COALESCE(sum(amount), 0.0), 0) AS loss_ratio,
       avg(amount) AS avg_ticket, stddev_samp(amount) AS ticket_stddev
FROM {_CLEAN} GROUP BY channel"""

CHANNEL_HOUR_APPROVAL_SQL = f"""
WITH g AS (SELECT channel, hour, count(*) AS total_tx, count(*) FILTER (WHERE status = 'APPROVED') AS a
           FROM {_CLEAN_DH} GROUP BY channel, hour)
SELECT channel, hour, total_tx, a / total_tx AS approval_rate,
       sum(a) OVER (PARTITION BY channel) / sum(total_tx) OVER (PARTITION BY channel) AS channel_rate,
       a / total_tx - sum(a) OVER (PARTITION BY channel) / sum(total_tx) OVER (PARTITION BY channel) AS gap
FROM g"""

CHANNEL_COUNTRY_PIVOT_SQL = f"""
SELECT channel,
       count(*) FILTER (WHERE country = 'CO') AS tx_co,
       count(*) FILTER (WHERE country = 'MX') AS tx_mx,
       count(*) FILTER (WHERE country = 'CL') AS tx_cl,
       count(*) FILTER (WHERE country = 'PE') AS tx_pe,
       count(*) FILTER (WHERE country = 'AR') AS tx_ar,
       count(*) FILTER (WHERE country IS NULL OR country NOT IN ('CO', 'MX', 'CL', 'PE', 'AR')) AS tx_other
FROM {_CLEAN} GROUP BY channel"""

MONTHLY_KPIS_SQL = f"""
SELECT CAST(date_trunc('month', tx_timestamp) AS DATE) AS month,
  count(tx_id) AS total_tx,
  COALESCE(sum(amount), 0.0) AS total_amount,
  count(*) FILTER (WHERE status = 'APPROVED') AS approved_tx,
  count(*) FILTER (WHERE status = 'DECLINED') AS declined_tx,
  count(*) FILTER (WHERE status = 'REFUNDED') AS refunded_tx,
  count(*) FILTER (WHERE status = 'CHARGEBACK') AS chargeback_tx,
  avg(amount) AS avg_ticket,
  count(*) FILTER (WHERE status = 'APPROVED') / NULLIF(count(tx_id), 0) AS approval_rate,
  count(*) FILTER (WHERE status = 'DECLINED') / NULLIF(count(tx_id), 0) AS decline_rate,
  count(*) FILTER (WHERE status = 'REFUNDED') / NULLIF(count(tx_id), 0) AS refund_rate,
  count(*) FILTER (WHERE status = 'CHARGEBACK') / NULLIF(count(tx_id), 0) AS chargeback_rate,
  COALESCE(sum(amount) FILTER (WHERE status IN ('REFUNDED', 'CHARGEBACK')), 0.0) AS loss_amount
FROM {_CLEAN} GROUP BY 1 ORDER BY 1"""

MERCHANT_MONTHLY_SQL = f"""
SELECT merchant_id, CAST(date_trunc('month', tx_timestamp) AS DATE) AS month,
       count(*) AS total_tx, COALESCE(sum(amount), 0.0) AS total_amount,
       COALESCE(sum(amount) FILTER (WHERE status IN ('REFUNDED', 'CHARGEBACK')), 0.0) AS loss_amount,
       count(*) FILTER (WHERE status = 'CHARGEBACK') AS disputes,
       count(*) FILTER (WHERE status = 'CHARGEBACK') / count(*) AS dispute_rate
FROM {_CLEAN} GROUP BY 1, 2"""

MERCHANT_ROLLING_LOSS_7D_SQL = f"""
WITH d AS (SELECT DISTINCT merchant_id, date FROM {_CLEAN_DH})
SELECT d.merchant_id, d.date,
       count(c.date) AS tx_7d,
       COALESCE(sum(c.amount) FILTER (WHERE c.status IN ('REFUNDED', 'CHARGEBACK')), 0.0) AS loss_7d
FROM d JOIN {_CLEAN_DH} c
  ON c.merchant_id IS NOT DISTINCT FROM d.merchant_id
 AND c.date BETWEEN d.date - INTERVAL 6 DAY AND d.date
GROUP BY d.merchant_id, d.date"""

WEEKDAY_HOUR_VOLUME_SQL = f"""
SELECT channel, CAST(isodow(date) AS INTEGER) AS weekday, hour, count(*) AS total_tx,
       count(*) FILTER (WHERE status = 'APPROVED') / count(*) AS approval_rate
FROM {_CLEAN_DH} GROUP BY 1, 2, 3"""

TICKET_PERCENTILES_BY_CHANNEL_SQL = f"""
SELECT channel, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.9) AS p90,
       quantile_cont(amount, 0.99) AS p99
FROM {_CLEAN} GROUP BY channel"""

TICKET_OUTLIERS_BY_MERCHANT_SQL = f"""
WITH q AS (SELECT merchant_id, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3
           FROM {_CLEAN} GROUP BY merchant_id HAVING count(*) >= 20)
SELECT c.tx_id, c.merchant_id, c.amount, q.q3, q.q3 - q.q1 AS iqr
FROM {_CLEAN} c JOIN q ON c.merchant_id IS NOT DISTINCT FROM q.merchant_id
WHERE c.amount > q.q3 + 3 * (q.q3 - q.q1)"""

FEBRUARY_APP_POS_KPIS_SQL = f"""
SELECT
  count(*) AS total_tx,
  count(*) FILTER (WHERE status = 'APPROVED') AS approved_tx,
  count(*) FILTER (WHERE status = 'DECLINED') AS declined_tx,
  count(*) FILTER (WHERE status = 'REFUNDED') AS refunded_tx,
  count(*) FILTER (WHERE status = 'CHARGEBACK') AS chargeback_tx,
  COALESCE(count(*) FILTER (WHERE status = 'APPROVED') / NULLIF(count(*), 0), 0.0) AS approval_rate,
  COALESCE(count(*) FILTER (WHERE status = 'DECLINED') / NULLIF(count(*), 0), 0.0) AS decline_rate,
  COALESCE(count(*) FILTER (WHERE status = 'REFUNDED') / NULLIF(count(*), 0), 0.0) AS refund_rate,
  COALESCE(count(*) FILTER (WHERE status = 'CHARGEBACK') / NULLIF(count(*), 0), 0.0) AS chargeback_rate,
  COALESCE(sum(amount), 0.0) AS total_amount,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(amount) END AS avg_ticket,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE quantile_cont(amount, 0.5) END AS median_ticket
FROM {_CLEAN}
WHERE tx_timestamp >= TIMESTAMP '2025-02-01 00:00:00' AND tx_timestamp < TIMESTAMP '2025-03-01 00:00:00'
  AND channel IN ('APP', 'POS')"""

UNKNOWN_MERCHANTS_SQL = f"""
SELECT c.merchant_id, count(*) AS rows, COALESCE(sum(c.amount), 0.0) AS total_amount
FROM {_CLEAN} c
WHERE NOT EXISTS (SELECT 1 FROM merchants m WHERE m.merchant_id = c.merchant_id)
GROUP BY c.merchant_id"""

TOP_MERCHANTS_NAMED_SQL = f"""
SELECT r.risk_rank, r.merchant_id, trim(m.legal_name) AS legal_name, m.category, m.risk_tier,
       r.loss_amount, r.disputes
FROM ({MERCHANT_RISK_TOP10_SQL}) r LEFT JOIN merchants m ON m.merchant_id = r.merchant_id
ORDER BY r.risk_rank"""


# ---------------------------------------------------------------------------
# Approximate aggregates (no exact reference SQL: tests check the error bounds).


def approx_median_ticket_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and approximate median ticket per day."""
    return approx_median_by(clean_with_date_hour(spark, data_dir), ["date"]).select("date", "total_tx", "median_ticket")


def approx_distinct_merchants_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active merchants per day and channel (HLL sketch)."""
    return approx_distinct_by(clean_with_date_hour(spark, data_dir), "merchant_id", ["date", "channel"], "merchants")


def approx_top_merchants_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants holding at least 1% of all clean transactions, with their row counts."""
    return frequent_merchants(clean_payments(spark, data_dir), min_share=0.01)


# ---------------------------------------------------------------------------
# Payment lifecycle.


def payment_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How payments move from their first landed status to their final one, and how fast."""
    return status_transitions(default_status(parse_timestamp(raw_payments(spark, data_dir))))


def merchant_chargeback_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly chargeback rate per merchant and its change month over month."""
    return chargeback_trend(clean_payments(spark, data_dir))


PAYMENT_STATUS_TRANSITIONS_SQL = (
    r"""
WITH t AS ("""
    + PARSED_TIME_SQL
    + """),
s AS (SELECT tx_id, src_file, src_line, tx_timestamp,
             CASE WHEN status IN ('APPROVED', 'DECLINED', 'REFUNDED', 'CHARGEBACK') THEN status ELSE 'DECLINED' END AS status
      FROM t WHERE tx_id IS NOT NULL),
f AS (SELECT tx_id,
             arg_min(struct_pack(st := status, ts := tx_timestamp), (src_file, src_line)) AS a,
             arg_max(struct_pack(st := status, ts := tx_timestamp), (src_file, src_line)) AS b
      FROM s GROUP BY tx_id),
h AS (SELECT a.st AS first_status, b.st AS final_status, date_diff('second', a.ts, b.ts) / 3600.0 AS hours FROM f)
SELECT first_status, final_status, count(*) AS transactions, quantile_cont(hours, 0.5) AS median_hours,
       max(hours) AS max_hours
FROM h GROUP BY 1, 2"""
)

MERCHANT_CHARGEBACK_TREND_SQL = f"""
WITH m AS (SELECT merchant_id, CAST(date_trunc('month', tx_timestamp) AS DATE) AS month, count(*) AS total_tx,
                  count(*) FILTER (WHERE status = 'CHARGEBACK') AS chargebacks
           FROM {_CLEAN} GROUP BY 1, 2)
SELECT merchant_id, month, total_tx, chargebacks, chargebacks / total_tx AS chargeback_rate,
       chargebacks / total_tx - lag(chargebacks / total_tx) OVER (PARTITION BY merchant_id ORDER BY month) AS rate_change
FROM m"""


def kpis_by_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven KPI measures per merchant category of the register."""
    return M.kpi_by_category(clean_payments(spark, data_dir), read_table(spark, data_dir, MERCHANTS))


KPIS_BY_MERCHANT_CATEGORY_SQL = f"""
SELECT m.category,
  count(c.tx_id) AS total_tx,
  COALESCE(sum(c.amount), 0.0) AS total_amount,
  count(*) FILTER (WHERE c.status = 'APPROVED') AS approved_tx,
  count(*) FILTER (WHERE c.status = 'DECLINED') AS declined_tx,
  count(*) FILTER (WHERE c.status = 'REFUNDED') AS refunded_tx,
  count(*) FILTER (WHERE c.status = 'CHARGEBACK') AS chargeback_tx,
  avg(c.amount) AS avg_ticket,
  count(*) FILTER (WHERE c.status = 'APPROVED') / NULLIF(count(c.tx_id), 0) AS approval_rate,
  count(*) FILTER (WHERE c.status = 'DECLINED') / NULLIF(count(c.tx_id), 0) AS decline_rate,
  count(*) FILTER (WHERE c.status = 'REFUNDED') / NULLIF(count(c.tx_id), 0) AS refund_rate,
  count(*) FILTER (WHERE c.status = 'CHARGEBACK') / NULLIF(count(c.tx_id), 0) AS chargeback_rate
FROM {_CLEAN} c LEFT JOIN merchants m ON m.merchant_id = c.merchant_id
GROUP BY m.category"""

# The heavy-merchant query counts exactly, so its result can be stated exactly.
APPROX_TOP_MERCHANTS_BY_VOLUME_SQL = f"""
SELECT merchant_id, count(*) AS est_rows FROM {_CLEAN} GROUP BY merchant_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM {_CLEAN})"""
