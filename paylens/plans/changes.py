"""Jobs that follow payments over time: status history, late changes, approval incidents and open work.

Each job takes a Spark session and the folder holding the input tables. The
``*_SQL`` constants state in DuckDB SQL what a job returns; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import approvals, cases, lifecycle
from paylens.plans.operations import BACKLOG_AS_OF, _LATEST_SQL
from paylens.plans.payments import (
    CLEAN_PAYMENTS_SQL,
    CLEAN_WITH_DATE_HOUR_SQL,
    IN_RANGE_SQL,
    KPIS_BY_DATE_SQL,
    clean_payments,
    clean_with_date_hour,
    in_range_rows,
    raw_payments,
)
from paylens.sources.tables import MERCHANTS, OPS_CASES, PAYMENTS_RAW, read_table

REPORTED_AT = dt.datetime(2025, 3, 1)
MONTHS = dt.date(2025, 2, 1), dt.date(2025, 3, 1)


def payment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment's statuses in turn, with the time each became known and was replaced."""
    return lifecycle.status_periods(in_range_rows(spark, data_dir))


def chargeback_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week of payments, the share charged back within 0, 7, 14 and 30 days."""
    latest = read_table(spark, data_dir, PAYMENTS_RAW).agg(F.max("landed_at")).first()[0]
    return lifecycle.chargeback_vintages(in_range_rows(spark, data_dir), latest)


def approval_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of hours in which a channel approved significantly less than usual."""
    return approvals.approval_incidents(clean_with_date_hour(spark, data_dir))


def approval_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each channel and country did to the approval rate between February and March 2025."""
    return approvals.approval_change_drivers(clean_payments(spark, data_dir), *MONTHS)


def daily_kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily figures as reported on 2025-03-01 and as known today."""
    return lifecycle.daily_restatements(in_range_rows(spark, data_dir), REPORTED_AT)


def open_case_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases on 2025-04-01 with age, amount at stake and the merchant's register entry."""
    history, merchants = read_table(spark, data_dir, OPS_CASES), read_table(spark, data_dir, MERCHANTS)
    return cases.open_case_worklist(history, raw_payments(spark, data_dir), merchants, BACKLOG_AS_OF)


PAYMENT_STATUS_HISTORY_SQL = f"""
WITH l AS (
  SELECT * FROM ({IN_RANGE_SQL}) WHERE tx_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tx_id, src_file, src_line) = 1),
m AS (SELECT *, lag(status) OVER (PARTITION BY tx_id ORDER BY src_file, src_line) AS earlier FROM l),
p AS (
  SELECT *, sum(CASE WHEN earlier IS DISTINCT FROM status THEN 1 ELSE 0 END)
            OVER (PARTITION BY tx_id ORDER BY src_file, src_line) AS no FROM m),
g AS (
  SELECT tx_id, CAST(no AS INTEGER) AS period_no, min(status) AS status, arg_min(amount, (src_file, src_line)) AS amount,
         arg_min(landed_at, (src_file, src_line)) AS known_from, count(*) AS lines
  FROM p GROUP BY tx_id, no)
SELECT tx_id, period_no, status, amount, known_from, lead(known_from) OVER w AS known_to,
       row_number() OVER (PARTITION BY tx_id ORDER BY period_no DESC) = 1 AS is_current, lines
FROM g WINDOW w AS (PARTITION BY tx_id ORDER BY period_no)"""

CHARGEBACK_VINTAGES_SQL = f"""
WITH c AS (SELECT tx_id, min(tx_timestamp) AS charged_at FROM ({IN_RANGE_SQL}) WHERE status = 'CHARGEBACK' GROUP BY tx_id),
p AS (
  SELECT CAST(date_trunc('week', t.tx_timestamp) AS DATE) AS week, charged_at - t.tx_timestamp AS age
  FROM ({CLEAN_PAYMENTS_SQL}) t LEFT JOIN c ON c.tx_id = t.tx_id WHERE t.tx_id IS NOT NULL),
r AS (
  SELECT week, CAST(days AS INTEGER) AS within_days, count(*) AS payments,
         count(*) FILTER (WHERE epoch_us(age) <= days * 86400000000) AS charged_back
  FROM p, unnest([0, 7, 14, 30]) AS u(days) GROUP BY ALL)
SELECT *, charged_back / payments AS rate FROM r
WHERE week + INTERVAL 7 DAY + within_days * INTERVAL 1 DAY <= (SELECT max(landed_at) FROM payments_raw)"""

APPROVAL_INCIDENTS_SQL = f"""
WITH h AS (
  SELECT channel, CAST(date AS TIMESTAMP) + hour * INTERVAL 1 HOUR AS h, count(*) AS n, count(*) FILTER (WHERE status = 'APPROVED') AS a
  FROM ({CLEAN_WITH_DATE_HOUR_SQL}) GROUP BY ALL),
u AS (SELECT *, CAST(sum(a) OVER (PARTITION BY channel) AS DOUBLE) / sum(n) OVER (PARTITION BY channel) AS p FROM h),
low AS (
  SELECT * FROM u WHERE CASE WHEN p >= 1 THEN a >= n WHEN p <= 0 THEN false ELSE list_sum(list_transform(range(a + 1),
    lambda k: exp(lgamma(n + 1) - CASE WHEN k = 0 THEN 0 ELSE lgamma(k + 1) END - CASE WHEN k = n THEN 0 ELSE lgamma(n - k + 1) END
                  + k * ln(p) + (n - k) * ln(1 - p)))) <= 0.01 + 1e-9 END),
g AS (SELECT *, h - row_number() OVER (PARTITION BY channel ORDER BY h) * INTERVAL 1 HOUR AS run FROM low)
SELECT channel, min(h) AS started_at, max(h) + INTERVAL 1 HOUR AS ended_at, CAST(sum(n) AS BIGINT) AS total_tx,
       CAST(sum(a) AS BIGINT) AS approved_tx, sum(a) / sum(n) AS approval_rate, max(p) AS usual_rate
FROM g GROUP BY channel, run"""

APPROVAL_CHANGE_DRIVERS_SQL = f"""
WITH c AS (SELECT *, date_trunc('month', tx_timestamp) AS month FROM ({CLEAN_PAYMENTS_SQL})),
a AS (SELECT channel, country, count(*) AS n, avg((status = 'APPROVED')::INT) AS r FROM c WHERE month = DATE '2025-02-01' GROUP BY ALL),
b AS (SELECT channel, country, count(*) AS n, avg((status = 'APPROVED')::INT) AS r FROM c WHERE month = DATE '2025-03-01' GROUP BY ALL),
t AS (SELECT (SELECT sum(n) FROM a) AS na, (SELECT sum(n) FROM b) AS nb, (SELECT sum(n * r) / sum(n) FROM a) AS overall),
s AS (
  SELECT channel, country, COALESCE(a.n, 0) AS tx_a, COALESCE(b.n, 0) AS tx_b, COALESCE(a.r, b.r) AS rate_a, COALESCE(b.r, a.r) AS rate_b
  FROM a FULL JOIN b USING (channel, country))
SELECT s.*, (tx_b / nb - tx_a / na) * (rate_a - overall) AS mix_effect, tx_b / nb * (rate_b - rate_a) AS rate_effect
FROM s, t WHERE na > 0 AND nb > 0"""

_REPORTED_SQL = KPIS_BY_DATE_SQL.replace("FROM payments_raw", "FROM payments_raw WHERE landed_at <= TIMESTAMP '2025-03-01'")
DAILY_KPI_RESTATEMENTS_SQL = f"""
SELECT date, COALESCE(r.total_tx, 0) AS reported_tx, COALESCE(c.total_tx, 0) AS current_tx,
       COALESCE(r.total_amount, 0.0) AS reported_amount, COALESCE(c.total_amount, 0.0) AS current_amount,
       r.approval_rate AS reported_approval_rate, c.approval_rate AS current_approval_rate
FROM ({_REPORTED_SQL}) r FULL JOIN ({KPIS_BY_DATE_SQL}) c USING (date) WHERE date < DATE '2025-03-01'"""

OPEN_CASE_WORKLIST_SQL = f"""
WITH l AS ({_LATEST_SQL.format(where="WHERE updated_at <= TIMESTAMP '2025-04-01'")})
SELECT l.case_id, l.case_type, COALESCE(upper(trim(l.severity)), 'UNKNOWN') AS severity, l.team, l.opened_at,
       epoch_us(TIMESTAMP '2025-04-01' - l.opened_at) / 86400000000.0 AS age_days, l.tx_id, c.amount,
       l.merchant_id, trim(m.legal_name) AS legal_name, m.risk_tier
FROM l LEFT JOIN ({CLEAN_PAYMENTS_SQL}) c ON c.tx_id = l.tx_id LEFT JOIN merchants m ON m.merchant_id = l.merchant_id
WHERE upper(trim(l.state)) IN ('OPEN', 'PENDING', 'IN_REVIEW') AND l.opened_at <= TIMESTAMP '2025-04-01'"""
