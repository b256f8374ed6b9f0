"""Jobs on the card processor's log, alone and together with the payments that it led to.

Each job takes a Spark session and the folder holding the input tables. The
``*_SQL`` constants state in DuckDB SQL what a job returns; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import card_groups, card_log, cases, lifecycle
from paylens.plans.changes import PAYMENT_STATUS_HISTORY_SQL
from paylens.plans.payments import CLEAN_PAYMENTS_SQL, IN_RANGE_SQL, clean_payments, in_range_rows
from paylens.sources.sinks import write_parquet
from paylens.sources.tables import CARD_ATTEMPTS, CARDS, OPS_CASES, PAYMENTS_RAW, read_table
from paylens.workspace import new_run_dir

LEAK_MONTH = dt.date(2025, 1, 1)


def processor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments on which the processor's log and the clean table disagree."""
    return card_log.processor_reconciliation(read_table(spark, data_dir, CARD_ATTEMPTS), clean_payments(spark, data_dir))


def merchant_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly balance of every merchant with the approvals booked and taken back."""
    latest = read_table(spark, data_dir, PAYMENTS_RAW).agg(F.max("landed_at")).first()[0]
    return lifecycle.merchant_statements(in_range_rows(spark, data_dir), latest)


def card_testing_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of one device trying many cards; the cards that got through go to ``block_list`` in the run's folder."""
    attacks, block_list = card_log.card_testing_attacks(read_table(spark, data_dir, CARD_ATTEMPTS))
    write_parquet(block_list, f"{new_run_dir(spark, 'card_testing_attacks')}/block_list")
    return attacks


def compromised_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants of January 2025 whose cards were later charged back elsewhere far more often than usual."""
    charged_back = card_log.charged_back_payments(in_range_rows(spark, data_dir))
    return card_log.compromised_merchants(read_table(spark, data_dir, CARD_ATTEMPTS), charged_back, LEAK_MONTH)


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each week's new customers, the share that buys again in each later week."""
    return card_log.customer_retention(read_table(spark, data_dir, CARD_ATTEMPTS), read_table(spark, data_dir, CARDS))


def linked_card_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of cards linked through devices; each card's group goes to ``members`` in the run's folder."""
    charged_back = card_log.charged_back_payments(in_range_rows(spark, data_dir))
    groups, members = card_groups.linked_card_groups(read_table(spark, data_dir, CARD_ATTEMPTS), charged_back)
    write_parquet(members, f"{new_run_dir(spark, 'linked_card_groups')}/members")
    return groups


def team_backlog_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and day, the cases that arrived, those that left and those open at the day's end."""
    return cases.team_backlog_flow(read_table(spark, data_dir, OPS_CASES))


_ATTEMPTS_SQL = "SELECT DISTINCT *, COALESCE(upper(trim(outcome)) = 'APPROVED', false) AS ok FROM card_attempts"

PROCESSOR_RECONCILIATION_SQL = f"""
WITH l AS (
  SELECT tx_id, count(*) FILTER (WHERE ok) AS charges, COALESCE(sum(amount) FILTER (WHERE ok), 0.0) AS charged_amount
  FROM ({_ATTEMPTS_SQL}) WHERE tx_id IS NOT NULL GROUP BY tx_id),
j AS (
  SELECT l.*, c.tx_id IS NOT NULL AS found, c.status AS clean_status, c.amount AS clean_amount
  FROM l LEFT JOIN ({CLEAN_PAYMENTS_SQL}) c ON c.tx_id = l.tx_id),
i AS (
  SELECT *, CASE WHEN charges > 0 AND NOT found THEN 'not_in_clean'
                 WHEN charges > 0 AND clean_status = 'DECLINED' THEN 'status'
                 WHEN charges = 0 AND found AND clean_status <> 'DECLINED' THEN 'status'
                 WHEN charges > 1 THEN 'charged_twice'
                 WHEN charges = 1 AND abs(charged_amount - clean_amount) >= 0.005 THEN 'amount' END AS issue FROM j)
SELECT tx_id, issue, charges, charged_amount, clean_status, clean_amount FROM i WHERE issue IS NOT NULL"""

MERCHANT_STATEMENTS_SQL = f"""
WITH h AS (
  SELECT h.*, c.merchant_id FROM ({PAYMENT_STATUS_HISTORY_SQL}) h JOIN ({CLEAN_PAYMENTS_SQL}) c USING (tx_id) WHERE h.status = 'APPROVED'),
b AS (
  SELECT merchant_id, date_trunc('month', known_from) AS month, amount AS a, 0.0 AS r FROM h
  UNION ALL SELECT merchant_id, date_trunc('month', known_to), 0.0, amount FROM h WHERE NOT is_current),
s AS (
  SELECT merchant_id, unnest(generate_series(min(month)::TIMESTAMP, (SELECT max(landed_at) FROM payments_raw), INTERVAL 1 MONTH)) AS month
  FROM b GROUP BY merchant_id),
m AS (
  SELECT s.merchant_id, CAST(s.month AS DATE) AS month, COALESCE(sum(a), 0.0) AS a, COALESCE(sum(r), 0.0) AS r
  FROM s LEFT JOIN b ON b.merchant_id IS NOT DISTINCT FROM s.merchant_id AND b.month = s.month GROUP BY ALL),
t AS (SELECT *, sum(a - r) OVER (PARTITION BY merchant_id ORDER BY month) AS closing FROM m)
SELECT merchant_id, month, round(closing - a + r, 2) AS opening_balance, round(a, 2) AS approved_amount,
       round(r, 2) AS reversed_amount, round(closing, 2) AS closing_balance FROM t"""

CARD_TESTING_ATTACKS_SQL = f"""
WITH o AS (
  SELECT *, attempted_at - lag(attempted_at) OVER (PARTITION BY device_id ORDER BY attempted_at, attempt_id) AS gap
  FROM ({_ATTEMPTS_SQL}) WHERE device_id IS NOT NULL),
r AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > INTERVAL 10 MINUTE) OVER (PARTITION BY device_id ORDER BY attempted_at, attempt_id) AS run FROM o)
SELECT device_id, min(attempted_at) AS started_at, max(attempted_at) AS ended_at, count(*) AS attempts, count(DISTINCT card_id) AS cards,
       count(DISTINCT merchant_id) AS merchants, count(*) FILTER (WHERE ok) AS approved, COALESCE(sum(amount) FILTER (WHERE ok), 0.0) AS approved_amount
FROM r GROUP BY device_id, run HAVING cards >= 10"""

COMPROMISED_MERCHANTS_SQL = f"""
WITH a AS (SELECT * FROM ({_ATTEMPTS_SQL}) WHERE card_id IS NOT NULL),
p AS (SELECT DISTINCT card_id, merchant_id FROM a WHERE ok AND date_trunc('month', attempted_at) = DATE '2025-01-01'),
l AS (
  SELECT DISTINCT card_id, merchant_id FROM a
  WHERE attempted_at >= DATE '2025-02-01' AND tx_id IN (SELECT tx_id FROM ({IN_RANGE_SQL}) WHERE status = 'CHARGEBACK')),
h AS (SELECT *, EXISTS (SELECT 1 FROM l WHERE l.card_id = p.card_id AND l.merchant_id <> p.merchant_id) AS hit FROM p),
m AS (SELECT merchant_id, count(*) AS cards, count(*) FILTER (WHERE hit) AS hit_cards, (SELECT avg(hit::INT) FROM h) AS usual_share FROM h GROUP BY ALL),
v AS (
  SELECT *, CASE WHEN hit_cards = 0 THEN 1.0 ELSE list_sum(list_transform(range(hit_cards, cards + 1),
    lambda k: exp(lgamma(cards + 1) - lgamma(k + 1) - CASE WHEN k = cards THEN 0 ELSE lgamma(cards - k + 1) END
                  + k * ln(usual_share) + (cards - k) * ln(1 - usual_share)))) END AS p_value FROM m)
SELECT * FROM v WHERE p_value <= 0.01 + 1e-9"""

CUSTOMER_RETENTION_SQL = f"""
WITH p AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('week', attempted_at) AS DATE) AS week
  FROM ({_ATTEMPTS_SQL}) JOIN cards USING (card_id)
  WHERE ok AND customer_id IS NOT NULL AND attempted_at < (SELECT date_trunc('week', max(attempted_at)) FROM card_attempts)),
f AS (SELECT *, min(week) OVER (PARTITION BY customer_id) AS first_week FROM p),
n AS (SELECT first_week, count(DISTINCT customer_id) AS new_customers FROM f GROUP BY ALL),
g AS (SELECT *, CAST(unnest(range(0, (SELECT max(week) FROM p) - first_week + 1, 7)) // 7 AS INTEGER) AS weeks_later FROM n),
r AS (
  SELECT g.first_week, weeks_later, new_customers, count(f.customer_id) AS active_customers
  FROM g LEFT JOIN f ON f.first_week = g.first_week AND f.week = g.first_week + 7 * weeks_later GROUP BY ALL)
SELECT *, active_customers / new_customers AS retention FROM r"""

TEAM_BACKLOG_FLOW_SQL = """
WITH d AS (
  SELECT CAST(unnest(generate_series(date_trunc('day', min(updated_at))::TIMESTAMP - INTERVAL 1 DAY, max(updated_at), INTERVAL 1 DAY)) AS DATE) AS day FROM ops_cases),
v AS (SELECT DISTINCT case_id, updated_at, team, upper(trim(state)) IN ('OPEN', 'PENDING', 'IN_REVIEW') AS is_open FROM ops_cases),
s AS (SELECT *, lead(updated_at) OVER (PARTITION BY case_id ORDER BY updated_at) AS until FROM v),
h AS (SELECT day, case_id, team FROM d JOIN s ON updated_at < day + INTERVAL 1 DAY AND (until IS NULL OR until >= day + INTERVAL 1 DAY) WHERE is_open),
t AS (SELECT DISTINCT team FROM ops_cases),
m AS (
  SELECT COALESCE(n.team, o.team) AS team, COALESCE(n.day, o.day + 1) AS day, n.team IS NOT NULL AS now, o.team IS NOT NULL AS before
  FROM h n FULL JOIN h o ON o.case_id = n.case_id AND o.team = n.team AND o.day + 1 = n.day)
SELECT t.team, d.day, count(*) FILTER (WHERE now) AS open_cases, count(*) FILTER (WHERE now AND NOT before) AS arrived,
       count(*) FILTER (WHERE before AND NOT now) AS departed
FROM t CROSS JOIN d LEFT JOIN m ON m.team = t.team AND m.day = d.day
WHERE d.day >= (SELECT CAST(min(updated_at) AS DATE) FROM ops_cases) GROUP BY ALL"""
