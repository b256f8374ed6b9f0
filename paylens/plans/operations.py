"""Jobs for operations cases and for monitoring the landed feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import cases as C
from paylens.operators import feed
from paylens.operators.cleaning import parse_timestamp
from paylens.plans.payments import CLEAN_PAYMENTS_SQL, PARSED_TIME_SQL, clean_payments, raw_payments
from paylens.sources.tables import OPS_CASES, PAYMENTS_RAW, read_table

BACKLOG_AS_OF = dt.datetime(2025, 4, 1)


def current_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operations case's latest version, with its version count and open flag."""
    return C.latest_case_versions(read_table(spark, data_dir, OPS_CASES))


def case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases on 2025-04-01 by severity and age bucket."""
    return C.backlog_aging(read_table(spark, data_dir, OPS_CASES), as_of=BACKLOG_AS_OF)


def case_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed cases per severity and type with exact median and maximum hours to close."""
    return C.resolution_times(current_cases(spark, data_dir))


def unworked_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean chargebacks whose tx_id has no operations case in any version."""
    return C.chargebacks_without_case(clean_payments(spark, data_dir), read_table(spark, data_dir, OPS_CASES))


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, repeats, NULL keys, unreadable times and lines kept by cleaning."""
    return feed.landing_file_summary(raw_payments(spark, data_dir), clean_payments(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines by how long after their event time they landed, with each bucket's share."""
    return feed.late_arrival_profile(parse_timestamp(raw_payments(spark, data_dir)))


def cleaning_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines per cleaning outcome: the step that removed them, or kept."""
    return feed.rejects_by_reason(raw_payments(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the stored feed: NULLs, missing tokens, distinct values, longest value."""
    return feed.raw_column_profile(read_table(spark, data_dir, PAYMENTS_RAW))


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines delivered more than once, with their number of copies."""
    return feed.exact_duplicate_lines(read_table(spark, data_dir, PAYMENTS_RAW))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_LATEST_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY updated_at DESC) AS rn,
         count(DISTINCT updated_at) OVER (PARTITION BY case_id) AS versions
  FROM ops_cases {where})
WHERE rn = 1"""

CURRENT_CASES_SQL = (
    "SELECT case_id, tx_id, merchant_id, case_type, severity, state, opened_at, updated_at, closed_at, team, notes, "
    "CAST(versions AS INTEGER) AS versions, "
    "COALESCE(upper(trim(state)) IN ('OPEN', 'PENDING', 'IN_REVIEW'), false) AS is_open FROM ("
    + _LATEST_SQL.format(where="")
    + ")"
)

CASE_BACKLOG_SQL = (
    """
WITH l AS ("""
    + _LATEST_SQL.format(where="WHERE updated_at <= TIMESTAMP '2025-04-01 00:00:00'")
    + """),
o AS (
  SELECT COALESCE(upper(trim(severity)), 'UNKNOWN') AS severity, opened_at,
         epoch_us(TIMESTAMP '2025-04-01 00:00:00' - opened_at) / 86400000000.0 AS age
  FROM l
  WHERE upper(trim(state)) IN ('OPEN', 'PENDING', 'IN_REVIEW') AND opened_at <= TIMESTAMP '2025-04-01 00:00:00')
SELECT severity,
       CASE WHEN age < 1 THEN '0-1d' WHEN age < 3 THEN '1-3d' WHEN age < 7 THEN '3-7d'
            WHEN age < 30 THEN '7-30d' ELSE '30d+' END AS age_bucket,
       count(*) AS open_cases, min(opened_at) AS oldest_opened_at
FROM o GROUP BY 1, 2"""
)

CASE_RESOLUTION_SQL = (
    """
WITH l AS ("""
    + _LATEST_SQL.format(where="")
    + """),
c AS (
  SELECT COALESCE(upper(trim(severity)), 'UNKNOWN') AS severity, case_type,
         epoch_us(closed_at - opened_at) / 3600000000.0 AS hours
  FROM l WHERE upper(trim(state)) IN ('RESOLVED', 'CLOSED') AND closed_at IS NOT NULL)
SELECT severity, case_type, count(*) AS closed_cases, quantile_cont(hours, 0.5) AS median_hours,
       max(hours) AS max_hours
FROM c GROUP BY 1, 2"""
)

UNWORKED_CHARGEBACKS_SQL = (
    "SELECT tx_id, merchant_id, amount, tx_timestamp FROM ("
    + CLEAN_PAYMENTS_SQL
    + ") c WHERE status = 'CHARGEBACK' AND NOT EXISTS (SELECT 1 FROM ops_cases o WHERE o.tx_id = c.tx_id)"
)

FILE_SUMMARY_SQL = (
    """
WITH r AS ("""
    + PARSED_TIME_SQL
    + """), k AS (SELECT src_file, src_line FROM ("""
    + CLEAN_PAYMENTS_SQL
    + """))
SELECT r.src_file, max(r.landed_at) AS landed_at, count(*) AS lines,
       count(DISTINCT r.src_line) AS distinct_lines, count(*) - count(DISTINCT r.src_line) AS repeated_lines,
       count(*) FILTER (WHERE r.tx_id IS NULL) AS null_tx_id,
       count(*) FILTER (WHERE r.tx_timestamp IS NULL) AS bad_timestamp,
       count(*) FILTER (WHERE k.src_line IS NOT NULL) AS kept
FROM r LEFT JOIN k ON k.src_file = r.src_file AND k.src_line = r.src_line
GROUP BY r.src_file"""
)

LATENESS_PROFILE_SQL = (
    """
WITH r AS (SELECT epoch_us(landed_at - tx_timestamp) AS lag FROM ("""
    + PARSED_TIME_SQL
    + """) WHERE tx_timestamp IS NOT NULL),
b AS (SELECT CASE WHEN lag < 0 THEN 'negative' WHEN lag < 7200000000 THEN '0-2h'
                  WHEN lag < 86400000000 THEN '2-24h' WHEN lag < 259200000000 THEN '1-3d'
                  WHEN lag < 604800000000 THEN '3-7d' ELSE '7d+' END AS lag_bucket FROM r)
SELECT lag_bucket, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM b GROUP BY 1"""
)

_TOKENS_LIST = (
    "['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', "
    "'<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']"
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE list_contains({_TOKENS_LIST}, {c})) AS token_count, "
    f"count(DISTINCT {c}) AS distinct_count, CAST(max(length({c})) AS INTEGER) AS max_length FROM payments_raw"
    for c in ("tx_id", "merchant_id", "channel", "country", "amount", "status", "tx_timestamp", "descriptor")
)

REPEATED_DELIVERIES_SQL = """
SELECT src_file, src_line, tx_id, count(*) AS copies FROM payments_raw
GROUP BY ALL HAVING count(*) > 1""".replace(
    "GROUP BY ALL",
    "GROUP BY tx_id, merchant_id, channel, country, amount, status, tx_timestamp, descriptor, src_file, src_line, landed_at",
)

CLEANING_OUTCOMES_SQL = (
    """
WITH t AS ("""
    + PARSED_TIME_SQL
    + r"""),
a AS (SELECT *, tx_timestamp IS NOT NULL AND amount IS NOT NULL AS present,
        COALESCE(CASE WHEN regexp_full_match(trim(amount), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                      THEN TRY_CAST(trim(amount) AS DOUBLE) END, 0.0) AS amt FROM t),
s AS (SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY src_file, src_line) AS rn
      FROM a WHERE present AND amt BETWEEN 0 AND 10000)
SELECT 'missing_time_or_amount' AS reason, count(*) AS rows FROM a WHERE NOT present HAVING count(*) > 0
UNION ALL SELECT 'amount_out_of_range', count(*) FROM a WHERE present AND NOT (amt BETWEEN 0 AND 10000) HAVING count(*) > 0
UNION ALL SELECT 'duplicate_key', count(*) FROM s WHERE rn > 1 HAVING count(*) > 0
UNION ALL SELECT 'kept', count(*) FROM s WHERE rn = 1 HAVING count(*) > 0"""
)



def case_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open cases past their severity's time limit, and late closures, per team and severity."""
    return C.sla_breaches(read_table(spark, data_dir, OPS_CASES), as_of=BACKLOG_AS_OF)


CASE_SLA_BREACHES_SQL = (
    """
WITH l AS ("""
    + _LATEST_SQL.format(where="WHERE updated_at <= TIMESTAMP '2025-04-01 00:00:00'")
    + """),
c AS (
  SELECT team, COALESCE(upper(trim(severity)), 'UNKNOWN') AS severity,
         COALESCE(upper(trim(state)) IN ('OPEN', 'PENDING', 'IN_REVIEW'), false) AS is_open,
         COALESCE(upper(trim(state)) IN ('RESOLVED', 'CLOSED'), false) AND closed_at IS NOT NULL AS is_closed,
         epoch_us(TIMESTAMP '2025-04-01 00:00:00' - opened_at) / 3600000000.0 AS hours_open,
         epoch_us(closed_at - opened_at) / 3600000000.0 AS hours_to_close
  FROM l WHERE opened_at <= TIMESTAMP '2025-04-01 00:00:00'),
s AS (SELECT *, CASE severity WHEN 'SEV1' THEN 4.0 WHEN 'SEV2' THEN 24.0 WHEN 'SEV3' THEN 72.0
                              WHEN 'SEV4' THEN 168.0 ELSE 168.0 END AS lim FROM c)
SELECT team, severity,
       count(*) FILTER (WHERE is_open) AS open_cases,
       count(*) FILTER (WHERE is_open AND hours_open > lim) AS open_breaches,
       count(*) FILTER (WHERE is_closed) AS closed_cases,
       count(*) FILTER (WHERE is_closed AND hours_to_close > lim) AS closed_late
FROM s GROUP BY team, severity"""
)
