"""Jobs over the landed payments feed: cleaning steps, the clean table and KPIs.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame. The ``*_SQL`` constants state, in DuckDB SQL over
the same tables, what a job returns; the tests compare the two.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from paylens.operators import cleaning, kpis
from paylens.sources.raw import feed_schema_report, scan_raw
from paylens.sources.tables import PAYMENTS_RAW, read_table

log = logging.getLogger(__name__)


def raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines bound by name to the raw schema, missing tokens as NULL.

    Columns the feed lacks (read as NULL) or adds (left out) are logged.
    """
    landed = read_table(spark, data_dir, PAYMENTS_RAW)
    report = feed_schema_report(landed.columns)
    if report.missing or report.extra:
        log.info("feed columns missing: %s; extra: %s", list(report.missing), list(report.extra))
    return scan_raw(landed)


def parsed_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with the event time parsed to a wall-clock timestamp."""
    return cleaning.parse_timestamp(raw_payments(spark, data_dir))


def rows_with_time_and_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that have a readable event time and some amount text."""
    return cleaning.drop_missing(parsed_time_rows(spark, data_dir))


def parsed_amount_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines above with the amount read as a number, 0.0 where unreadable."""
    return cleaning.parse_amount(rows_with_time_and_amount(spark, data_dir))


def defaulted_channel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed lines with channels outside WEB, APP and POS set to WEB."""
    return cleaning.default_channel(parsed_amount_rows(spark, data_dir))


def defaulted_status_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines above with statuses outside the four allowed set to DECLINED."""
    return cleaning.default_status(defaulted_channel_rows(spark, data_dir))


def filled_country_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines above with a missing country set to CO."""
    return cleaning.fill_country(defaulted_status_rows(spark, data_dir))


def in_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines above whose amount lies between 0 and 10,000."""
    return cleaning.filter_amount(filled_country_rows(spark, data_dir))


def first_line_per_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tx_id, the first line in feed order that survived the filters."""
    return cleaning.dedup_first(in_range_rows(spark, data_dir))


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, domain-checked row per transaction id."""
    return cleaning.clean(raw_payments(spark, data_dir))


def clean_with_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows plus wall-clock ``date`` and ``hour``."""
    return cleaning.derive_date_hour(clean_payments(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline KPIs over the clean transactions."""
    return kpis.kpi_overall(clean_payments(spark, data_dir))


def kpis_by_merchant_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven grouped KPI measures per merchant and channel."""
    return kpis.kpi_by(clean_with_date_hour(spark, data_dir), ("merchant_id", "channel"))


def kpis_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven grouped KPI measures per calendar day."""
    return kpis.kpi_by(clean_with_date_hour(spark, data_dir), ("date",))


def kpis_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven grouped KPI measures per channel."""
    return kpis.kpi_by(clean_with_date_hour(spark, data_dir), ("channel",))


def kpis_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven grouped KPI measures per country."""
    return kpis.kpi_by(clean_with_date_hour(spark, data_dir), ("country",))


def kpis_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven grouped KPI measures per merchant."""
    return kpis.kpi_by(clean_with_date_hour(spark, data_dir), ("merchant_id",))


def kpis_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven grouped KPI measures per calendar day and hour."""
    return kpis.kpi_by(clean_with_date_hour(spark, data_dir), ("date", "hour"))


def kpis_by_channel_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven grouped KPI measures per channel and country pair."""
    return kpis.kpi_by(clean_with_date_hour(spark, data_dir), ("channel", "country"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the input tables registered under their names.

# Missing-value tokens as an SQL list (same values as paylens.functions.parsing.MISSING_TOKENS).
MISSING_TOKENS_SQL = (
    "('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"
)

RAW_PAYMENTS_SQL = (
    "SELECT "
    + ", ".join(
        f"CASE WHEN {c} IN {MISSING_TOKENS_SQL} THEN NULL ELSE {c} END AS {c}"
        for c in ("tx_id", "merchant_id", "channel", "country", "amount", "status", "tx_timestamp", "descriptor")
    )
    + ", src_file, src_line, landed_at FROM payments_raw"
)

PARSED_TIME_SQL = (
    r"""SELECT * REPLACE (
  CASE WHEN regexp_full_match(trim(tx_timestamp), '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
       THEN TRY_CAST(trim(tx_timestamp) AS TIMESTAMP) END AS tx_timestamp)
FROM ("""
    + RAW_PAYMENTS_SQL
    + ")"
)

TIME_AND_AMOUNT_SQL = (
    "SELECT * FROM (" + PARSED_TIME_SQL + ") WHERE tx_timestamp IS NOT NULL AND amount IS NOT NULL"
)

PARSED_AMOUNT_SQL = (
    r"""SELECT * REPLACE (
  COALESCE(CASE WHEN regexp_full_match(trim(amount), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(trim(amount) AS DOUBLE) END, 0.0) AS amount)
FROM ("""
    + TIME_AND_AMOUNT_SQL
    + ")"
)

DEFAULTED_CHANNEL_SQL = (
    "SELECT * REPLACE (CASE WHEN channel IN ('WEB', 'APP', 'POS') THEN channel ELSE 'WEB' END AS channel) FROM ("
    + PARSED_AMOUNT_SQL
    + ")"
)

DEFAULTED_STATUS_SQL = (
    "SELECT * REPLACE (CASE WHEN status IN ('APPROVED', 'DECLINED', 'REFUNDED', 'CHARGEBACK') "
    "THEN status ELSE 'DECLINED' END AS status) FROM ("
    + DEFAULTED_CHANNEL_SQL
    + ")"
)

FILLED_COUNTRY_SQL = "SELECT * REPLACE (COALESCE(country, 'CO') AS country) FROM (" + DEFAULTED_STATUS_SQL + ")"

IN_RANGE_SQL = "SELECT * FROM (" + FILLED_COUNTRY_SQL + ") WHERE amount BETWEEN 0 AND 10000"

CLEAN_PAYMENTS_SQL = (
    "SELECT * FROM (" + IN_RANGE_SQL + ") "
    "QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY src_file, src_line) = 1"
)

CLEAN_WITH_DATE_HOUR_SQL = (
    "SELECT *, CAST(tx_timestamp AS DATE) AS date, CAST(hour(tx_timestamp) AS INTEGER) AS hour FROM ("
    + CLEAN_PAYMENTS_SQL
    + ")"
)

HEADLINE_KPIS_SQL = (
    """SELECT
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
FROM ("""
    + CLEAN_PAYMENTS_SQL
    + ")"
)


def _grouped_kpis_sql(dims: str) -> str:
    return (
        f"""SELECT {dims},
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
  count(*) FILTER (WHERE status = 'CHARGEBACK') / NULLIF(count(tx_id), 0) AS chargeback_rate
FROM ("""
        + CLEAN_WITH_DATE_HOUR_SQL
        + f") GROUP BY {dims}"
    )


KPIS_BY_MERCHANT_CHANNEL_SQL = _grouped_kpis_sql("merchant_id, channel")
KPIS_BY_DATE_SQL = _grouped_kpis_sql("date")
KPIS_BY_CHANNEL_SQL = _grouped_kpis_sql("channel")
KPIS_BY_COUNTRY_SQL = _grouped_kpis_sql("country")
KPIS_BY_MERCHANT_SQL = _grouped_kpis_sql("merchant_id")
KPIS_BY_DATE_HOUR_SQL = _grouped_kpis_sql("date, hour")
KPIS_BY_CHANNEL_COUNTRY_SQL = _grouped_kpis_sql("channel, country")
