"""Batch jobs: load and publish the clean table, write report files, run the daily batch.

The composite jobs take DataFrames and locations; the ``(spark, data_dir)``
jobs below them run a composite over a data folder, write into a new run
folder under the output root and publish names in a new database of their
own, so a job's result never depends on what an earlier run left behind.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.operators import cleaning, kpis, quality
from paylens.operators import reports as R
from paylens.operators import risk
from paylens.operators.cleaning import REASON_KEPT, annotate_reasons
from paylens.operators.defects import inject_defects
from paylens.plans import analytics as _an
from paylens.plans import payments as _pm
from paylens.plans import quality as _qa
from paylens.plans.payments import clean_payments, raw_payments
from paylens.schema import CLEAN_SCHEMA, TRANSACTION_COLUMNS
from paylens.sources import catalog, sinks
from paylens.sources.raw import scan_raw
from paylens.sources.tables import PAYMENTS_RAW, read_table
from paylens.workspace import cut_lineage, new_run_dir, output_root

log = logging.getLogger(__name__)

DEFAULT_TABLE = "transactions"


@dataclass
class LoadResult:
    location: str
    table: str
    clean_rows: int


def etl_clean_publish(landed: DataFrame, clean_root: str, table: str = DEFAULT_TABLE) -> LoadResult:
    """Read landed lines, clean them, write a new clean version and publish it.

    Each run writes a complete new version folder under ``clean_root`` and only
    then points ``table`` at it, so readers never see a half-written table and
    a run stopped part-way leaves the previous table in place; running again
    gives the same table. The clean row count is observed during the write,
    without a second pass.
    """
    spark = landed.sparkSession
    location = f"{clean_root.rstrip('/')}/version-{uuid.uuid4().hex}"
    obs = Observation("clean_rows")
    clean = cleaning.clean(scan_raw(landed)).observe(obs, F.count(F.lit(1)).alias("rows"))
    clean.write.mode("errorifexists").parquet(location)
    catalog.publish_table_replace(spark, location, table)
    rows = int(obs.get["rows"])
    log.info("published %d clean rows as %s from %s", rows, table, location)
    return LoadResult(location, table, rows)


# File stem of each KPI report, after the prefix.
REPORT_FILES = {
    "overall": "kpi_overall",
    "by_date": "kpi_by_date",
    "by_channel": "kpi_by_channel",
    "by_country": "kpi_by_country",
    "by_merchant": "kpi_by_merchant",
    "by_hour": "kpi_by_hour",
}


def in_key_order(rows: DataFrame, report: str) -> DataFrame:
    """A report's rows by ascending grouping columns, NULL last."""
    keys = [F.asc_nulls_last(c) for c in dict(kpis.BUNDLE_REPORTS)[report] or ()]
    return rows.orderBy(*keys) if keys else rows


def export_kpi_reports(clean: DataFrame, out_dir: str, prefix: str = "local") -> DataFrame:
    """Compute the six KPI reports once and write each as ``<prefix>_<stem>`` CSV.

    The bundle (one row per report group) is materialised once in the
    checkpoint folder; the six writes read that copy.
    """
    bundle = cut_lineage(kpis.kpi_bundle(cleaning.derive_date_hour(clean)))
    for report, stem in REPORT_FILES.items():
        rows = in_key_order(kpis.bundle_report(bundle, report), report)
        sinks.write_report_csv(
            rows, f"{out_dir}/{prefix}_{stem}", single_file=report != "by_merchant", mode="errorifexists"
        )
    return bundle


def fresh_database(spark: SparkSession, job: str) -> str:
    """Create and return a new database for one run's published names."""
    name = f"paylens_{job}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


# ---------------------------------------------------------------------------
# Jobs over a data folder.


def load_and_publish(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE, location: str | None = None) -> DataFrame:
    """Whole load job; replaces ``table`` and returns it read back.

    Versions go below ``location``, by default a folder under the output root.
    """
    location = location or f"{output_root(spark)}/clean/{table}"
    result = etl_clean_publish(read_table(spark, data_dir, PAYMENTS_RAW), location, table)
    return spark.table(result.table)


def kpi_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six KPI reports as one table, each also written as a CSV report.

    The clean table is stored first: the headline row and the grouped reports
    read different columns of it, and the stored copy spares computing the
    cleaning twice.
    """
    run = new_run_dir(spark, "kpi_report_bundle")
    sinks.write_parquet(clean_payments(spark, data_dir), f"{run}/clean", mode="errorifexists")
    return export_kpi_reports(spark.read.parquet(f"{run}/clean"), f"{run}/reports", prefix="local")


def monthly_snapshot_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly KPIs plus loss, written as a CSV report and returned."""
    run = new_run_dir(spark, "monthly_snapshot")
    snapshot = cut_lineage(risk.monthly_snapshot(clean_payments(spark, data_dir)))
    sinks.write_report_csv(snapshot, f"{run}/monthly_snapshot", mode="errorifexists")
    return snapshot


def eda_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily summary and channel funnel, read from the published table or the clean files."""
    run = new_run_dir(spark, "eda_summaries")
    location = f"{run}/clean"
    sinks.write_parquet(clean_payments(spark, data_dir), location, mode="errorifexists")
    table = f"{fresh_database(spark, 'eda')}.{DEFAULT_TABLE}"
    catalog.publish_table_replace(spark, location, table)
    source = catalog.read_first_available(spark, table, location)
    by_date = cut_lineage(R.daily_summary(source))
    by_channel = cut_lineage(R.channel_funnel(source))
    sinks.write_report_csv(by_date, f"{run}/r_kpi_by_date.csv", mode="errorifexists")
    sinks.write_report_csv(by_channel, f"{run}/r_kpi_by_channel.csv", mode="errorifexists")
    return R.eda_union(by_date, by_channel)


SQL_REPORT_COUNTS = T.StructType(
    [T.StructField("report", T.StringType()), T.StructField("result_rows", T.LongType())]
)


def run_sql_reports(spark: SparkSession, table: str, reports=R.SQL_REPORTS, preview: int = 5) -> DataFrame:
    """Run each named SQL report over ``table``, show its first rows, count its rows.

    A failing statement stops the run with the report's name.
    """
    counts = []
    published = spark.table(table)
    for name, sql in reports:
        try:
            result = R.run_sql_report(published, sql)
            result.show(preview, truncate=False)
            counts.append((name, result.count()))
        except Exception as err:
            raise RuntimeError(f"SQL report {name} failed: {err}") from err
    return spark.createDataFrame(counts, SQL_REPORT_COUNTS)


def sql_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean table, run the five SQL reports over it and count each report's rows."""
    run = new_run_dir(spark, "sql_reports")
    table = f"{fresh_database(spark, 'sql')}.{DEFAULT_TABLE}"
    etl_clean_publish(read_table(spark, data_dir, PAYMENTS_RAW), f"{run}/clean", table)
    return run_sql_reports(spark, table)


BATCH_SCHEMA = T.StructType(
    [
        T.StructField("clean_rows", T.LongType()),
        T.StructField("reports_written", T.IntegerType()),
        T.StructField("checks_failed", T.IntegerType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def daily_batch(spark: SparkSession, landed: DataFrame, run_dir: str, table: str, prefix: str = "local") -> DataFrame:
    """Load and publish, then the six KPI reports, then the quality audit, in order.

    Every stage starts after the previous one has finished; a quality FAIL is
    reported in the result, not raised. Each attempt writes into a folder of its
    own under ``run_dir``, so a batch that was stopped can be started again.
    """
    run_dir = f"{run_dir}/attempt-{uuid.uuid4().hex[:8]}"
    load = etl_clean_publish(landed, f"{run_dir}/clean", table)
    published = spark.table(load.table)
    export_kpi_reports(published, f"{run_dir}/reports", prefix)
    audit = quality.run_audit(published, f"{run_dir}/quality")
    return spark.createDataFrame(
        [(load.clean_rows, len(REPORT_FILES), audit.checks_failed, audit.passed)], BATCH_SCHEMA
    )


def daily_batch_run(spark: SparkSession, data_dir: str, table: str = DEFAULT_TABLE, prefix: str = "local") -> DataFrame:
    """The daily batch over a data folder: load and publish, six KPI reports, quality audit."""
    run = new_run_dir(spark, "daily_batch_run")
    return daily_batch(spark, read_table(spark, data_dir, PAYMENTS_RAW), run, table, prefix)


def clean_table_with_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table as the load job writes it, read back with date and hour."""
    run = new_run_dir(spark, "scan_clean_table")
    load = etl_clean_publish(read_table(spark, data_dir, PAYMENTS_RAW), f"{run}/clean", f"{fresh_database(spark, 'clean')}.{DEFAULT_TABLE}")
    return cleaning.derive_date_hour(spark.read.parquet(load.location))


def published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the clean table, then read the whole named table back from the catalog."""
    run = new_run_dir(spark, "scan_catalog_table")
    table = f"{fresh_database(spark, 'catalog')}.{DEFAULT_TABLE}"
    etl_clean_publish(read_table(spark, data_dir, PAYMENTS_RAW), f"{run}/clean", table)
    return catalog.read_catalog_table(spark, table)


def first_available_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published table if it exists, else the clean Parquet files."""
    run = new_run_dir(spark, "scan_first_available")
    table = f"{fresh_database(spark, 'scan')}.{DEFAULT_TABLE}"
    load = etl_clean_publish(read_table(spark, data_dir, PAYMENTS_RAW), f"{run}/clean", table)
    return catalog.read_first_available(spark, load.table, load.location)


def clean_parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean rows to a Parquet location and read the location back."""
    path = f"{new_run_dir(spark, 'write_clean_parquet')}/clean"
    sinks.write_parquet(clean_payments(spark, data_dir), path)
    return spark.read.parquet(path)


def report_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write KPIs per channel as a CSV report and read it back with the report's schema."""
    report = _pm.kpis_by_channel(spark, data_dir)
    path = f"{new_run_dir(spark, 'write_report_csv')}/kpi_by_channel.csv"
    sinks.write_report_csv(report, path)
    return sinks.read_report_csv(spark, path, report.schema)


def _clean_location(spark: SparkSession, data_dir: str, job: str) -> str:
    path = f"{new_run_dir(spark, job)}/clean"
    sinks.write_parquet(clean_payments(spark, data_dir), path, mode="errorifexists")
    return path


def replaced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create or replace a named table over the clean Parquet location; read it back."""
    table = f"{fresh_database(spark, 'replace')}.{DEFAULT_TABLE}"
    return catalog.publish_table_replace(spark, _clean_location(spark, data_dir, "publish_table_replace"), table)


def table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a named table over the clean Parquet location unless one exists; read it back."""
    table = f"{fresh_database(spark, 'ifabsent')}.{DEFAULT_TABLE}"
    return catalog.publish_table_if_absent(spark, _clean_location(spark, data_dir, "publish_table_if_absent"), table)


def day_merchant_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean table by day and merchant; read the stored table back."""
    path = f"{new_run_dir(spark, 'write_partitioned_layout')}/clean_by_day"
    sinks.write_day_merchant_layout(clean_payments(spark, data_dir), path, mode="errorifexists")
    schema = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def defects_planted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions with NULL countries and six-fold amounts planted at the default rates."""
    clean = clean_payments(spark, data_dir).select(*TRANSACTION_COLUMNS)
    return inject_defects(clean, p_null_country=0.01, p_outlier=0.005, seed=42)


def cleaning_outcomes_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per cleaning outcome; removed lines are kept with their reason as a quarantine table."""
    run = new_run_dir(spark, "clean_rejects_by_reason")
    annotated = annotate_reasons(raw_payments(spark, data_dir))
    obs = Observation("cleaning_outcomes")
    reasons = ("missing_time_or_amount", "amount_out_of_range", "duplicate_key", REASON_KEPT)
    observed = annotated.observe(obs, *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    observed.where(F.col("reason") != REASON_KEPT).write.mode("errorifexists").parquet(f"{run}/quarantine")
    counts = obs.get
    rows = [(r, int(counts[r])) for r in reasons if int(counts[r]) > 0]
    return spark.createDataFrame(rows, "reason string, rows bigint")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_GROUPED_MEASURES = (
    "total_tx, total_amount, approved_tx, declined_tx, refunded_tx, chargeback_tx, avg_ticket, "
    "approval_rate, decline_rate, refund_rate, chargeback_rate"
)


def _bundle_part(report: str, sql: str, dims: dict) -> str:
    cols = ", ".join(
        f"{dims[d]} AS {d}" if d in dims else f"CAST(NULL AS {t}) AS {d}"
        for d, t in (("date", "DATE"), ("hour", "INTEGER"), ("channel", "VARCHAR"), ("country", "VARCHAR"), ("merchant_id", "VARCHAR"))
    )
    return f"SELECT '{report}' AS report, {cols}, {_GROUPED_MEASURES}, CAST(NULL AS DOUBLE) AS median_ticket FROM ({sql})"


KPI_REPORT_FILES_SQL = (
    "SELECT 'overall' AS report, CAST(NULL AS DATE) AS date, CAST(NULL AS INTEGER) AS hour, "
    "CAST(NULL AS VARCHAR) AS channel, CAST(NULL AS VARCHAR) AS country, CAST(NULL AS VARCHAR) AS merchant_id, "
    + _GROUPED_MEASURES
    + ", median_ticket FROM ("
    + _pm.HEADLINE_KPIS_SQL
    + ") UNION ALL "
    + " UNION ALL ".join(
        [
            _bundle_part("by_date", _pm.KPIS_BY_DATE_SQL, {"date": "date"}),
            _bundle_part("by_channel", _pm.KPIS_BY_CHANNEL_SQL, {"channel": "channel"}),
            _bundle_part("by_country", _pm.KPIS_BY_COUNTRY_SQL, {"country": "country"}),
            _bundle_part("by_merchant", _pm.KPIS_BY_MERCHANT_SQL, {"merchant_id": "merchant_id"}),
            _bundle_part("by_hour", _pm.KPIS_BY_DATE_HOUR_SQL, {"date": "date", "hour": "hour"}),
        ]
    )
)

EDA_REPORT_FILES_SQL = (
    "SELECT 'by_date' AS report, date, CAST(NULL AS VARCHAR) AS channel, total_tx, total_amount, approved_tx, "
    "CAST(NULL AS DOUBLE) AS approval_rate, decline_rate, avg_ticket FROM ("
    + _an.DAILY_SUMMARY_SQL
    + ") UNION ALL SELECT 'by_channel', CAST(NULL AS DATE), channel, total_tx, CAST(NULL AS DOUBLE), "
    "CAST(NULL AS BIGINT), approval_rate, decline_rate, CAST(NULL AS DOUBLE) FROM ("
    + _an.CHANNEL_FUNNEL_SQL
    + ")"
)

SQL_REPORT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS result_rows FROM ({sql})"
    for name, sql in (
        ("daily_status_volume", _an.DAILY_STATUS_VOLUME_SQL),
        ("channel_approval_pct", _an.CHANNEL_APPROVAL_PCT_SQL),
        ("country_avg_ticket", _an.COUNTRY_AVG_TICKET_SQL),
        ("daily_approval_pct", _an.DAILY_APPROVAL_PCT_SQL),
        ("loss_by_status", _an.LOSS_BY_STATUS_SQL),
    )
)

DAILY_BATCH_RUN_SQL = (
    "SELECT (SELECT count(*) FROM (" + _pm.CLEAN_PAYMENTS_SQL + ")) AS clean_rows, 6 AS reports_written, "
    "CAST(count(*) FILTER (WHERE status = 'FAIL') AS INTEGER) AS checks_failed, "
    "count(*) FILTER (WHERE status = 'FAIL') = 0 AS passed FROM (" + _qa.CLEAN_TABLE_AUDIT_SQL + ")"
)

DAY_MERCHANT_LAYOUT_SQL = "SELECT *, CAST(tx_timestamp AS DATE) AS date FROM (" + _pm.CLEAN_PAYMENTS_SQL + ")"
