"""Reports on a clean table that already exists, and alerts drawn from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.ranking import global_rank_running_sum
from paylens.operators import kpis, quality
from paylens.operators.alerts import chargeback_alerts
from paylens.plans.batch import REPORT_FILES, export_kpi_reports
from paylens.plans.payments import clean_payments
from paylens.workspace import new_run_dir


def report_stored_table(spark: SparkSession, location: str, out_dir: str, prefix: str) -> DataFrame:
    """Write the six KPI reports and the quality audit of the clean table at ``location``.

    Returns every report line with its ``position`` in the written report. The
    table is only read. A failed check is reported and stops nothing.
    """
    clean = spark.read.parquet(location)
    bundle = export_kpi_reports(clean, f"{out_dir}/reports", prefix)
    audit = quality.run_audit(clean, f"{out_dir}/{prefix}_quality")
    lines = None
    for report in REPORT_FILES:
        keys = dict(kpis.BUNDLE_REPORTS)[report] or ()
        own = bundle.where(F.col("report") == report)
        if report == "by_merchant":
            placed = placed_in_order(own, "merchant_id")
        else:
            order = [F.asc_nulls_last(k) for k in keys] or [F.lit(1)]
            placed = own.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
        lines = placed if lines is None else lines.unionByName(placed)
    checks = quality.checks_frame(spark, audit).select(
        F.lit("quality").alias("report"), F.col("position").cast("long").alias("position"),
        F.col("name").alias("check_name"), F.col("status").alias("check_status"), "failed_rows",
    )
    every = lines.unionByName(checks, allowMissingColumns=True)
    first = ["report", "position", *kpis.BUNDLE_DIMS]
    return every.select(*first, *[c for c in every.columns if c not in first])


def placed_in_order(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with their ``position`` by ascending ``key``, NULL last, ranked in range partitions."""
    return global_rank_running_sum(
        rows.withColumn("_one", F.lit(0.0)), [F.asc_nulls_last(key)], "_one", rank_col="position", running_col="_sum"
    ).drop("_one", "_sum").withColumn("position", F.col("position").cast("long"))


def existing_table_reports(spark: SparkSession, data_dir: str, prefix: str = "daily") -> DataFrame:
    """Store the clean table, then run the reporting job on the stored copy alone."""
    run = new_run_dir(spark, "report_existing_table")
    clean_payments(spark, data_dir).write.mode("errorifexists").parquet(f"{run}/clean")
    return report_stored_table(spark, f"{run}/clean", run, prefix)


def merchant_chargeback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants whose chargeback rate rose significantly from one month to the next."""
    return chargeback_alerts(clean_payments(spark, data_dir))
