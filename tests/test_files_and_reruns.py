"""Written report files, SQL report failures and merge reruns after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paylens.operators import reports as R
from paylens.plans import batch as B
from paylens.plans import payments as P
from paylens.plans.merging import merge_landed_batch, read_merged_table
from paylens.sources import sinks
from paylens.sources.tables import read_table
from tests.compare import assert_same_rows


def test_report_files_read_back_to_the_reports(spark, sf001, tmp_out):
    clean = P.clean_payments(spark, sf001)
    out = os.path.join(tmp_out, "reports")
    B.export_kpi_reports(clean, out, prefix="daily")
    by_date_schema = P.kpis_by_date(spark, sf001).schema
    back = sinks.read_report_csv(spark, os.path.join(out, "daily_kpi_by_date"), by_date_schema)
    assert_same_rows(back, sf001, P.KPIS_BY_DATE_SQL)
    overall_schema = P.headline_kpis(spark, sf001).schema
    back = sinks.read_report_csv(spark, os.path.join(out, "daily_kpi_overall"), overall_schema)
    assert_same_rows(back, sf001, P.HEADLINE_KPIS_SQL)


def test_a_failing_sql_report_stops_with_its_name(spark, sf001, tmp_out):
    loc = os.path.join(tmp_out, "clean")
    P.clean_payments(spark, sf001).write.parquet(loc)
    spark.catalog.createTable("reports_input", path=loc, source="parquet")
    broken = (("fine", R.LOSS_BY_STATUS), ("broken", "SELECT no_such_column FROM {transactions}"))
    with pytest.raises(RuntimeError, match="SQL report broken failed"):
        B.run_sql_reports(spark, "reports_input", reports=broken)


def test_merge_stopped_before_its_log_entry_is_redone(spark, sf001, tmp_out):
    raw = read_table(spark, sf001, "payments_raw")
    files = sorted(r[0] for r in raw.select("src_file").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2 :]
    table = os.path.join(tmp_out, "merged")
    merge_landed_batch(raw.where(F.col("src_file").isin(first)), table)
    # A stopped merge: rows of merge 1 were written but its log entry never was.
    stray = P.clean_payments(spark, sf001).limit(5).withColumn("merge_id", F.lit(1).cast("bigint"))
    stray.write.mode("append").partitionBy("merge_id").parquet(os.path.join(table, "data"))
    assert read_merged_table(spark, table).count() == P.clean_payments(spark, sf001).where(
        F.col("src_file").isin(first)
    ).count()
    result = merge_landed_batch(raw.where(F.col("src_file").isin(second)), table)
    assert result.merge_id == 1
    assert_same_rows(read_merged_table(spark, table), sf001, P.CLEAN_PAYMENTS_SQL)
