"""Landed CSV files, the feed schema report and pruning on the day/merchant layout."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from paylens.operators import risk
from paylens.plans import payments as P
from paylens.sources import sinks
from paylens.sources.raw import feed_schema_report, read_landed_csv, scan_raw
from paylens.sources.tables import read_table


def test_csv_feed_binds_by_name_and_keeps_text(spark, sf001, tmp_out):
    stored = read_table(spark, sf001, "payments_raw")
    # Write the landed lines as CSV with the columns in a different order and one extra column.
    shuffled = stored.select("status", "amount", "tx_id", "landed_at", "src_line", "src_file", "merchant_id",
                             "channel", "country", "tx_timestamp", "descriptor", F.lit("x").alias("extra"))
    path = os.path.join(tmp_out, "landed_csv")
    shuffled.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).option("emptyValue", '""').csv(path)
    landed = read_landed_csv(spark, path)
    report = feed_schema_report(landed.columns)
    assert report.missing == () and report.extra == ("extra",)
    from_csv = scan_raw(landed)
    from_parquet = scan_raw(stored)
    assert from_csv.schema == from_parquet.schema
    assert from_csv.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(from_csv).count() == 0


def test_missing_feed_column_reads_as_null_and_is_reported(spark, sf001):
    stored = read_table(spark, sf001, "payments_raw").drop("descriptor")
    assert feed_schema_report(stored.columns).missing == ("descriptor",)
    assert scan_raw(stored).where(F.col("descriptor").isNotNull()).count() == 0


def test_dashboard_filter_reads_only_the_window_days(spark, sf001, tmp_out):
    path = os.path.join(tmp_out, "by_day")
    clean = P.clean_payments(spark, sf001)
    sinks.write_day_merchant_layout(clean, path)
    stored = spark.read.parquet(path)
    args = dict(start=dt.datetime(2025, 2, 1), end=dt.datetime(2025, 3, 1), channels=["APP", "POS"], merchants=None)
    got = risk.kpi_filtered(stored, **args)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    expected = risk.kpi_filtered(clean, **args).first()
    for a, b in zip(got.first(), expected):
        assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    merchant = stored.where(F.col("merchant_id") == "M00000001")
    assert "PushedFilters: [IsNotNull(merchant_id), EqualTo(merchant_id,M00000001)]" in merchant._jdf.queryExecution().executedPlan().toString()
