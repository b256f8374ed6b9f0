"""Load, publish, report-file and layout jobs."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from paylens.plans import batch as B
from paylens.plans import payments as P
from paylens.plans import analytics as A
from paylens.plans import operations as O
from paylens.sources import catalog, sinks
from tests.compare import assert_same_rows

CLEAN_ROUND_TRIPS = [
    B.load_and_publish,
    B.published_table,
    B.clean_parquet_round_trip,
    B.replaced_table,
    B.table_if_absent,
]


@pytest.mark.parametrize("job", CLEAN_ROUND_TRIPS, ids=[j.__name__ for j in CLEAN_ROUND_TRIPS])
def test_round_trip_equals_clean_payments(spark, sf001, job):
    assert_same_rows(job(spark, sf001), sf001, P.CLEAN_PAYMENTS_SQL)


def test_first_available_and_clean_table_add_date_hour(spark, sf001):
    assert_same_rows(B.first_available_source(spark, sf001), sf001, P.CLEAN_WITH_DATE_HOUR_SQL)
    assert_same_rows(B.clean_table_with_date_hour(spark, sf001), sf001, P.CLEAN_WITH_DATE_HOUR_SQL)


def test_first_available_falls_back_and_fails_clearly(spark, tmp_out):
    loc = os.path.join(tmp_out, "clean")
    spark.createDataFrame([("T1", "2025-01-01 10:00:00")], "tx_id string, tx_timestamp string").withColumn(
        "tx_timestamp", F.col("tx_timestamp").cast("timestamp_ntz")
    ).write.parquet(loc)
    got = catalog.read_first_available(spark, "no_such_db_table", loc)
    assert got.columns == ["tx_id", "tx_timestamp", "date", "hour"] and got.count() == 1
    with pytest.raises(catalog.NoDataSourceError, match="no data source found"):
        catalog.read_first_available(spark, "no_such_db_table", os.path.join(tmp_out, "missing"))


def test_replace_handles_a_different_schema_and_if_absent_keeps_it(spark, tmp_out):
    a, b = os.path.join(tmp_out, "a"), os.path.join(tmp_out, "b")
    spark.range(3).write.parquet(a)
    spark.range(5).selectExpr("id", "'x' AS s").write.parquet(b)
    name = "test_publish_swap"
    catalog.publish_table_replace(spark, a, name)
    assert spark.table(name).count() == 3
    catalog.publish_table_replace(spark, b, name)
    assert spark.table(name).columns == ["id", "s"] and spark.table(name).count() == 5
    catalog.publish_table_replace(spark, b, name)
    assert spark.table(name).count() == 5
    assert catalog.publish_table_if_absent(spark, a, name).count() == 5


def test_report_csv_round_trip_keeps_values(spark, sf001):
    assert_same_rows(B.report_csv_round_trip(spark, sf001), sf001, P.KPIS_BY_CHANNEL_SQL)


def test_csv_keeps_padding_quotes_commas_and_nulls(spark, tmp_out):
    # Made-up report rows with awkward text.
    rows = [(" padded ", 1.25), ('say "hi", ok', None), ("", 3.0), (None, 0.1 + 0.2)]
    df = spark.createDataFrame(rows, "label string, value double")
    path = os.path.join(tmp_out, "r.csv")
    sinks.write_report_csv(df, path)
    back = sinks.read_report_csv(spark, path, df.schema).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_kpi_bundle_files_and_rows(spark, sf001):
    bundle = B.kpi_report_files(spark, sf001)
    run = glob.glob(os.path.join(spark.conf.get("paylens.output.dir"), "kpi_report_bundle", "run-*"))
    latest = max(run, key=os.path.getmtime)
    names = sorted(os.path.basename(p) for p in glob.glob(os.path.join(latest, "reports", "local_kpi_*")))
    assert names == sorted(f"local_{s}" for s in B.REPORT_FILES.values())
    by = {r["report"]: r for r in bundle.groupBy("report").agg(F.sum("approved_tx").alias("a")).collect()}
    assert set(by) == {"overall", "by_date", "by_channel", "by_country", "by_merchant", "by_hour"}
    assert len({r["a"] for r in by.values()}) == 1
    overall = bundle.where("report = 'overall'").drop("report", "date", "hour", "channel", "country", "merchant_id")
    assert_same_rows(overall.select(*[c for c in P.headline_kpis(spark, sf001).columns]), sf001, P.HEADLINE_KPIS_SQL)
    by_hour = bundle.where("report = 'by_hour'").select("date", "hour", *P.kpis_by_date(spark, sf001).columns[1:])
    assert_same_rows(by_hour, sf001, P.KPIS_BY_DATE_HOUR_SQL)


def test_eda_union_matches_its_parts(spark, sf001):
    got = B.eda_report_files(spark, sf001)
    by_date = got.where("report = 'by_date'").select("date", "total_tx", "total_amount", "approved_tx", "decline_rate", "avg_ticket")
    assert_same_rows(by_date, sf001, A.DAILY_SUMMARY_SQL)
    by_channel = got.where("report = 'by_channel'").select("channel", "total_tx", "approval_rate", "decline_rate")
    assert_same_rows(by_channel, sf001, A.CHANNEL_FUNNEL_SQL)


def test_sql_reports_and_daily_batch(spark, sf001):
    counts = {r["report"]: r["result_rows"] for r in B.sql_report_counts(spark, sf001).collect()}
    assert counts["loss_by_status"] == 2 and counts["daily_status_volume"] > counts["daily_approval_pct"]
    row = B.daily_batch_run(spark, sf001).first()
    clean_rows = P.clean_payments(spark, sf001).count()
    assert row["clean_rows"] == clean_rows and row["reports_written"] == 6
    assert row["passed"] == (row["checks_failed"] == 0)


def test_layout_prunes_days_and_keeps_rows(spark, sf001):
    stored = B.day_merchant_layout(spark, sf001)
    assert stored.count() == P.clean_payments(spark, sf001).count()
    plan = stored.where(F.col("date") == F.lit("2025-01-15").cast("date"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    files = stored.inputFiles()
    days = {p.split("date=")[1].split("/")[0] for p in files}
    assert len(files) <= 2 * len(days) + 2


def test_defects_follow_rates_and_key(spark):
    df = spark.range(200_000).select(
        F.format_string("TX%012d", "id").alias("tx_id"), F.lit("M1").alias("merchant_id"), F.lit("WEB").alias("channel"),
        F.lit("CO").alias("country"), F.lit(10.0).alias("amount"), F.lit("APPROVED").alias("status"),
        F.lit(None).cast("timestamp_ntz").alias("tx_timestamp"),
    )
    from paylens.operators.defects import inject_defects

    a = inject_defects(df, 0.01, 0.005, seed=7)
    stats = a.agg(F.avg(F.col("country").isNull().cast("double")).alias("c"), F.avg((F.col("amount") == 60.0).cast("double")).alias("o")).first()
    assert abs(stats["c"] - 0.01) < 0.002 and abs(stats["o"] - 0.005) < 0.002
    b = inject_defects(df.repartition(13), 0.01, 0.005, seed=7)
    assert a.exceptAll(b).count() == 0


COMPOSITES = [
    (B.kpi_report_files, B.KPI_REPORT_FILES_SQL),
    (B.eda_report_files, B.EDA_REPORT_FILES_SQL),
    (B.sql_report_counts, B.SQL_REPORT_COUNTS_SQL),
    (B.daily_batch_run, B.DAILY_BATCH_RUN_SQL),
    (B.day_merchant_layout, B.DAY_MERCHANT_LAYOUT_SQL),
    (B.monthly_snapshot_file, A.MONTHLY_KPIS_SQL),
    (B.cleaning_outcomes_with_quarantine, O.CLEANING_OUTCOMES_SQL),
]


@pytest.mark.parametrize("job,sql", COMPOSITES, ids=[j.__name__ for j, _ in COMPOSITES])
def test_composite_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_defects_job_on_a_large_clean_table(spark):
    sf1 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    planted = B.defects_planted(spark, sf1)
    clean = P.clean_payments(spark, sf1).select("tx_id", F.col("amount").alias("before"))
    joined = planted.join(clean, planted["tx_id"].eqNullSafe(clean["tx_id"]))
    stats = joined.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("country").isNull().cast("double")).alias("null_share"),
        F.avg((F.col("amount") != F.col("before")).cast("double")).alias("outlier_share"),
        F.sum(((F.col("amount") != F.col("before")) & (F.abs(F.col("amount") - 6 * F.col("before")) > 1e-9)).cast("int")).alias("bad"),
    ).first()
    assert stats["n"] == clean.count() == planted.count() > 100_000
    assert abs(stats["null_share"] - 0.01) <= 0.002
    assert abs(stats["outlier_share"] - 0.005) <= 0.002
    assert stats["bad"] == 0
    assert planted.columns == ["tx_id", "merchant_id", "channel", "country", "amount", "status", "tx_timestamp"]
