"""Reports on a stored clean table, chargeback alerts, publishing and text endings."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from paylens.functions.parsing import DECIMAL_TEXT, TIMESTAMP_TEXT
from paylens.operators.alerts import binomial_tail, chargeback_alerts
from paylens.plans.payments import clean_payments
from paylens.plans.reporting import report_stored_table
from paylens.sources.catalog import publish_table_replace


def test_reports_read_only_the_stored_table_and_come_in_key_order(spark, sf001, tmp_out):
    clean_payments(spark, sf001).write.parquet(f"{tmp_out}/clean")
    lines = report_stored_table(spark, f"{tmp_out}/clean", tmp_out, "night").toPandas()
    assert set(lines["report"]) == {"overall", "by_date", "by_channel", "by_country", "by_merchant", "by_hour", "quality"}
    for report, stem, key in (("by_date", "kpi_by_date", "date"), ("by_merchant", "kpi_by_merchant", "merchant_id")):
        own = lines[lines["report"] == report].sort_values("position")
        written = spark.read.option("header", True).csv(f"{tmp_out}/reports/night_{stem}").toPandas()
        assert list(own["position"]) == list(range(1, len(own) + 1))
        assert [str(v) for v in own[key]] == [str(v) for v in written[key]]
    assert len(lines[lines["report"] == "quality"]) == 8


@pytest.mark.parametrize("trials,least,chance", [(1, 1, 1 / 28), (5, 0, 0.3), (12, 9, 0.5), (40, 3, 0.02), (300, 180, 0.55), (7, 7, 0.9)])
def test_binomial_tail_equals_the_sum_of_its_terms(trials, least, chance):
    exact = sum(math.comb(trials, j) * chance**j * (1 - chance) ** (trials - j) for j in range(least, trials + 1))
    assert math.isclose(binomial_tail(trials, least, chance), exact, rel_tol=1e-10)


def test_alerts_compare_neighbouring_months_only(spark):
    rows = [("A", "2025-01-05", "APPROVED")] * 27 + [("A", "2025-02-05", "CHARGEBACK"), ("B", "2025-01-05", "APPROVED")]
    rows += [("B", "2025-03-05", "CHARGEBACK")] + [(None, "2025-01-05", "APPROVED")] * 30 + [(None, "2025-02-05", "CHARGEBACK")]
    clean = spark.createDataFrame(rows, "merchant_id string, t string, status string").withColumn("tx_timestamp", F.col("t").cast("timestamp_ntz"))
    found = {r["merchant_id"]: r["p_value"] for r in chargeback_alerts(clean).collect()}
    assert found.keys() == {"A", None} and math.isclose(found["A"], 1 / 28) and math.isclose(found[None], 1 / 31)


def test_publishing_replaces_tables_of_any_kind(spark, tmp_out):
    new = spark.range(5).withColumn("note", F.lit("new"))
    new.write.parquet(f"{tmp_out}/new")
    old = spark.range(3).withColumn("part", F.lit(1))
    old.write.partitionBy("part").saveAsTable("published_parts")
    old.write.format("csv").saveAsTable("published_csv")
    spark.sql("CREATE VIEW published_view AS SELECT 1 AS x")
    for name in ("published_parts", "published_csv", "published_view", "published_none"):
        assert publish_table_replace(spark, f"{tmp_out}/new", name).count() == 5
        assert spark.table(name).columns == ["id", "note"]


@pytest.mark.parametrize("ending", ["\n", "\r\n", "\t"])
def test_values_with_a_trailing_line_break_are_not_accepted(spark, ending):
    texts = spark.createDataFrame([("2025-01-01T10:00:00" + ending, "43.85" + ending)], "t string, a string")
    row = texts.select(F.col("t").rlike(TIMESTAMP_TEXT), F.col("a").rlike(DECIMAL_TEXT)).first()
    assert tuple(row) == (False, False)
