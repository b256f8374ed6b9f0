"""Quality checks: reference SQL at small scale and small made-up rows."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from paylens.operators import quality as Q


def _rows(spark, rows):
    schema = "tx_id string, merchant_id string, channel string, country string, amount double, status string, tx_timestamp string"
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("tx_timestamp", F.col("tx_timestamp").cast("timestamp_ntz"))


TWO_ROWS = [
    ("TX7", "M3", "POS", "PE", 12.5, "REFUNDED", "2025-02-03 08:15:00"),
    ("TX8", "M4", "WEB", "CL", 7.25, "APPROVED", "2025-03-09 21:40:00"),
]


def _status(result, name):
    return {c.name: c for c in result.checks}[name]


def test_clean_input_passes_every_check(spark):
    result = Q.run_audit(_rows(spark, TWO_ROWS))
    assert result.passed and result.checks_failed == 0
    assert [c.status for c in result.checks] == ["PASS"] * 8


def test_unknown_status_fails_only_the_domain_check(spark):
    rows = [TWO_ROWS[0][:5] + ("HELD",) + TWO_ROWS[0][6:], TWO_ROWS[1]]
    result = Q.run_audit(_rows(spark, rows))
    failed = [(c.name, c.failed_rows) for c in result.checks if c.status == "FAIL"]
    assert failed == [("status_domain", 1)]


def test_repeated_row_fails_uniqueness_on_both_copies(spark):
    result = Q.run_audit(_rows(spark, TWO_ROWS + [TWO_ROWS[0]]))
    failed = [(c.name, c.failed_rows) for c in result.checks if c.status == "FAIL"]
    assert failed == [("unique_tx_id", 2)]


def test_bounds_are_inclusive(spark):
    edge = [
        ("B1", "M1", "WEB", "CO", 0.0, "APPROVED", "2018-01-01 00:00:00"),
        ("B2", "M1", "WEB", "CO", 100000.0, "APPROVED", "2030-12-31 00:00:00"),
    ]
    assert Q.run_audit(_rows(spark, edge)).passed
    outside = [
        ("C1", "M1", "WEB", "CO", -0.01, "APPROVED", "2017-12-31 23:59:59"),
        ("C2", "M1", "WEB", "CO", 100000.01, "APPROVED", "2030-12-31 00:00:01"),
        ("C3", "M1", "WEB", "CO", None, "APPROVED", None),
    ]
    result = Q.run_audit(_rows(spark, outside))
    assert _status(result, "amount_range").failed_rows == 3
    assert _status(result, "timestamp_window").failed_rows == 3
    assert _status(result, "not_null_timestamp").failed_rows == 1


def test_null_keys_are_repeats_of_each_other(spark):
    rows = [(None,) + TWO_ROWS[0][1:], (None,) + TWO_ROWS[1][1:]]
    result = Q.run_audit(_rows(spark, rows))
    assert _status(result, "not_null_keys").failed_rows == 2
    assert _status(result, "unique_tx_id").failed_rows == 2


def test_missing_column_skips_its_checks(spark):
    df = _rows(spark, TWO_ROWS).drop("amount")
    result = Q.run_audit(df)
    assert _status(result, "schema_columns").status == "FAIL"
    assert _status(result, "schema_columns").missing_columns == ["amount"]
    assert _status(result, "amount_range").status == "SKIPPED"
    assert result.checks_failed == 1


def test_extra_column_is_listed_but_passes(spark):
    df = _rows(spark, TWO_ROWS).withColumn("note", F.lit("x"))
    schema = _status(Q.run_audit(df), "schema_columns")
    assert schema.status == "PASS" and schema.extra_columns == ["note"]


def test_exports_and_json_report(spark, tmp_out):
    rows = TWO_ROWS + [("A3", "M1", "WEB", "CO", 5.0, None, "2025-01-01 12:00:00")]
    out = os.path.join(tmp_out, "audit")
    result = Q.run_audit(_rows(spark, rows), out)
    written = sorted(p for p in os.listdir(out) if p.startswith("qc_fail_"))
    assert written == ["qc_fail_bad_status.csv", "qc_fail_null_status.csv"]
    back = spark.read.option("header", True).csv(os.path.join(out, "qc_fail_null_status.csv"))
    assert back.count() == 1 and back.first()["tx_id"] == "A3"
    doc = Q.read_report(spark, result.report_path).first()
    names = [c["name"] for c in doc["checks"]]
    assert names[0] == "schema_columns" and len(names) == 8
    domain = [c for c in doc["checks"] if c["name"] == "status_domain"][0]
    assert domain["allowed"] == ["APPROVED", "CHARGEBACK", "DECLINED", "REFUNDED"]
    assert domain["failed_rows_csv"] == "qc_fail_bad_status.csv"
    assert doc["summary"]["checks_failed"] == 2 and doc["summary"]["passed"] is False
    raw = json.loads(open([os.path.join(result.report_path, f) for f in os.listdir(result.report_path) if f.endswith(".json")][0]).read())
    assert raw["checks"][1]["failed_rows_csv"] is None
