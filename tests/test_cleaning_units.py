"""Cleaning on small hand-built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paylens.functions.parsing import null_if_token, null_if_token_named
from paylens.operators import cleaning, kpis
from paylens.schema import RAW_SCHEMA
from paylens.sources.raw import scan_raw

# Made-up landed lines, one per cleaning edge case, in feed order.
EDGE_LINES = [
    ("E01", "M001", "WEB", "CO", "100.00", "APPROVED", "2025-01-01T10:00:00"),
    ("E01", "M002", "APP", "MX", "999.00", "DECLINED", "2025-01-01T09:00:00"),
    ("E02", "M001", "app", "MX", "20.00", "approved", "2025-01-01T11:00:00"),
    ("E03", "M002", "", "", "30.00", "", "2025-01-01T12:00:00"),
    ("E04", "M002", "POS", "NA", "abc", "REFUNDED", "2025-01-01T13:00:00"),
    ("E05", "M003", "POS", "CL", "", "APPROVED", "2025-01-01T14:00:00"),
    ("E06", "M003", "POS", "CL", "N/A", "APPROVED", "2025-01-01T15:00:00"),
    ("E07", "M003", "APP", "PE", "-0.01", "APPROVED", "2025-01-02T10:00:00"),
    ("E07", "M004", "APP", "PE", "10000", "CHARGEBACK", "2025-01-02T11:00:00"),
    ("E08", "M004", "WEB", "AR", "10000.01", "APPROVED", "2025-01-02T12:00:00"),
    ("E09", "M004", "WEB", "AR", "5.00", "APPROVED", "not-a-date"),
    (None, "M005", "ATM", "AR", "7.00", "APPROVED", "2025-01-02T13:00:00"),
    (None, "M005", "WEB", "AR", "8.00", "DECLINED", "2025-01-02T14:00:00"),
    ("E10", None, "WEB", "BR", "9.00", "PENDING", "2030-12-31T00:00:01"),
]

EXPECTED = [
    ("E01", "M001", "WEB", "CO", 100.0, "APPROVED", dt.datetime(2025, 1, 1, 10)),
    ("E02", "M001", "WEB", "MX", 20.0, "DECLINED", dt.datetime(2025, 1, 1, 11)),
    ("E03", "M002", "WEB", "CO", 30.0, "DECLINED", dt.datetime(2025, 1, 1, 12)),
    ("E04", "M002", "POS", "CO", 0.0, "REFUNDED", dt.datetime(2025, 1, 1, 13)),
    ("E07", "M004", "APP", "PE", 10000.0, "CHARGEBACK", dt.datetime(2025, 1, 2, 11)),
    (None, "M005", "WEB", "AR", 7.0, "APPROVED", dt.datetime(2025, 1, 2, 13)),
    ("E10", None, "WEB", "BR", 9.0, "DECLINED", dt.datetime(2030, 12, 31, 0, 0, 1)),
]


def _landed(spark, lines):
    rows = [
        line + ("desc", "pay_20250101_0100_p00.csv", i + 1, dt.datetime(2025, 1, 3)) for i, line in enumerate(lines)
    ]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _seven(df):
    cols = ["tx_id", "merchant_id", "channel", "country", "amount", "status", "tx_timestamp"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_edge_lines_clean_to_expected_rows(spark):
    got = cleaning.clean(scan_raw(_landed(spark, EDGE_LINES)))
    assert _seven(got) == sorted(EXPECTED, key=repr)


def test_clean_is_idempotent(spark):
    once = cleaning.clean(scan_raw(_landed(spark, EDGE_LINES)))
    twice = cleaning.clean(once)
    assert _seven(once) == _seven(twice)


def test_headline_kpis_on_edge_rows(spark):
    row = kpis.kpi_overall(cleaning.clean(scan_raw(_landed(spark, EDGE_LINES)))).first()
    assert row["total_tx"] == 7 and row["median_ticket"] == 20.0
    assert abs(row["total_amount"] - 10166.0) < 1e-9


def test_empty_input_gives_one_zero_row(spark):
    empty = cleaning.clean(scan_raw(_landed(spark, [])))
    row = kpis.kpi_overall(empty).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)
    assert kpis.kpi_by(cleaning.derive_date_hour(empty), ["date"]).count() == 0


def test_timestamp_shapes(spark):
    cases = {
        "2025-01-01": dt.datetime(2025, 1, 1),
        " 2025-01-01T10:00:00 ": dt.datetime(2025, 1, 1, 10),
        "2025-01-01 10:00:00.5": dt.datetime(2025, 1, 1, 10, 0, 0, 500000),
        "2025-01-01T10:00:00.123456": dt.datetime(2025, 1, 1, 10, 0, 0, 123456),
        "2025-01-01T10:00:00.1234567": None,
        "2025-01-01T10:00:00-05:00": None,
        "01/02/2025": None,
        "0000-00-00 00:00:00": None,
        "2025-02-30": None,
        "2025-1-1": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "tx_timestamp string")
    got = {r["raw"]: r["tx_timestamp"] for r in cleaning.parse_timestamp(df.withColumn("raw", F.col("tx_timestamp"))).collect()}
    assert got == cases


def test_amount_shapes(spark):
    cases = {
        "43.85": 43.85, "43": 43.0, "-5.00": -5.0, "1e3": 1000.0, " 7.5 ": 7.5, ".5": 0.5, "+3": 3.0,
        "12,50": 0.0, "USD 40.00": 0.0, "abc": 0.0, "1.2.3": 0.0, "NaN": 0.0, "Infinity": 0.0, "5d": 0.0,
        "0x1p3": 0.0, "--": 0.0, None: 0.0,
    }
    df = spark.createDataFrame([(k, k) for k in cases], "raw string, amount string")
    got = {r["raw"]: r["amount"] for r in cleaning.parse_amount(df).collect()}
    assert got == cases


def test_dedup_keeps_feed_order_not_event_time(spark):
    lines = [
        ("K1", "M1", "WEB", "CO", "1.00", "APPROVED", "2025-01-05T00:00:00"),
        ("K1", "M1", "WEB", "CO", "2.00", "APPROVED", "2025-01-01T00:00:00"),
    ]
    got = cleaning.clean(scan_raw(_landed(spark, lines))).collect()
    assert len(got) == 1 and got[0]["amount"] == 1.0


def test_fold_case_switch(spark):
    lines = [("F1", "M1", "app", "CO", "1", " approved", "2025-01-01")]
    plain = cleaning.clean(scan_raw(_landed(spark, lines))).first()
    folded = cleaning.clean(scan_raw(_landed(spark, lines)), fold_case=True).first()
    assert (plain["channel"], plain["status"]) == ("WEB", "DECLINED")
    assert (folded["channel"], folded["status"]) == ("APP", "APPROVED")


def test_token_forms_agree_on_awkward_tokens(spark):
    tokens = ["", "it's", "back\\slash", "NA"]
    values = ["", "it's", "back\\slash", "NA", "na", None, "x"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    a = [r[0] for r in df.select(null_if_token(F.col("v"), tokens)).collect()]
    b = [r[0] for r in df.select(null_if_token_named("v", tokens)).collect()]
    assert a == b == [None, None, None, None, "na", None, "x"]


def test_results_do_not_depend_on_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        outs = []
        for tz in ("UTC", "America/Santiago", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            df = cleaning.derive_date_hour(cleaning.clean(scan_raw(_landed(spark, EDGE_LINES))))
            outs.append(sorted((tuple(r) for r in df.select("tx_id", "tx_timestamp", "date", "hour").collect()), key=repr))
        assert outs[0] == outs[1] == outs[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
