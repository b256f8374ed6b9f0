"""Jobs that follow payments over time, against their reference SQL and on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.operators import approvals, lifecycle
from paylens.plans import changes as C
from paylens.plans import operations
from tests.compare import assert_same_rows

CASES = [
    (C.payment_status_history, C.PAYMENT_STATUS_HISTORY_SQL),
    (C.chargeback_vintages, C.CHARGEBACK_VINTAGES_SQL),
    (C.approval_incidents, C.APPROVAL_INCIDENTS_SQL),
    (C.approval_change_drivers, C.APPROVAL_CHANGE_DRIVERS_SQL),
    (C.daily_kpi_restatements, C.DAILY_KPI_RESTATEMENTS_SQL),
    (C.open_case_worklist, C.OPEN_CASE_WORKLIST_SQL),
]
LINE = "tx_id string, status string, amount double, tx_timestamp timestamp_ntz, landed_at timestamp_ntz, src_file string, src_line long"


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def day(d: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, d, hour)


def test_a_status_that_returns_starts_a_new_period(spark):
    statuses = [(1, "APPROVED"), (2, "APPROVED"), (3, "REFUNDED"), (3, "REFUNDED"), (4, "APPROVED")]
    rows = [("T1", s, float(d), day(1), day(d), f"f{d}", 1) for d, s in statuses] + [(None, "APPROVED", 1.0, day(1), day(1), "f1", 2)]
    found = lifecycle.status_periods(spark.createDataFrame(rows, LINE)).orderBy("period_no").collect()
    assert [tuple(r) for r in found] == [
        ("T1", 1, "APPROVED", 1.0, day(1), day(3), False, 2), ("T1", 2, "REFUNDED", 3.0, day(3), day(4), False, 1),
        ("T1", 3, "APPROVED", 4.0, day(4), None, True, 1),
    ]


def test_vintages_leave_out_what_is_not_fully_observed(spark):
    # 2025-01-06 is a Monday.
    rows = [("T1", "APPROVED", 1.0, day(6), day(6), "f1", 1), ("T1", "CHARGEBACK", 1.0, day(13), day(13), "f2", 1), ("T2", "APPROVED", 1.0, day(12, 23), day(13), "f2", 2),
            ("T3", "CHARGEBACK", 1.0, day(7), day(7), "f1", 3), ("T3", "CHARGEBACK", 1.0, day(6), day(8), "f3", 3), ("T4", "APPROVED", 1.0, day(13), day(13), "f4", 1)]
    found = lifecycle.chargeback_vintages(spark.createDataFrame(rows, LINE), day(20)).orderBy("week", "within_days").collect()
    assert [tuple(r)[:4] for r in found] == [(dt.date(2025, 1, 6), 0, 3, 1), (dt.date(2025, 1, 6), 7, 3, 2), (dt.date(2025, 1, 13), 0, 1, 0)]


def test_an_incident_crosses_midnight_and_ends_at_an_empty_hour(spark):
    approved = {(1, 21): 95, (1, 22): 20, (1, 23): 30, (2, 0): 10, (2, 2): 20, (2, 3): 95} | {(d, 12): 95 for d in range(3, 20)}
    hours = spark.createDataFrame([("WEB", day(d).date(), h, a) for (d, h), a in approved.items()], "channel string, date date, hour int, a int")
    rows = hours.withColumn("i", F.explode(F.sequence(F.lit(1), F.lit(100)))).withColumn("status", F.when(F.col("i") <= F.col("a"), "APPROVED").otherwise("DECLINED"))
    found = approvals.approval_incidents(rows).orderBy("started_at").collect()
    assert [(r["started_at"], r["ended_at"], r["total_tx"], r["approved_tx"]) for r in found] == [(day(1, 22), day(2, 1), 300, 60), (day(2, 2), day(2, 3), 100, 20)]


def test_effects_add_up_to_the_change_of_the_rate(spark):
    counts = [("WEB", "CO", 2, 80, 100), ("WEB", "CO", 3, 60, 100), ("APP", "MX", 2, 10, 50), ("POS", None, 3, 30, 30)]
    rows = [(ch, co, dt.datetime(2025, m, 5), "APPROVED" if i < a else "DECLINED") for ch, co, m, a, n in counts for i in range(n)]
    clean = spark.createDataFrame(rows, "channel string, country string, tx_timestamp timestamp_ntz, status string")
    found = approvals.approval_change_drivers(clean, *C.MONTHS).collect()
    assert len(found) == 3 and abs(sum(r["mix_effect"] + r["rate_effect"] for r in found) - (90 / 130 - 90 / 150)) < 1e-12
    assert approvals.approval_change_drivers(clean.where("month(tx_timestamp) = 2"), *C.MONTHS).count() == 0


def test_every_open_case_is_on_the_worklist(spark, sf001):
    listed = {r["severity"]: r["count"] for r in C.open_case_worklist(spark, sf001).groupBy("severity").count().collect()}
    backlog = operations.case_backlog(spark, sf001).groupBy("severity").agg(F.sum("open_cases").alias("n")).collect()
    assert listed == {r["severity"]: r["n"] for r in backlog}


def test_only_late_lines_make_a_difference(spark, sf001):
    found = C.daily_kpi_restatements(spark, sf001).toPandas()
    assert (found["reported_tx"] != found["current_tx"]).any() and (found["date"] < dt.date(2025, 3, 1)).all()
    later = lifecycle.daily_restatements(C.in_range_rows(spark, sf001), dt.datetime(2030, 1, 1))
    assert later.where("reported_tx <> current_tx or reported_amount <> current_amount or not reported_approval_rate <=> current_approval_rate").count() == 0
