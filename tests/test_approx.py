"""Approximate aggregates against exact brute-force answers and their error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from paylens.plans import analytics as A
from paylens.plans import payments as P
from tests.compare import duckdb_rows


def test_approx_median_is_a_value_near_the_middle(spark, sf01):
    got = {r["date"]: r for r in A.approx_median_ticket_by_day(spark, sf01).collect()}
    days = duckdb_rows(
        sf01,
        "SELECT date, list(amount) AS amounts FROM (" + P.CLEAN_WITH_DATE_HOUR_SQL + ") GROUP BY date",
    )
    assert len(got) == len(days)
    for rec in days.itertuples(index=False):
        amounts = list(rec.amounts)
        row = got[rec.date.date() if hasattr(rec.date, "date") else rec.date]
        n = len(amounts)
        m = row["median_ticket"]
        assert row["total_tx"] == n and m in amounts
        assert sum(a < m for a in amounts) <= n / 2 + 0.01 * n
        assert sum(a > m for a in amounts) <= n / 2 + 0.01 * n


def test_approx_distinct_merchants_within_bounds(spark, sf01):
    got = A.approx_distinct_merchants_by_day(spark, sf01)
    exact = P.clean_with_date_hour(spark, sf01).groupBy("date", "channel").agg(
        F.count_distinct("merchant_id").alias("exact")
    )
    rows = got.join(exact, ["date", "channel"], "full").collect()
    assert rows
    for r in rows:
        assert r["merchants"] is not None and r["exact"] is not None
        if r["exact"] < 100:
            assert r["merchants"] == r["exact"]
        else:
            assert abs(r["merchants"] - r["exact"]) <= 0.05 * r["exact"]


def test_heavy_merchants_meet_share_bounds(spark, odd):
    clean = P.clean_payments(spark, odd)
    n = clean.count()
    exact = {r["merchant_id"]: r["c"] for r in clean.groupBy("merchant_id").agg(F.count("*").alias("c")).collect()}
    got = {r["merchant_id"]: r["est_rows"] for r in A.approx_top_merchants_by_volume(spark, odd).collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.005 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.005 * n
