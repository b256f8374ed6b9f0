"""Models: held-out accuracy against simple baselines, and brute-force checks."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from paylens.operators import models as M
from paylens.plans import models as PM
from paylens.plans.payments import clean_with_date_hour
from paylens.sources.tables import PAYMENTS_RAW, read_table
from tests.compare import assert_same_rows


def test_labels_match_reference_sql(spark, odd):
    assert_same_rows(PM.labelled_transactions(spark, odd), odd, PM.LABELLED_TRANSACTIONS_SQL)


def test_chargeback_model_is_no_worse_than_the_base_rate_on_held_out_rows(spark, sf01):
    rows = PM.labelled_transactions(spark, sf01).cache()
    train, test = M.split_by_key(rows)
    model = M.fit_chargeback_model(train)
    scored = M.score_chargebacks(model, test)
    got = scored.agg(
        M.log_loss(scored, F.col("p_chargeback")).alias("model"),
        M.log_loss(scored, F.lit(model.base_rate)).alias("base"),
        F.sum("p_chargeback").alias("expected"),
        F.sum("label").alias("actual"),
    ).first()
    assert got["model"] <= got["base"] * 1.01
    assert abs(got["expected"] - got["actual"]) <= 0.3 * got["actual"] + 5
    rows.unpersist()


def test_chargeback_model_finds_a_planted_signal(spark):
    # Made-up payments: web payments above 500 come back nine times in ten, others one time in ten.
    rows = spark.range(4000).selectExpr(
        "concat('TX', id) as tx_id", "concat('M', id % 7) as merchant_id", "if(id % 2 = 0, 'WEB', 'POS') as channel",
        "'CO' as country", "if(id % 4 < 2, 5.0D, 900.0D) as amount",
        "timestamp_ntz'2025-01-01 00:00:00' + make_interval(0, 0, 0, 0, id % 24) as tx_timestamp",
        "double(pmod(xxhash64(id), 10) < if(id % 4 = 2, 9, 1)) as label",
    )
    train, test = M.split_by_key(rows)
    model = M.fit_chargeback_model(train)
    scored = M.score_chargebacks(model, test)
    got = scored.agg(
        M.log_loss(scored, F.col("p_chargeback")).alias("model"), M.log_loss(scored, F.lit(model.base_rate)).alias("base")
    ).first()
    assert got["model"] < 0.85 * got["base"]


def test_chargeback_scores_cover_every_merchant(spark, sf001):
    scores = PM.chargeback_risk_scores(spark, sf001)
    labelled = PM.labelled_transactions(spark, sf001)
    assert scores.count() == labelled.select("merchant_id").distinct().count()
    assert scores.agg(F.sum("total_tx")).first()[0] == labelled.count()
    assert scores.where((F.col("chargeback_probability") < 0) | (F.col("chargeback_probability") > 1)).count() == 0


def _mape(pairs):
    return sum(abs(f - a) / a for f, a in pairs) / len(pairs)


def test_forecast_is_no_worse_than_a_flat_mean_over_six_weeks(spark, sf01):
    history = M.daily_history(clean_with_date_hour(spark, sf01)).cache()
    last_day = M.last_full_day(read_table(spark, sf01, PAYMENTS_RAW))
    actual = {(r["channel"], r["date"]): r["tx"] for r in history.collect()}
    model, flat = [], []
    for weeks in range(1, 7):
        cut = last_day - dt.timedelta(7 * weeks)
        past = history.where(F.col("date") <= F.lit(cut))
        means = past.where(F.col("date") > F.lit(cut - dt.timedelta(7))).groupBy("channel").agg(F.avg("tx").alias("m"))
        mean = {r["channel"]: r["m"] for r in means.collect()}
        for r in M.forecast_daily(past, F.lit(cut)).collect():
            tx = actual[r["channel"], r["date"]]
            model.append((r["forecast_tx"], tx))
            flat.append((mean[r["channel"]], tx))
    assert len(model) == 6 * 7 * len(mean)
    assert _mape(model) <= _mape(flat)
    history.unpersist()


def test_segments_assign_each_merchant_to_its_nearest_centre(spark, sf01):
    seg = PM.merchant_segments(spark, sf01).cache()
    profiles = M.merchant_profiles(PM.clean_payments(spark, sf01))
    assert seg.count() == profiles.count()
    assert seg.select("segment").distinct().count() == 4
    # Brute force: standardise the features and check every merchant sits nearest its own centre.
    pdf = seg.toPandas()
    pdf["log_ticket"] = pdf["avg_ticket"].clip(lower=0).map(math.log1p)
    cols = ["log_ticket", "approval_rate", "dispute_rate"]
    z = (pdf[cols] - pdf[cols].mean()) / pdf[cols].std(ddof=1)
    centres = z.groupby(pdf["segment"]).mean()
    nearest = z.apply(lambda r: ((centres - r) ** 2).sum(axis=1).idxmin(), axis=1)
    assert (nearest == pdf["segment"]).mean() > 0.99
    again = PM.merchant_segments(spark, sf01)
    same = seg.join(again, seg["merchant_id"].eqNullSafe(again["merchant_id"]) & (seg["segment"] == again["segment"]))
    assert same.count() == seg.count()
    seg.unpersist()


def test_a_quiet_day_stays_in_the_history_and_moves_no_forecast(spark):
    days = [(dt.date(2025, 1, 1) + dt.timedelta(i), 1 if i == 20 else 100) for i in range(28)]
    rows = spark.createDataFrame([("WEB", day, 2.0) for day, n in days for _ in range(n)], "channel string, date date, amount double")
    history = M.daily_history(rows)
    assert history.where("tx = 1").count() == 1
    forecast = M.forecast_daily(history, F.lit(days[-1][0])).collect()
    assert [r["date"] for r in sorted(forecast, key=lambda r: r["date"])][0] == dt.date(2025, 1, 29)
    assert {r["forecast_tx"] for r in forecast} == {100.0}


def test_segments_that_do_not_settle_are_refused(spark, sf001):
    with pytest.raises(M.NotSettledError):
        M.segment_merchants(M.merchant_profiles(PM.clean_payments(spark, sf001)), max_iter=1)
