"""Report, loss and risk jobs against their reference SQL."""

from __future__ import annotations

import pytest

from paylens.plans import analytics as A
from tests.compare import assert_same_rows

CASES = [
    (A.daily_status_volume, A.DAILY_STATUS_VOLUME_SQL, True),
    (A.channel_approval_pct, A.CHANNEL_APPROVAL_PCT_SQL, True),
    (A.country_avg_ticket, A.COUNTRY_AVG_TICKET_SQL, True),
    (A.daily_approval_pct, A.DAILY_APPROVAL_PCT_SQL, True),
    (A.loss_by_status, A.LOSS_BY_STATUS_SQL, False),
    (A.daily_summary, A.DAILY_SUMMARY_SQL, True),
    (A.channel_funnel, A.CHANNEL_FUNNEL_SQL, True),
    (A.daily_series, A.DAILY_SERIES_SQL, True),
    (A.total_loss, A.TOTAL_LOSS_SQL, False),
    (A.merchant_risk_top10, A.MERCHANT_RISK_TOP10_SQL, False),
    (A.merchant_loss_concentration, A.MERCHANT_LOSS_CONCENTRATION_SQL, False),
    (A.channel_loss_dispersion, A.CHANNEL_LOSS_DISPERSION_SQL, False),
    (A.channel_hour_approval, A.CHANNEL_HOUR_APPROVAL_SQL, False),
    (A.channel_country_pivot, A.CHANNEL_COUNTRY_PIVOT_SQL, False),
    (A.monthly_kpis, A.MONTHLY_KPIS_SQL, True),
    (A.merchant_monthly, A.MERCHANT_MONTHLY_SQL, False),
    (A.merchant_rolling_loss_7d, A.MERCHANT_ROLLING_LOSS_7D_SQL, False),
    (A.weekday_hour_volume, A.WEEKDAY_HOUR_VOLUME_SQL, False),
    (A.ticket_percentiles_by_channel, A.TICKET_PERCENTILES_BY_CHANNEL_SQL, False),
    (A.ticket_outliers_by_merchant, A.TICKET_OUTLIERS_BY_MERCHANT_SQL, False),
    (A.february_app_pos_kpis, A.FEBRUARY_APP_POS_KPIS_SQL, False),
    (A.unknown_merchants, A.UNKNOWN_MERCHANTS_SQL, False),
    (A.top_merchants_named, A.TOP_MERCHANTS_NAMED_SQL, True),
    (A.payment_status_transitions, A.PAYMENT_STATUS_TRANSITIONS_SQL, False),
    (A.merchant_chargeback_trend, A.MERCHANT_CHARGEBACK_TREND_SQL, False),
    (A.kpis_by_merchant_category, A.KPIS_BY_MERCHANT_CATEGORY_SQL, False),
    (A.approx_top_merchants_by_volume, A.APPROX_TOP_MERCHANTS_BY_VOLUME_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql, ordered):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[j.__name__ for j, _, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql, ordered):
    assert_same_rows(job(spark, odd), odd, sql, ordered=ordered)
