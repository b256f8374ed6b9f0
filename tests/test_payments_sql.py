"""Cleaning steps and KPI jobs against their reference SQL."""

from __future__ import annotations

import pytest

from paylens.plans import payments as P
from tests.compare import assert_same_rows

CASES = [
    (P.raw_payments, P.RAW_PAYMENTS_SQL),
    (P.parsed_time_rows, P.PARSED_TIME_SQL),
    (P.rows_with_time_and_amount, P.TIME_AND_AMOUNT_SQL),
    (P.parsed_amount_rows, P.PARSED_AMOUNT_SQL),
    (P.defaulted_channel_rows, P.DEFAULTED_CHANNEL_SQL),
    (P.defaulted_status_rows, P.DEFAULTED_STATUS_SQL),
    (P.filled_country_rows, P.FILLED_COUNTRY_SQL),
    (P.in_range_rows, P.IN_RANGE_SQL),
    (P.first_line_per_tx, P.CLEAN_PAYMENTS_SQL),
    (P.clean_payments, P.CLEAN_PAYMENTS_SQL),
    (P.clean_with_date_hour, P.CLEAN_WITH_DATE_HOUR_SQL),
    (P.headline_kpis, P.HEADLINE_KPIS_SQL),
    (P.kpis_by_merchant_channel, P.KPIS_BY_MERCHANT_CHANNEL_SQL),
    (P.kpis_by_date, P.KPIS_BY_DATE_SQL),
    (P.kpis_by_channel, P.KPIS_BY_CHANNEL_SQL),
    (P.kpis_by_country, P.KPIS_BY_COUNTRY_SQL),
    (P.kpis_by_merchant, P.KPIS_BY_MERCHANT_SQL),
    (P.kpis_by_date_hour, P.KPIS_BY_DATE_HOUR_SQL),
    (P.kpis_by_channel_country, P.KPIS_BY_CHANNEL_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES[9:13], ids=[j.__name__ for j, _ in CASES[9:13]])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
