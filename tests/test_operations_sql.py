"""Operations-case and feed-monitoring jobs against their reference SQL."""

from __future__ import annotations

import pytest

from paylens.plans import operations as O
from tests.compare import assert_same_rows

CASES = [
    (O.current_cases, O.CURRENT_CASES_SQL),
    (O.case_backlog, O.CASE_BACKLOG_SQL),
    (O.case_resolution, O.CASE_RESOLUTION_SQL),
    (O.unworked_chargebacks, O.UNWORKED_CHARGEBACKS_SQL),
    (O.file_summary, O.FILE_SUMMARY_SQL),
    (O.lateness_profile, O.LATENESS_PROFILE_SQL),
    (O.cleaning_outcomes, O.CLEANING_OUTCOMES_SQL),
    (O.column_profile, O.COLUMN_PROFILE_SQL),
    (O.repeated_deliveries, O.REPEATED_DELIVERIES_SQL),
    (O.case_sla_breaches, O.CASE_SLA_BREACHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)
