"""Model jobs over a data folder: chargeback risk, daily volume forecast, merchant segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import models as M
from paylens.operators.cleaning import default_status
from paylens.plans.payments import (
    CLEAN_PAYMENTS_SQL,
    PARSED_TIME_SQL,
    clean_payments,
    clean_with_date_hour,
    raw_payments,
)
from paylens.sources.tables import PAYMENTS_RAW, read_table
from paylens.workspace import cut_lineage


def labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions with ``label``: 1.0 when the payment ever lands as a chargeback."""
    outcomes = M.chargeback_outcomes(default_status(raw_payments(spark, data_dir)))
    clean = clean_payments(spark, data_dir).where(F.col("tx_id").isNotNull())
    return clean.join(outcomes, "tx_id", "inner")


def chargeback_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of transactions (by key hash), score all, and rank merchants by expected chargebacks."""
    rows = cut_lineage(labelled_transactions(spark, data_dir))
    train, _ = M.split_by_key(rows)
    model = M.fit_chargeback_model(train)
    scored = M.score_chargebacks(model, rows)
    return M.merchant_chargeback_scores(scored)


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next seven days of transactions and amount per channel."""
    history = cut_lineage(M.daily_history(clean_with_date_hour(spark, data_dir)))
    last_day = M.last_full_day(read_table(spark, data_dir, PAYMENTS_RAW))
    return M.forecast_daily(history, F.lit(last_day), horizon=7)


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants grouped into four segments by ticket size, approval and dispute shares."""
    profiles = cut_lineage(M.merchant_profiles(clean_payments(spark, data_dir)))
    return M.segment_merchants(profiles, k=4)


# Reference SQL (DuckDB): clean transactions with the chargeback label used for training.
LABELLED_TRANSACTIONS_SQL = (
    "WITH o AS (SELECT tx_id, max(CASE WHEN status = 'CHARGEBACK' THEN 1.0 ELSE 0.0 END) AS label "
    "FROM (" + PARSED_TIME_SQL + ") WHERE tx_id IS NOT NULL GROUP BY tx_id) "
    "SELECT c.*, o.label FROM (" + CLEAN_PAYMENTS_SQL + ") c JOIN o ON o.tx_id = c.tx_id"
)
