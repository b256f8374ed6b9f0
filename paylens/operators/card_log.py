"""The card processor's log: reconciliation with payments, card testing, leaked card data and returning customers.

The log holds one row per attempt to charge a card; rows that share an
``attempt_id`` are copies, and every operator here counts them once.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from paylens.functions.measures import ratio, status_is
from paylens.operators.alerts import binomial_tail
from paylens.operators.risk import ntz_literal
from paylens.schema import APPROVED, CHARGEBACK
from paylens.workspace import cut_lineage

PAUSE = dt.timedelta(minutes=10)
MIN_TESTED_CARDS = 10
ALPHA = 0.01


def is_approved() -> Column:
    """Whether the processor approved the attempt; false where the outcome is missing."""
    return F.coalesce(F.upper(F.trim("outcome")) == APPROVED, F.lit(False))


def approved_amount() -> Column:
    """Sum of the approved attempts' amounts, 0.0 if there are none."""
    return F.coalesce(F.sum(F.when(is_approved(), F.col("amount"))), F.lit(0.0))


def unique_attempts(attempts: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every attempt, once however often its row was delivered."""
    return attempts.select("attempt_id", *columns).distinct()


def charged_back_payments(lines: DataFrame) -> DataFrame:
    """Each ``tx_id`` that was ever charged back, from typed landed lines that passed cleaning's filters."""
    return lines.where(status_is(CHARGEBACK) & F.col("tx_id").isNotNull()).select("tx_id").distinct()


def processor_reconciliation(attempts: DataFrame, clean: DataFrame) -> DataFrame:
    """Payments on which the processor's log and the clean table disagree, with the first issue that applies.

    ``not_in_clean``: charged, but no such payment. ``status``: charged though the
    payment was declined, or never charged though it wasn't. ``charged_twice``:
    approved more than once. ``amount``: charged once, for another amount. A
    declined try before a charge is normal, and payments that the log doesn't
    know may have gone through another processor.
    """
    log = unique_attempts(attempts.where("tx_id is not null"), "tx_id", "amount", "outcome")
    charged = log.groupBy("tx_id").agg(F.count_if(is_approved()).alias("charges"), approved_amount().alias("charged_amount"))
    payments = clean.select("tx_id", F.col("status").alias("clean_status"), F.col("amount").alias("clean_amount"))
    issue = F.expr("""
        case when charges > 0 and clean_status is null then 'not_in_clean'
             when (charges > 0) = (clean_status = 'DECLINED') then 'status'
             when charges > 1 then 'charged_twice'
             when charges = 1 and abs(charged_amount - clean_amount) >= 0.005 then 'amount' end""")
    judged = charged.join(payments, "tx_id", "left").withColumn("issue", issue)
    return judged.where("issue is not null").select("tx_id", "issue", "charges", "charged_amount", "clean_status", "clean_amount")


def card_testing_attacks(attempts: DataFrame, pause: dt.timedelta = PAUSE, min_cards: int = MIN_TESTED_CARDS) -> tuple[DataFrame, DataFrame]:
    """Runs in which one device tried many cards in quick succession, and the cards to block.

    A run goes on as long as the device's next attempt comes within ``pause``. Runs
    are first built within each clock hour and then joined across hours, so a
    device that makes a large part of all attempts is spread over many tasks. The
    second table holds every ``card_id`` that was approved in a returned run, once.
    """
    used = unique_attempts(attempts.where("device_id is not null"), "device_id", "card_id", "merchant_id", "amount", "outcome", "attempted_at")
    within_hour = Window.partitionBy("device_id", F.date_trunc("hour", "attempted_at")).orderBy("attempted_at")
    device = Window.partitionBy("device_id").orderBy("part")

    def start(at: str, before: str, window: Window) -> Column:
        goes_on = F.coalesce(F.col(at) <= F.lag(before).over(window) + F.lit(pause), F.lit(False))
        return F.when(~goes_on, F.col(at))

    parts = used.withColumn("_start", start("attempted_at", "attempted_at", within_hour)).withColumn(
        "part", F.last("_start", ignorenulls=True).over(within_hour)
    )
    tries = cut_lineage(parts.groupBy("device_id", "part", "card_id", "merchant_id").agg(
        F.max("attempted_at").alias("ended_at"), F.count("*").alias("attempts"),
        F.count_if(is_approved()).alias("approved"), approved_amount().alias("approved_amount"),
    ))
    ends = tries.groupBy("device_id", "part").agg(F.max("ended_at").alias("part_ended_at"))
    joined = ends.withColumn("_start", start("part", "part_ended_at", device)).select(
        "device_id", "part", F.last("_start", ignorenulls=True).over(device).alias("started_at")
    )
    in_runs = tries.join(joined, ["device_id", "part"])
    runs = in_runs.groupBy("device_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"), F.sum("attempts").alias("attempts"), F.count_distinct("card_id").alias("cards"),
        F.count_distinct("merchant_id").alias("merchants"), F.sum("approved").alias("approved"), F.sum("approved_amount").alias("approved_amount"),
    )
    attacks = cut_lineage(runs.where(F.col("cards") >= min_cards))
    got_through = in_runs.where("approved > 0 and card_id is not null").join(attacks, ["device_id", "started_at"], "left_semi")
    return attacks, got_through.select("card_id").distinct()


@pandas_udf(DoubleType())
def excess_p_value(cards: pd.Series, hit_cards: pd.Series, usual_share: pd.Series) -> pd.Series:
    """How likely at least ``hit_cards`` of ``cards`` are hit at the usual share."""
    return pd.Series([binomial_tail(int(n), int(k), p) for n, k, p in zip(cards, hit_cards, usual_share)], dtype=float)


def compromised_merchants(attempts: DataFrame, charged_back: DataFrame, month: dt.date, alpha: float = ALPHA) -> DataFrame:
    """Merchants whose cards of one month were later charged back elsewhere far more often than usual.

    ``charged_back`` holds ``tx_id``, as from :func:`charged_back_payments`. A card
    counts once per merchant that it paid in ``month``. Whether it was hit at
    another merchant shows from the smallest and largest merchant of its later
    chargebacks, so merchants are never paired with each other. Each merchant
    stands alone; ``alpha`` isn't corrected for their number.
    """
    start = dt.datetime(month.year, month.month, 1)
    end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    at, known = F.col("attempted_at"), attempts.where("card_id is not null")
    paid = known.where((at >= ntz_literal(start)) & (at < ntz_literal(end)) & is_approved()).select("card_id", "merchant_id").distinct()
    later = known.where(at >= ntz_literal(end)).join(charged_back, "tx_id", "left_semi")
    elsewhere = later.groupBy("card_id").agg(F.min("merchant_id").alias("_low"), F.max("merchant_id").alias("_high"))
    hit = F.count_if((F.col("_low") != F.col("merchant_id")) | (F.col("_high") != F.col("merchant_id")))
    merchants = cut_lineage(paid.join(elsewhere, "card_id", "left").groupBy("merchant_id").agg(F.count("*").alias("cards"), hit.alias("hit_cards")))
    pairs, hits = merchants.agg(F.sum("cards"), F.sum("hit_cards")).first()
    judged = merchants.withColumn("usual_share", F.lit(hits / pairs if pairs else 0.0))
    return judged.withColumn("p_value", excess_p_value("cards", "hit_cards", "usual_share")).where(F.col("p_value") <= alpha + 1e-9)


def customer_retention(attempts: DataFrame, cards: DataFrame) -> DataFrame:
    """For each week's new customers, the share that buys again in each later week.

    Weeks start on Monday. The week of the latest attempt is still running and left
    out. All cards of a customer count together; purchases on cards without a
    known customer belong to nobody. Weeks in which no customer of a cohort came
    back are filled in from the weeks around them, without a join.
    """
    week = F.trunc("attempted_at", "week")
    latest = attempts.agg(F.max(week)).first()[0]
    bought = attempts.where(is_approved() & (week < F.lit(latest).cast("date"))).select("card_id", week.alias("week")).distinct()
    active = bought.join(cards.where("customer_id is not null").select("card_id", "customer_id"), "card_id").select("customer_id", "week").distinct()
    first_week = F.min("week").over(Window.partitionBy("customer_id")).alias("first_week")
    counts = active.select("week", first_week).groupBy("first_week", "week").agg(F.count("*").alias("customers"))

    cohort = Window.partitionBy("first_week").orderBy("week")
    last_week = F.max("week").over(Window.partitionBy(F.lit(1)))
    until = F.coalesce(F.date_sub(F.lead("week").over(cohort), 7), last_week)
    spans = counts.select("*", F.first("customers").over(cohort).alias("new_customers"), until.alias("_until"))
    weeks = spans.select("*", F.explode(F.expr("sequence(week, _until, interval 7 days)")).alias("_week"))
    return weeks.select(
        "first_week", F.expr("cast(datediff(_week, first_week) / 7 as int)").alias("weeks_later"), "new_customers",
        F.when(F.col("_week") == F.col("week"), F.col("customers")).otherwise(0).alias("active_customers"),
    ).withColumn("retention", ratio(F.col("active_customers"), F.col("new_customers")))
