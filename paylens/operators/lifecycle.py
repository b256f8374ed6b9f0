"""How payments change status after they first land.

A payment often lands once as approved and again, in a later file, as a
refund or chargeback. Cleaning keeps the first line; these operators look at
every line of a key to see where it ended and how long that took.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.measures import ratio, status_is
from paylens.functions.quantiles import exact_quantiles
from paylens.operators.cleaning import derive_date_hour
from paylens.operators.kpis import kpi_by
from paylens.operators.risk import month_of, ntz_literal
from paylens.schema import APPROVED, CHARGEBACK


def first_and_final_lines(typed_lines: DataFrame) -> DataFrame:
    """Per non-NULL tx_id: status and event time of its first and its last line in feed order.

    ``min``/``max`` of a (src_file, src_line, ...) struct is a partial
    aggregation, so a key with many lines is reduced on the map side.
    """
    keyed = typed_lines.where(F.col("tx_id").isNotNull())
    pos = F.struct("src_file", "src_line", "status", "tx_timestamp")
    agg = keyed.groupBy("tx_id").agg(F.min(pos).alias("_first"), F.max(pos).alias("_last"), F.count(F.lit(1)).alias("lines"))
    return agg.select(
        "tx_id",
        "lines",
        F.col("_first.status").alias("first_status"),
        F.col("_last.status").alias("final_status"),
        F.col("_first.tx_timestamp").alias("first_time"),
        F.col("_last.tx_timestamp").alias("final_time"),
    )


def status_transitions(typed_lines: DataFrame) -> DataFrame:
    """Transactions per (first status, final status), with exact median and max hours between them."""
    tx = first_and_final_lines(typed_lines).withColumn(
        "hours", F.timestamp_diff("SECOND", F.col("first_time"), F.col("final_time")) / F.lit(3600.0)
    )
    counts = tx.groupBy("first_status", "final_status").agg(
        F.count(F.lit(1)).alias("transactions"), F.max("hours").alias("max_hours")
    )
    med = exact_quantiles(tx, "hours", {"median_hours": 0.5}, ["first_status", "final_status"])
    joined = counts.join(
        med,
        counts["first_status"].eqNullSafe(med["first_status"]) & counts["final_status"].eqNullSafe(med["final_status"]),
        "left",
    )
    return joined.select(
        counts["first_status"], counts["final_status"], "transactions", "median_hours", "max_hours"
    )


def merchant_chargeback_trend(clean: DataFrame) -> DataFrame:
    """Per merchant and month: chargeback rate and its change from the merchant's previous active month."""
    monthly = clean.withColumn("month", month_of()).groupBy("merchant_id", "month").agg(
        F.count(F.lit(1)).alias("total_tx"), F.count_if(status_is(CHARGEBACK)).alias("chargebacks")
    )
    rate = ratio(F.col("chargebacks"), F.col("total_tx"))
    w = Window.partitionBy("merchant_id").orderBy("month")
    return monthly.select(
        "merchant_id",
        "month",
        "total_tx",
        "chargebacks",
        rate.alias("chargeback_rate"),
        (rate - F.lag(rate).over(w)).alias("rate_change"),
    )


def status_periods(lines: DataFrame, of_first_line: Sequence[str] = ()) -> DataFrame:
    """Every payment's statuses in turn, each with the time it became known and the time it was replaced.

    ``lines`` are typed landed lines that passed cleaning's filters. A status that
    comes back starts a period of its own; copies of a line count once. Lines
    without ``tx_id`` belong to no payment and are left out. Columns named in
    ``of_first_line`` are added with the value that the payment's first line has.
    All steps share one shuffle by ``tx_id``.
    """
    feed = Window.partitionBy("tx_id").orderBy("src_file", "src_line")
    payment = Window.partitionBy("tx_id")
    position = F.struct("src_file", "src_line")
    narrow = lines.where("tx_id is not null").select("tx_id", "status", "amount", "landed_at", "src_file", "src_line", *of_first_line)
    once = narrow.withColumn("_copy", position.eqNullSafe(F.lag(position).over(feed))).where("not _copy")
    firsts = {name: F.first(name).over(feed) for name in of_first_line}
    changes = (once.withColumns(firsts) if firsts else once).select(
        "*", F.lag("status").over(feed).alias("_before"), F.row_number().over(feed).alias("_line"), F.count("*").over(payment).alias("_lines")
    ).where("_before is null or _before <> status")
    next_line, known_to = F.lead("_line").over(feed), F.lead("landed_at").over(feed)
    return changes.select(
        "tx_id", F.row_number().over(feed).alias("period_no"), "status", "amount", F.col("landed_at").alias("known_from"), known_to.alias("known_to"),
        next_line.isNull().alias("is_current"), (F.coalesce(next_line, F.col("_lines") + 1) - F.col("_line")).cast("long").alias("lines"), *of_first_line,
    )


def merchant_statements(lines: DataFrame, until: dt.datetime | None) -> DataFrame:
    """Monthly statement per merchant: opening balance, approvals, approvals taken back, closing balance.

    ``lines`` are typed landed lines that passed cleaning's filters. An approved
    payment is booked in the month it became known and taken back in the month
    another status replaced it. Amounts are added as decimals, so a balance doesn't
    depend on the order of its bookings. Every merchant has a row for each month
    from its first booking to that of ``until``, quiet months included.
    """
    approvals = status_periods(lines, ["merchant_id"]).where(F.col("status") == APPROVED)
    amount, none = F.col("amount").cast("decimal(20,8)"), F.lit(0).cast("decimal(20,8)")
    booked = F.struct(F.trunc("known_from", "month").alias("month"), amount.alias("approved"), none.alias("reversed"))
    taken_back = F.when(~F.col("is_current"), F.struct(F.trunc("known_to", "month").alias("month"), none.alias("approved"), amount.alias("reversed")))
    bookings = approvals.select("merchant_id", F.explode(F.array_compact(F.array(booked, taken_back))).alias("b")).select("merchant_id", "b.*")
    months = bookings.groupBy("merchant_id", "month").agg(F.sum("approved").alias("approved"), F.sum("reversed").alias("reversed"))

    in_time = Window.partitionBy("merchant_id").orderBy("month")
    until_month = F.trunc(F.lit(until).cast("timestamp_ntz"), "month")
    stays_until = F.coalesce(F.add_months(F.lead("month").over(in_time), -1), until_month)
    balances = months.select("*", F.sum(F.col("approved") - F.col("reversed")).over(in_time).alias("closing"), stays_until.alias("_until"))
    rows = balances.select("*", F.explode(F.expr("sequence(month, _until, interval 1 month)")).alias("_month"))
    moves = F.col("_month") == F.col("month")
    in_cents = lambda value, name: F.round(value, 2).cast("double").alias(name)
    return rows.select(
        "merchant_id", F.col("_month").alias("month"),
        in_cents(F.when(moves, F.expr("closing - approved + reversed")).otherwise(F.col("closing")), "opening_balance"),
        in_cents(F.when(moves, F.col("approved")).otherwise(none), "approved_amount"),
        in_cents(F.when(moves, F.col("reversed")).otherwise(none), "reversed_amount"), in_cents(F.col("closing"), "closing_balance"),
    )


def chargeback_vintages(lines: DataFrame, observed_until: dt.datetime, limits: Sequence[int] = (0, 7, 14, 30)) -> DataFrame:
    """Share of each week's payments that was charged back within so many days.

    ``lines`` are typed landed lines that passed cleaning's filters. A payment is
    made at the time of its first line and charged back at the earliest time that
    any of its lines gives for it. Weeks whose last payment is younger than a
    limit at ``observed_until`` have no row for that limit, so shares can be
    compared between weeks.
    """
    charged = F.when(F.col("status") == CHARGEBACK, F.col("tx_timestamp"))
    payments = lines.where("tx_id is not null").groupBy("tx_id").agg(
        F.min(F.struct("src_file", "src_line", "tx_timestamp"))["tx_timestamp"].alias("paid_at"), F.min(charged).alias("charged_at")
    )
    age = F.timestamp_diff("MICROSECOND", F.col("paid_at"), F.col("charged_at"))
    week = F.date_sub(F.to_date("paid_at"), F.weekday("paid_at"))
    within = [F.count_if(age <= days * 86_400_000_000).alias(f"within_{days}") for days in limits]
    weeks = payments.groupBy(week.alias("week")).agg(F.count("*").alias("payments"), *within)
    rows = F.explode(F.array(*(F.struct(F.lit(d).alias("within_days"), F.col(f"within_{d}").alias("charged_back")) for d in limits)))
    shares = weeks.select("week", "payments", rows.alias("r")).select("week", "r.within_days", "payments", "r.charged_back")
    complete = F.expr("date_add(week, 7 + within_days)").cast("timestamp_ntz") <= ntz_literal(observed_until)
    return shares.where(complete).withColumn("rate", ratio(F.col("charged_back"), F.col("payments")))


def daily_restatements(lines: DataFrame, reported_at: dt.datetime) -> DataFrame:
    """Each day's volume, amount and approval rate as known at ``reported_at`` and as known now.

    ``lines`` are typed landed lines that passed cleaning's filters. One
    aggregation by ``tx_id`` finds the first line of all and the first of those
    landed in time, so late lines can be told apart without cleaning the feed
    twice. Days up to the one before ``reported_at`` are compared; a side that
    doesn't know a day has no payments there and no rate.
    """
    line, in_time = F.struct("src_file", "src_line", "tx_timestamp", "amount", "status"), F.col("landed_at") <= ntz_literal(reported_at)
    firsts = lines.groupBy("tx_id").agg(F.min(line).alias("current"), F.min(F.when(in_time, line)).alias("reported"))

    def by_day(side: str) -> DataFrame:
        known = derive_date_hour(firsts.where(F.col(side).isNotNull()).select("tx_id", f"{side}.*"))
        measures = [("total_tx", "tx"), ("total_amount", "amount"), ("approval_rate", "approval_rate")]
        return kpi_by(known).select("date", *(F.col(name).alias(f"{side}_{short}") for name, short in measures))

    both = by_day("reported").join(by_day("current"), "date", "full").where(F.col("date") < F.lit(reported_at.date()))
    return both.fillna(0, ["reported_tx", "current_tx", "reported_amount", "current_amount"]).select(
        "date", "reported_tx", "current_tx", "reported_amount", "current_amount", "reported_approval_rate", "current_approval_rate"
    )
