"""Operations-case history: current versions, backlog ageing and resolution times.

A case is saved once per version; the latest version is the one with the
greatest ``updated_at`` (rows equal in case and time are copies). A case has a
handful of versions, so windows partitioned by ``case_id`` stay small.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.quantiles import exact_quantiles
from paylens.operators.cleaning import clean
from paylens.operators.risk import ntz_literal
from paylens.schema import CLOSED_CASE_STATES, OPEN_CASE_STATES

CASE_COLUMNS = (
    "case_id",
    "tx_id",
    "merchant_id",
    "case_type",
    "severity",
    "state",
    "opened_at",
    "updated_at",
    "closed_at",
    "team",
    "notes",
)

# Backlog age buckets: label and exclusive upper bound in days (None for the last).
AGE_BUCKETS = (("0-1d", 1), ("1-3d", 3), ("3-7d", 7), ("7-30d", 30), ("30d+", None))


def normalized_state() -> Column:
    """Case state trimmed and upper-cased."""
    return F.upper(F.trim(F.col("state")))


def normalized_severity() -> Column:
    """Severity trimmed and upper-cased, UNKNOWN when missing."""
    return F.coalesce(F.upper(F.trim(F.col("severity"))), F.lit("UNKNOWN"))


def latest_case_versions(cases: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One row per case: its latest version (optionally as known at ``as_of``).

    Adds ``versions`` (distinct save times) and ``is_open``.
    """
    if as_of is not None:
        cases = cases.where(F.col("updated_at") <= ntz_literal(as_of))
    by_case = Window.partitionBy("case_id")
    newest = by_case.orderBy(F.col("updated_at").desc())
    ranked = cases.select(
        *CASE_COLUMNS,
        F.row_number().over(newest).alias("_rn"),
        F.size(F.collect_set("updated_at").over(by_case)).cast("int").alias("versions"),
    )
    return ranked.where(F.col("_rn") == 1).select(
        *CASE_COLUMNS,
        "versions",
        F.coalesce(normalized_state().isin(list(OPEN_CASE_STATES)), F.lit(False)).alias("is_open"),
    )


def age_bucket(age_days: Column, buckets: Sequence[tuple[str, float | None]] = AGE_BUCKETS) -> Column:
    """The label of the first bucket whose upper bound exceeds ``age_days``."""
    expr = None
    for label, upper in buckets:
        if upper is None:
            expr = F.lit(label) if expr is None else expr.otherwise(F.lit(label))
        else:
            cond = age_days < F.lit(float(upper))
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def backlog_aging(
    cases: DataFrame,
    as_of: dt.datetime = dt.datetime(2025, 4, 1),
    buckets: Sequence[tuple[str, float | None]] = AGE_BUCKETS,
) -> DataFrame:
    """Open cases at ``as_of`` by normalised severity and age bucket."""
    aged = open_cases(cases, as_of).withColumn("age_bucket", age_bucket(F.col("age_days"), buckets))
    return aged.groupBy("severity", "age_bucket").agg(F.count(F.lit(1)).alias("open_cases"), F.min("opened_at").alias("oldest_opened_at"))


def open_cases(cases: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The cases open at ``as_of`` in their version of that time, with normalised severity and ``age_days``."""
    cutoff = ntz_literal(as_of)
    open_now = latest_case_versions(cases, as_of).where(F.col("is_open") & (F.col("opened_at") <= cutoff))
    age_days = F.timestamp_diff("MICROSECOND", F.col("opened_at"), cutoff) / F.lit(86_400_000_000.0)
    return open_now.withColumns({"severity": normalized_severity(), "age_days": age_days})


def open_case_worklist(cases: DataFrame, lines: DataFrame, merchants: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every open case with its age, the payment's amount and the merchant's register entry.

    ``lines`` are landed lines under the raw schema. Only lines of payments that
    have an open case are cleaned. A case keeps its row whatever is missing.
    """
    worked = open_cases(cases, as_of).select(
        "case_id", "case_type", "severity", "team", "opened_at", "age_days", "tx_id", "merchant_id"
    )
    concerned = lines.join(worked.where("tx_id is not null").select("tx_id").distinct(), "tx_id", "left_semi")
    amounts = clean(concerned).select("tx_id", "amount")
    register = merchants.select("merchant_id", F.trim("legal_name").alias("legal_name"), "risk_tier")
    return worked.join(amounts, "tx_id", "left").join(register, "merchant_id", "left").select(
        "case_id", "case_type", "severity", "team", "opened_at", "age_days", "tx_id", "amount", "merchant_id", "legal_name", "risk_tier"
    )


def team_backlog_flow(cases: DataFrame) -> DataFrame:
    """Per team and day, the open cases it holds at the day's end, those that came to it and those that left.

    A case that changes hands leaves one team and arrives at the other; one that
    comes and goes within a day counts for neither. Only changes are followed, not
    every case on every day, so the work grows with the versions saved. Each team
    has a row for every day from the first to the last version of any case.
    """
    case, day = Window.partitionBy("case_id").orderBy("updated_at"), F.to_date("updated_at")
    versions = cases.select("case_id", "team", "state", "updated_at", day.alias("day"))
    at_day_end = versions.withColumn("_next", F.lead("day").over(case)).where("_next is null or _next > day")
    holder = F.when(normalized_state().isin(list(OPEN_CASE_STATES)), F.col("team"))
    held = at_day_end.withColumn("holder", holder).withColumn("before", F.lag("holder").over(case)).where("not holder <=> before")
    moves = held.select("day", F.explode(F.expr("array(struct(holder as team, 1L as arrived, 0L as departed), struct(before as team, 0L as arrived, 1L as departed))")).alias("m"))

    span = Window.partitionBy(F.lit(1))
    teams = cases.groupBy("team").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    days = teams.select("team", F.min("first").over(span).alias("first"), F.max("last").over(span).alias("last"))
    quiet = days.select(F.explode(F.sequence("first", "last")).alias("day"), "team", F.lit(0).alias("arrived"), F.lit(0).alias("departed"))
    flow = moves.select("day", "m.*").where("team is not null").unionByName(quiet).groupBy("team", "day").agg(
        F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed")
    )
    open_cases = F.sum(F.col("arrived") - F.col("departed")).over(Window.partitionBy("team").orderBy("day"))
    return flow.select("team", "day", open_cases.alias("open_cases"), "arrived", "departed")


def resolution_times(latest: DataFrame) -> DataFrame:
    """Closed cases per severity and type, with exact median and maximum hours to close."""
    closed = latest.where(
        normalized_state().isin(list(CLOSED_CASE_STATES)) & F.col("closed_at").isNotNull()
    ).select(
        normalized_severity().alias("severity"),
        "case_type",
        (F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("closed_at")) / F.lit(3_600_000_000.0)).alias(
            "hours"
        ),
    )
    counts = closed.groupBy("severity", "case_type").agg(
        F.count(F.lit(1)).alias("closed_cases"), F.max("hours").alias("max_hours")
    )
    med = exact_quantiles(closed, "hours", {"median_hours": 0.5}, ["severity", "case_type"])
    joined = counts.join(
        med,
        counts["severity"].eqNullSafe(med["severity"]) & counts["case_type"].eqNullSafe(med["case_type"]),
        "left",
    )
    return joined.select(
        counts["severity"], counts["case_type"], "closed_cases", "median_hours", "max_hours"
    )


def chargebacks_without_case(clean: DataFrame, cases: DataFrame) -> DataFrame:
    """Clean CHARGEBACK rows whose tx_id matches no case in any version."""
    cb = clean.where(F.col("status") == "CHARGEBACK").select("tx_id", "merchant_id", "amount", "tx_timestamp")
    case_keys = cases.where(F.col("tx_id").isNotNull()).select("tx_id").distinct()
    return cb.join(case_keys, "tx_id", "left_anti")


# Hours a case may stay open, by normalised severity (operations service levels).
SLA_HOURS = {"SEV1": 4.0, "SEV2": 24.0, "SEV3": 72.0, "SEV4": 168.0, "UNKNOWN": 168.0}


def sla_breaches(
    cases: DataFrame, as_of: dt.datetime = dt.datetime(2025, 4, 1), sla_hours: dict[str, float] = SLA_HOURS
) -> DataFrame:
    """Per team and severity: open cases past their time limit and closed cases that took too long.

    Cases are taken in their latest version as known at ``as_of``; a severity
    without a limit uses the UNKNOWN limit.
    """
    latest = latest_case_versions(cases, as_of).where(F.col("opened_at") <= ntz_literal(as_of))
    sev = normalized_severity()
    limit = F.lit(float(sla_hours["UNKNOWN"]))
    for name, hours in sla_hours.items():
        limit = F.when(sev == F.lit(name), F.lit(float(hours))).otherwise(limit)
    cutoff = ntz_literal(as_of)
    hours_open = F.timestamp_diff("MICROSECOND", F.col("opened_at"), cutoff) / F.lit(3_600_000_000.0)
    hours_to_close = F.timestamp_diff("MICROSECOND", F.col("opened_at"), F.col("closed_at")) / F.lit(3_600_000_000.0)
    closed = normalized_state().isin(list(CLOSED_CASE_STATES)) & F.col("closed_at").isNotNull()
    return (
        latest.select(
            "team",
            sev.alias("severity"),
            "is_open",
            (F.col("is_open") & (hours_open > limit)).alias("_open_breach"),
            closed.alias("_closed"),
            (closed & (hours_to_close > limit)).alias("_closed_late"),
        )
        .groupBy("team", "severity")
        .agg(
            F.count_if("is_open").alias("open_cases"),
            F.count_if("_open_breach").alias("open_breaches"),
            F.count_if("_closed").alias("closed_cases"),
            F.count_if("_closed_late").alias("closed_late"),
        )
    )
