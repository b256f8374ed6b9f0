"""Approval, decline, refund and chargeback KPIs.

Two shapes exist and they count volume differently, on purpose:

* :func:`kpi_overall` - one headline row. ``total_tx`` counts rows, rates fall
  back to 0.0 on empty input, and it carries the exact median ticket.
* :func:`kpi_by` - one row per group of any dimensions. ``total_tx`` counts
  non-NULL ``tx_id`` while status counts cover every row, and a rate is NULL
  when ``total_tx`` is 0. NULL dimension values form their own group.

Amount measures cover every status, declined included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.measures import (
    GROUPED_MEASURES,
    OVERALL_MEASURES,
    RATES,
    STATUS_COUNTS,
    grouped_kpi_aggs,
    grouped_kpi_select,
    status_is,
)
from paylens.functions.quantiles import FREQ


def kpi_by(df: DataFrame, dims: Sequence[str] = ("date",)) -> DataFrame:
    """The eleven grouped KPI measures per distinct combination of ``dims``."""
    dims = list(dims)
    return df.groupBy(*dims).agg(*grouped_kpi_aggs()).select(*grouped_kpi_select(dims))


def _overall_from_histogram(hist: DataFrame) -> DataFrame:
    """Headline KPIs from rows of (status, amount, row count)."""
    n = F.col(FREQ)
    total = F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    aggs: list[Column] = [total.alias("total_tx")]
    for name, status in STATUS_COUNTS:
        aggs.append(F.coalesce(F.sum(F.when(status_is(status), n)), F.lit(0)).cast("bigint").alias(name))
    aggs += [
        F.sum(F.col("amount") * n).alias("_amount_sum"),
        F.sum(F.when(F.col("amount").isNotNull(), n)).alias("_amount_n"),
        F.percentile(F.col("amount"), F.lit(0.5), n).alias("_median"),
    ]
    agg = hist.agg(*aggs)
    empty = F.col("total_tx") == 0
    cols: list[Column] = [F.col("total_tx")] + [F.col(name) for name, _ in STATUS_COUNTS]
    cols += [
        F.coalesce(F.try_divide(F.col(count).cast("double"), F.col("total_tx").cast("double")), F.lit(0.0)).alias(rate)
        for rate, count in RATES
    ]
    cols += [
        F.coalesce(F.col("_amount_sum"), F.lit(0.0)).alias("total_amount"),
        F.when(empty, F.lit(0.0))
        .otherwise(F.try_divide(F.col("_amount_sum"), F.col("_amount_n").cast("double")))
        .alias("avg_ticket"),
        F.when(empty, F.lit(0.0)).otherwise(F.col("_median")).alias("median_ticket"),
    ]
    return agg.select(*cols).select(*OVERALL_MEASURES)


def kpi_overall(df: DataFrame) -> DataFrame:
    """One row of headline KPIs with the exact median ticket.

    Rows are first counted per (status, amount) - a partial-aggregated shuffle
    whose output is bounded by the number of distinct amounts - and the single
    headline row, median included, is computed from those counts. No task ever
    holds the raw amounts of the whole table.
    """
    hist = df.groupBy("status", "amount").agg(F.count(F.lit(1)).alias(FREQ))
    return _overall_from_histogram(hist)


# Reports of the KPI bundle: name -> grouping dimensions (None for the headline row).
BUNDLE_REPORTS = (
    ("overall", None),
    ("by_date", ("date",)),
    ("by_channel", ("channel",)),
    ("by_country", ("country",)),
    ("by_merchant", ("merchant_id",)),
    ("by_hour", ("date", "hour")),
)
BUNDLE_DIMS = ("date", "hour", "channel", "country", "merchant_id")


def kpi_bundle(df: DataFrame) -> DataFrame:
    """All six KPI reports as one DataFrame with a ``report`` column.

    The five grouped reports are one ``GROUPING SETS`` aggregation: one scan,
    one expand, one shuffle. ``grouping_id()`` tells a report's own NULL group
    from the dimensions it does not group by. The headline row, with its
    different counting rules and median, is computed apart and appended.
    """
    grouped = [(name, dims) for name, dims in BUNDLE_REPORTS if dims is not None]
    sets = ", ".join("(" + ", ".join(dims) + ")" for _, dims in grouped)
    gid = "grouping_id(" + ", ".join(BUNDLE_DIMS) + ")"
    # Bit i of grouping_id is 1 when BUNDLE_DIMS[i] (counted from the left) is aggregated away.
    def gid_of(dims: Sequence[str]) -> int:
        bits = 0
        for i, d in enumerate(BUNDLE_DIMS):
            if d not in dims:
                bits |= 1 << (len(BUNDLE_DIMS) - 1 - i)
        return bits

    report = F.lit(None).cast("string")
    for name, dims in grouped:
        report = F.when(F.col("_gid") == gid_of(dims), F.lit(name)).otherwise(report)
    measures = ", ".join(
        [
            "count(tx_id) AS total_tx",
            "coalesce(sum(amount), 0D) AS total_amount",
            "count_if(status = 'APPROVED') AS approved_tx",
            "count_if(status = 'DECLINED') AS declined_tx",
            "count_if(status = 'REFUNDED') AS refunded_tx",
            "count_if(status = 'CHARGEBACK') AS chargeback_tx",
            "avg(amount) AS avg_ticket",
        ]
    )
    dims_sql = ", ".join(BUNDLE_DIMS)
    spark = df.sparkSession
    agg = spark.sql(
        f"SELECT {dims_sql}, {measures}, {gid} AS _gid FROM {{tx}} GROUP BY {dims_sql} GROUPING SETS ({sets})",
        tx=df.select(*BUNDLE_DIMS, "tx_id", "amount", "status"),
    )
    grouped_rows = agg.withColumn("report", report).select(
        "report",
        *BUNDLE_DIMS,
        *grouped_kpi_select([])[: len(GROUPED_MEASURES)],
        F.lit(None).cast("double").alias("median_ticket"),
    )
    overall = kpi_overall(df).select(
        F.lit("overall").alias("report"),
        *[F.lit(None).cast(df.schema[d].dataType).alias(d) for d in BUNDLE_DIMS],
        *GROUPED_MEASURES,
        "median_ticket",
    )
    return overall.unionByName(grouped_rows)


def bundle_report(bundle: DataFrame, name: str) -> DataFrame:
    """One report of a KPI bundle, with the columns that report defines."""
    dims = dict(BUNDLE_REPORTS)[name]
    rows = bundle.where(F.col("report") == name)
    if dims is None:
        return rows.select(*OVERALL_MEASURES)
    return rows.select(*dims, *GROUPED_MEASURES)
