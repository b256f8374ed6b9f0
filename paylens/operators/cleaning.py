"""Cleaning of landed payment lines into one typed row per transaction.

The steps run in a fixed order, each a lazy ``DataFrame -> DataFrame``:

1. :func:`parse_timestamp` - event-time text to a wall-clock timestamp.
2. :func:`drop_missing` - drop rows with no parsed time or no amount text.
3. :func:`parse_amount` - amount text to a double, 0.0 where unreadable.
4. :func:`default_channel` / :func:`default_status` - exact domain members
   stay, anything else takes the default (no trimming or case folding unless
   ``fold_case`` is set).
5. :func:`fill_country` - NULL country becomes CO.
6. :func:`filter_amount` - keep 0 <= amount <= 10,000.
7. :func:`dedup_first` - per ``tx_id`` (NULLs one key) keep the first surviving
   line in feed order.

Steps 1-6 are row-local and fuse into one generated stage. Step 7 is the only
shuffle of lines. They are dealt out by ``tx_id`` before they are sorted, so no
task sorts what it reads, however large its part of the feed is. Lines without
an id may be very many; the first of them is found beforehand and the others
don't reach the shuffle.

Every step accepts its own output, so cleaning a clean table changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.parsing import parse_decimal_text, parse_timestamp_text
from paylens.schema import (
    CHANNELS,
    CLEAN_AMOUNT_MAX,
    CLEAN_AMOUNT_MIN,
    DEFAULT_CHANNEL,
    DEFAULT_COUNTRY,
    DEFAULT_STATUS,
    FEED_ORDER,
    STATUSES,
)


def _is_type(df: DataFrame, col: str, kind: type) -> bool:
    return isinstance(df.schema[col].dataType, kind)


def _replace(df: DataFrame, col: str, value: Column) -> DataFrame:
    """Replace one column in place, keeping column order."""
    return df.withColumns({col: value})


def parse_timestamp(df: DataFrame, col: str = "tx_timestamp") -> DataFrame:
    """Event-time text to a wall-clock timestamp, NULL where unreadable (typed input passes)."""
    if _is_type(df, col, T.TimestampNTZType):
        return df
    if _is_type(df, col, T.TimestampType):
        # A zoned timestamp is shown in the session zone; keep that wall-clock value.
        return _replace(df, col, F.col(col).cast("timestamp_ntz"))
    return _replace(df, col, parse_timestamp_text(F.col(col).cast("string")))


def drop_missing(df: DataFrame, subset: Sequence[str] = ("tx_timestamp", "amount")) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (time parsed, amount still text)."""
    return df.where(_all_not_null(subset))


def _all_not_null(cols: Iterable[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def parse_amount(df: DataFrame, col: str = "amount", default: float | None = 0.0) -> DataFrame:
    """Amount text to double; unreadable or missing text becomes ``default``."""
    if _is_type(df, col, T.DoubleType):
        value = F.col(col)
    elif isinstance(df.schema[col].dataType, T.NumericType):
        value = F.col(col).cast("double")
    else:
        value = parse_decimal_text(F.col(col))
    if default is not None:
        value = F.coalesce(value, F.lit(float(default)))
    return _replace(df, col, value)


def _domain_default(c: Column, domain: Sequence[str], default: str, fold_case: bool) -> Column:
    probe = F.upper(F.trim(c)) if fold_case else c
    return F.when(probe.isin(list(domain)), probe).otherwise(F.lit(default))


def default_channel(
    df: DataFrame,
    domain: Sequence[str] = CHANNELS,
    default: str = DEFAULT_CHANNEL,
    fold_case: bool = False,
    col: str = "channel",
) -> DataFrame:
    """Exact channel domain members stay; anything else, NULL included, becomes the default."""
    return _replace(df, col, _domain_default(F.col(col), domain, default, fold_case))


def default_status(
    df: DataFrame,
    domain: Sequence[str] = STATUSES,
    default: str = DEFAULT_STATUS,
    fold_case: bool = False,
    col: str = "status",
) -> DataFrame:
    """Exact status domain members stay; anything else, NULL included, becomes the default."""
    return _replace(df, col, _domain_default(F.col(col), domain, default, fold_case))


def fill_country(df: DataFrame, value: str = DEFAULT_COUNTRY, col: str = "country") -> DataFrame:
    """A missing country becomes ``value``."""
    return _replace(df, col, F.coalesce(F.col(col), F.lit(value)))


def filter_amount(
    df: DataFrame, low: float = CLEAN_AMOUNT_MIN, high: float = CLEAN_AMOUNT_MAX, col: str = "amount"
) -> DataFrame:
    """Keep rows with low <= amount <= high; drop the rest without clipping."""
    return df.where(F.col(col).between(F.lit(float(low)), F.lit(float(high))))


def dedup_first(
    df: DataFrame,
    key: str = "tx_id",
    order: Sequence[str] = FEED_ORDER,
    unkeyed: DataFrame | None = None,
    deal_by: str | None = None,
) -> DataFrame:
    """Keep the first row per ``key`` in ``order``; NULL keys form one group.

    ``unkeyed`` are the rows of ``df`` without a key, for callers that can find
    them with less work than by filtering ``df``. ``deal_by`` names a column that
    is equal where the keys are; the result is then partitioned by it.
    """
    # NULLs come last in this order, as in the window below.
    position = F.struct(*[part for c in order for part in (F.col(c).isNull(), F.col(c))])
    unkeyed = df.where(F.col(key).isNull()) if unkeyed is None else unkeyed
    first_unkeyed = F.broadcast(unkeyed.agg(F.min(position).alias("_first_unkeyed")))
    candidates = df.crossJoin(first_unkeyed).where(F.col(key).isNotNull() | position.eqNullSafe(F.col("_first_unkeyed")))
    by = deal_by or key
    w = Window.partitionBy(by).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    dealt = candidates.drop("_first_unkeyed").repartition(by)
    return dealt.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def clean_lines(df: DataFrame, fold_case: bool = False) -> DataFrame:
    """The row-local cleaning steps: everything but the choice of one line per key."""
    return (
        df.transform(parse_timestamp)
        .transform(drop_missing)
        .transform(parse_amount)
        .transform(default_channel, fold_case=fold_case)
        .transform(default_status, fold_case=fold_case)
        .transform(fill_country)
        .transform(filter_amount)
    )


def clean(df: DataFrame, fold_case: bool = False, deal_by: str | None = None) -> DataFrame:
    """All cleaning steps in order; extra columns pass through unchanged."""
    # Picked before the other steps, so that these run only on the lines without an id.
    unkeyed = clean_lines(df.where(F.col("tx_id").isNull()), fold_case)
    return dedup_first(clean_lines(df, fold_case), unkeyed=unkeyed, deal_by=deal_by)


def derive_date_hour(df: DataFrame, col: str = "tx_timestamp") -> DataFrame:
    """Add wall-clock ``date`` and ``hour``; a table without ``col`` passes as is."""
    if col not in df.columns:
        return df
    ts = F.col(col)
    if _is_type(df, col, T.StringType):
        ts = parse_timestamp_text(ts)
    return df.withColumns({"date": F.to_date(ts), "hour": F.hour(ts)})


# Reasons a landed line leaves cleaning, in the order the steps remove them.
REASON_MISSING = "missing_time_or_amount"
REASON_RANGE = "amount_out_of_range"
REASON_DUPLICATE = "duplicate_key"
REASON_KEPT = "kept"


def annotate_reasons(
    raw: DataFrame, key: str = "tx_id", order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Every landed line, typed as cleaning types it, with the step that removes it.

    ``reason`` is the first of missing_time_or_amount, amount_out_of_range and
    duplicate_key that applies, else kept; exactly the kept rows form the clean
    table. The first surviving line per key is found with a partial-aggregated
    ``min`` of its feed position and joined back, so a hot key is reduced on the
    map side rather than sorted in one task. Only the copies of each key's first
    line (a handful per key) are then ranked to keep one of them.
    """
    typed = parse_timestamp(raw)
    has_both = _all_not_null(("tx_timestamp", "amount"))
    shaped = (
        typed.withColumn("_present", has_both)
        .transform(parse_amount)
        .transform(default_channel)
        .transform(default_status)
        .transform(fill_country)
    )
    in_range = F.col("amount").between(F.lit(CLEAN_AMOUNT_MIN), F.lit(CLEAN_AMOUNT_MAX))
    cols = [c for c in shaped.columns if c != "_present"]
    unfit = shaped.where(~F.col("_present") | ~in_range).select(
        *cols, F.when(F.col("_present"), F.lit(REASON_RANGE)).otherwise(F.lit(REASON_MISSING)).alias("reason")
    )
    survivors = shaped.where(F.col("_present") & in_range).select(*cols)

    first = survivors.groupBy(key).agg(F.min(F.struct(*order)).alias("_first"))
    joined = survivors.join(first.withColumnRenamed(key, "_k"), survivors[key].eqNullSafe(F.col("_k")))
    on_first_line = F.struct(*[F.col(c) for c in order]) == F.col("_first")
    later = joined.where(~on_first_line).select(*cols, F.lit(REASON_DUPLICATE).alias("reason"))
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    firsts = joined.where(on_first_line).select(
        *cols,
        F.when(F.row_number().over(w) == 1, F.lit(REASON_KEPT))
        .otherwise(F.lit(REASON_DUPLICATE))
        .alias("reason"),
    )
    return unfit.unionByName(later).unionByName(firsts)
