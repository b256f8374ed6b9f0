"""Data-quality checks on transaction tables.

Eight checks run in a fixed order. ``schema_columns`` compares column names
only. The seven row checks are each a Boolean ``Column`` that is true for a
failing row; ``unique_tx_id`` fails every row whose key occurs more than once
(NULL keys equal), found by counting keys with a partial-aggregated shuffle and
joining the repeated keys back, which adaptive execution can split for a hot
key. A check whose column is missing is SKIPPED, not failed.

:func:`run_audit` counts repeated keys from the key column alone, then flags
every row in one pass: counts are collected with ``observe`` while the
failing rows (and only those) are written once, and each failing check's CSV
is cut from that copy. Only when keys repeat does that pass join them back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.operators.cleaning import parse_amount, parse_timestamp
from paylens.schema import STATUSES, TRANSACTION_COLUMNS

# Lower and upper bound (inclusive) of a plausible amount.
AMOUNT_RANGE = (0.0, 100000.0)
# Earliest and latest plausible event time (inclusive, wall-clock).
TIMESTAMP_WINDOW = (dt.datetime(2018, 1, 1, 0, 0, 0), dt.datetime(2030, 12, 31, 0, 0, 0))


@dataclass(frozen=True)
class Check:
    position: int
    name: str
    file_stem: str | None
    columns: tuple[str, ...]


# The checks in report order: position, name, failed-rows file stem, columns they read.
CHECKS = (
    Check(1, "schema_columns", None, ()),
    Check(2, "not_null_keys", "null_tx_id", ("tx_id",)),
    Check(3, "not_null_timestamp", "null_timestamp", ("tx_timestamp",)),
    Check(4, "not_null_status", "null_status", ("status",)),
    Check(5, "status_domain", "bad_status", ("status",)),
    Check(6, "unique_tx_id", "duplicate_tx_id", ("tx_id",)),
    Check(7, "amount_range", "amount_range", ("amount",)),
    Check(8, "timestamp_window", "timestamp_window", ("tx_timestamp",)),
)
ROW_CHECKS = tuple(c for c in CHECKS if c.file_stem is not None)
CHECK_BY_NAME = {c.name: c for c in CHECKS}


def failed_file_name(check: Check) -> str:
    """The CSV name of a check's failing rows."""
    return f"qc_fail_{check.file_stem}.csv"


def _ntz(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _outside(c: Column, lo: Column, hi: Column) -> Column:
    """True when ``c`` is NULL or outside [lo, hi]."""
    return ~F.coalesce(c.between(lo, hi), F.lit(False))


def row_rule(
    name: str,
    statuses: Sequence[str] = STATUSES,
    amount_range: tuple[float, float] = AMOUNT_RANGE,
    window: tuple[dt.datetime, dt.datetime] = TIMESTAMP_WINDOW,
) -> Column:
    """The failing-row predicate of a row check (``unique_tx_id`` needs :func:`with_duplicate_flag`)."""
    if name == "not_null_keys":
        return F.col("tx_id").isNull()
    if name == "not_null_timestamp":
        return F.col("tx_timestamp").isNull()
    if name == "not_null_status":
        return F.col("status").isNull()
    if name == "status_domain":
        return ~F.coalesce(F.col("status").isin(list(statuses)), F.lit(False))
    if name == "amount_range":
        return _outside(F.col("amount"), F.lit(float(amount_range[0])), F.lit(float(amount_range[1])))
    if name == "timestamp_window":
        return _outside(F.col("tx_timestamp"), _ntz(window[0]), _ntz(window[1]))
    if name == "unique_tx_id":
        return F.col("_dup_key")
    raise ValueError(f"unknown check {name}")


def repeated_keys(df: DataFrame, key: str = "tx_id") -> DataFrame:
    """Keys (NULL included) held by more than one row, with their row counts.

    Nearly every key is unique, so counting them where they are read would hold
    each in memory and save nothing. They are dealt out first, to all shuffle
    partitions: merged by size, these would hold very many such small rows. Rows
    without a key may be very many and are counted where they are read.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.where(F.col(key).isNotNull()).select(key).repartition(partitions, key)
    unkeyed = df.where(F.col(key).isNull()).select(key)
    count = F.count(F.lit(1)).alias("_key_rows")
    return keyed.groupBy(key).agg(count).unionByName(unkeyed.groupBy(key).agg(count)).where(F.col("_key_rows") > 1)


def with_duplicate_flag(df: DataFrame, key: str = "tx_id") -> DataFrame:
    """Add ``_dup_key``: true for every row whose key occurs more than once."""
    reps = repeated_keys(df, key).select(F.col(key).alias("_rk"), F.lit(True).alias("_rep"))
    joined = df.join(reps, df[key].eqNullSafe(F.col("_rk")), "left")
    return joined.withColumn("_dup_key", F.coalesce(F.col("_rep"), F.lit(False))).drop("_rk", "_rep")


def failing_rows(df: DataFrame, name: str, **bounds) -> DataFrame:
    """Every row of ``df`` that fails row check ``name``, with all its columns."""
    if name == "unique_tx_id":
        reps = repeated_keys(df).select(F.col("tx_id").alias("_rk"))
        return df.join(reps, df["tx_id"].eqNullSafe(F.col("_rk")), "left_semi")
    return df.where(row_rule(name, **bounds))


@dataclass(frozen=True)
class SchemaResult:
    status: str
    missing: list[str]
    extra: list[str]


def schema_check(columns: Sequence[str], expected: Sequence[str] = TRANSACTION_COLUMNS) -> SchemaResult:
    """Expected columns missing (expected order) and extra columns (table order); exact names."""
    missing = [c for c in expected if c not in columns]
    extra = [c for c in columns if c not in expected]
    return SchemaResult("FAIL" if missing else "PASS", missing, extra)


def audit_input_from_raw(raw: DataFrame) -> DataFrame:
    """Landed lines typed for auditing: time and amount parsed, NULL where unreadable; nothing dropped."""
    return parse_amount(parse_timestamp(raw), default=None)


@dataclass
class CheckResult:
    position: int
    name: str
    status: str
    failed_rows: int
    missing_columns: list[str] | None = None
    extra_columns: list[str] | None = None
    file: str | None = None


@dataclass
class AuditResult:
    checks: list[CheckResult]
    rows_evaluated: int
    folder: str | None = None
    report_path: str | None = None

    @property
    def checks_failed(self) -> int:
        return sum(1 for c in self.checks if c.status == "FAIL")

    @property
    def passed(self) -> bool:
        return self.checks_failed == 0


def run_audit(
    df: DataFrame,
    out_dir: str | None = None,
    expected: Sequence[str] = TRANSACTION_COLUMNS,
    statuses: Sequence[str] = STATUSES,
    amount_range: tuple[float, float] = AMOUNT_RANGE,
    window: tuple[dt.datetime, dt.datetime] = TIMESTAMP_WINDOW,
) -> AuditResult:
    """Run all eight checks; with ``out_dir``, export failing rows and the JSON report.

    ``unique_tx_id`` first counts rows per key with a partial-aggregated
    shuffle of the key column alone. Then one pass flags every row: its counts
    are observed while the failing rows are written. That pass joins the
    repeated keys back only when their rows must be exported; a table with
    unique keys is audited with no shuffle of its rows at all.
    A FAIL never stops later checks and is returned, not raised. The input is
    read more than once, so audit a stored table (or a checkpointed frame)
    rather than an expensive lazy computation.
    """
    spark = df.sparkSession
    schema = schema_check(df.columns, expected)
    bounds = dict(statuses=statuses, amount_range=amount_range, window=window)
    applicable = [c for c in ROW_CHECKS if all(col in df.columns for col in c.columns)]
    unique = CHECK_BY_NAME["unique_tx_id"]
    repeated = None
    if unique in applicable:
        repeated = int(repeated_keys(df).agg(F.coalesce(F.sum("_key_rows"), F.lit(0)).alias("n")).first()["n"])
    # Rows of repeated keys are only needed to export them; then the one flagging
    # pass carries the key join, otherwise it needs no shuffle at all.
    join_keys = bool(repeated) and out_dir is not None
    local = [c for c in applicable if c.name != "unique_tx_id"]
    flags = {f"_f{c.position}": row_rule(c.name, **bounds) for c in local}
    base = with_duplicate_flag(df) if join_keys else df
    if join_keys:
        flags[f"_f{unique.position}"] = F.col("_dup_key")
    flagged = base.withColumns(flags)
    measures = [F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(f)).alias(f) for f in flags]]
    if out_dir is None:
        metrics = flagged.agg(*measures).first().asDict()
    else:
        obs = Observation("quality_audit")
        any_flag = F.lit(False)
        for f in flags:
            any_flag = any_flag | F.col(f)
        failing = flagged.observe(obs, *measures).where(any_flag).select(*df.columns, *flags)
        failing.write.mode("errorifexists").parquet(f"{out_dir}/_failing_rows")
        metrics = obs.get
    counts = {c.position: int(metrics[f"_f{c.position}"]) for c in local}
    if repeated is not None:
        counts[unique.position] = repeated

    results = [
        CheckResult(1, "schema_columns", schema.status, 0, schema.missing, schema.extra),
    ]
    for c in ROW_CHECKS:
        if c.position not in counts:
            results.append(CheckResult(c.position, c.name, "SKIPPED", 0))
            continue
        n = counts[c.position]
        results.append(CheckResult(c.position, c.name, "FAIL" if n else "PASS", n))
    result = AuditResult(results, int(metrics["rows"]), folder=out_dir)
    if out_dir is not None:
        kept = spark.read.parquet(f"{out_dir}/_failing_rows")
        for r in results[1:]:
            if r.status != "FAIL":
                continue
            check = CHECK_BY_NAME[r.name]
            r.file = failed_file_name(check)
            rows = kept.where(F.col(f"_f{check.position}")).select(*df.columns)
            write_failed_rows_csv(rows, f"{out_dir}/{r.file}")
        result.report_path = f"{out_dir}/quality_report.json"
        report_frame(spark, result, statuses, amount_range, window).coalesce(1).write.mode("errorifexists").option(
            "ignoreNullFields", False
        ).json(result.report_path)
    return result


def write_failed_rows_csv(rows: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Failing rows with all columns as CSV with a header; text is written as is."""
    (
        rows.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


CHECK_ROW_SCHEMA = T.StructType(
    [
        T.StructField("position", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failed_rows", T.LongType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("extra_columns", T.ArrayType(T.StringType())),
    ]
)


def checks_frame(spark, result: AuditResult) -> DataFrame:
    """One row per check, in position order."""
    rows = [
        (c.position, c.name, c.status, c.failed_rows, c.missing_columns, c.extra_columns)
        for c in result.checks
    ]
    return spark.createDataFrame(rows, CHECK_ROW_SCHEMA)


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("rows_evaluated", T.LongType()),
        T.StructField("checks_total", T.IntegerType()),
        T.StructField("checks_failed", T.IntegerType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def summary_frame(spark, result: AuditResult) -> DataFrame:
    """The audit summary as one row: rows evaluated, checks run, checks failed, verdict."""
    row = (result.rows_evaluated, len(result.checks), result.checks_failed, result.passed)
    return spark.createDataFrame([row], SUMMARY_SCHEMA)


REPORT_CHECK_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("missing_columns", T.ArrayType(T.StringType())),
        T.StructField("extra_columns", T.ArrayType(T.StringType())),
        T.StructField("allowed", T.ArrayType(T.StringType())),
        T.StructField("range", T.ArrayType(T.DoubleType())),
        T.StructField("window", T.ArrayType(T.StringType())),
        T.StructField("failed_rows_csv", T.StringType()),
    ]
)
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("checks", T.ArrayType(REPORT_CHECK_SCHEMA)),
        T.StructField("summary", SUMMARY_SCHEMA),
    ]
)


def _iso(value: dt.datetime) -> str:
    return value.strftime("%Y-%m-%dT%H:%M:%S")


def report_frame(spark, result: AuditResult, statuses, amount_range, window) -> DataFrame:
    """The quality report as one row: the list of checks and the summary."""
    checks = []
    for c in result.checks:
        checks.append(
            (
                c.name,
                c.status,
                c.missing_columns,
                c.extra_columns,
                sorted(statuses) if c.name == "status_domain" else None,
                [float(amount_range[0]), float(amount_range[1])] if c.name == "amount_range" else None,
                [_iso(window[0]), _iso(window[1])] if c.name == "timestamp_window" else None,
                c.file,
            )
        )
    summary = (result.rows_evaluated, len(result.checks), result.checks_failed, result.passed)
    return spark.createDataFrame([(checks, summary)], REPORT_SCHEMA)


def read_report(spark, path: str) -> DataFrame:
    """Read a written quality report back with its schema."""
    return spark.read.schema(REPORT_SCHEMA).json(path)
