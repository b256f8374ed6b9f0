"""Merge newly landed files into the clean table, and take faulty files back out.

The clean table is a folder of Parquet data partitioned by ``merge_id`` plus a
log with one row for each landed file merged or withdrawn. A change writes its
rows as partition ``merge_id`` and then appends to the log: the log entry is the
commit. Readers see the rows of committed changes, less those of withdrawn
files, so they never see half a change. One stopped before its log entry is
redone under the same ``merge_id``, whose partition is rewritten. Files already
merged or withdrawn are left alone when they are named again.

A second table holds the transaction ids in the clean table, stored in hash
buckets. A merge deals its own few ids to the same buckets and compares them
there, so the stored ids are read where they lie, however many there are. It is
only ever appended to: the last entry of a committed change counts for each id.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.operators.cleaning import clean
from paylens.plans.payments import CLEAN_PAYMENTS_SQL
from paylens.schema import CLEAN_SCHEMA
from paylens.sources.raw import scan_raw
from paylens.sources.tables import PAYMENTS_RAW, read_table
from paylens.workspace import cut_lineage, new_run_dir

LOG_SCHEMA = "src_file string, merge_id bigint, merged_at timestamp_ntz, withdrawn boolean, attempt string, buckets int"
STORED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("merge_id", T.LongType())])
KEY_SCHEMA = "key string, merge_id bigint, attempt string, held boolean"


@dataclass
class MergeResult:
    merge_id: int | None
    files: int


def _data(table_dir: str) -> str:
    return f"{table_dir}/data"


def _log(table_dir: str) -> str:
    return f"{table_dir}/merge_log"


def key_of(tx_id: Column) -> Column:
    """The id under which a row is known; NULL ids are one key, and no cleaned id is empty."""
    return F.coalesce(tx_id, F.lit(""))


def merge_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per landed file merged or withdrawn, with the change that did it."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log(table_dir))
    except AnalysisException:
        return spark.createDataFrame([], LOG_SCHEMA)


def read_merged_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows of committed changes less those of withdrawn files, in the clean schema."""
    log = merge_log(spark, table_dir)
    try:
        data = spark.read.schema(STORED_SCHEMA).parquet(_data(table_dir))
    except AnalysisException:
        return spark.createDataFrame([], CLEAN_SCHEMA)
    # The log has one row per file and change, so it is small beside the data.
    committed = data.join(F.broadcast(log.select("merge_id").distinct()), "merge_id", "left_semi")
    withdrawn = F.broadcast(log.where("withdrawn").select("src_file"))
    return committed.join(withdrawn, "src_file", "left_anti").select(*CLEAN_SCHEMA.fieldNames())


class StoredKeys:
    """The ids in a clean table, kept in hash buckets."""

    def __init__(self, spark: SparkSession, table_dir: str, log: DataFrame):
        self.log, self.spark = log, spark
        known = log.agg(F.max("buckets")).first()[0]
        self.buckets = known or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"paylens_keys_{hashlib.sha256(table_dir.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({KEY_SCHEMA}) USING parquet "
            f"CLUSTERED BY (key) INTO {self.buckets} BUCKETS LOCATION '{table_dir}/keys'"
        )

    def held(self) -> DataFrame:
        """``key`` of every row in the clean table, grouped without moving the stored ids."""
        committed = F.broadcast(self.log.select("attempt").distinct())
        last = self.spark.table(self.name).join(committed, "attempt", "left_semi").groupBy("key").agg(F.max_by("held", "merge_id").alias("held"))
        return last.where("held").select("key")

    def append(self, keys: DataFrame, merge_id: int, attempt: str, held: bool) -> None:
        """Note that ``keys`` are held, or no longer held, once the change is committed."""
        rows = keys.select("key", F.lit(merge_id).cast("bigint").alias("merge_id"), F.lit(attempt).alias("attempt"), F.lit(held).alias("held"))
        rows.repartition(self.buckets, "key").write.insertInto(self.name)


def _write_part(rows: DataFrame, table_dir: str, merge_id: int) -> DataFrame:
    """Store a change's rows in place of what a stopped attempt left, and return them as stored."""
    path = f"{_data(table_dir)}/merge_id={merge_id}"
    rows.select(*CLEAN_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(CLEAN_SCHEMA).parquet(path)


def _commit(files: DataFrame, table_dir: str, merge_id: int, attempt: str, buckets: int, withdrawn: bool) -> None:
    stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entry = files.select(
        "src_file", F.lit(merge_id).cast("bigint").alias("merge_id"), F.lit(stamp.isoformat()).cast("timestamp_ntz").alias("merged_at"),
        F.lit(withdrawn).alias("withdrawn"), F.lit(attempt).alias("attempt"), F.lit(buckets).alias("buckets"),
    )
    entry.coalesce(1).write.mode("append").parquet(_log(table_dir))


def _next_id(log: DataFrame) -> int:
    last = log.agg(F.max("merge_id")).first()[0]
    return 0 if last is None else int(last) + 1


def merge_landed_batch(landed: DataFrame, table_dir: str) -> MergeResult:
    """Merge the landed lines of a batch of whole files into the clean table; the first line of an id wins."""
    spark = landed.sparkSession
    log = merge_log(spark, table_dir)
    new_files = cut_lineage(landed.select("src_file").distinct().join(log.select("src_file"), "src_file", "left_anti"))
    n_files = new_files.count()
    if n_files == 0:
        return MergeResult(None, 0)
    merge_id, attempt, keys = _next_id(log), uuid.uuid4().hex, StoredKeys(spark, table_dir, log)
    # One row per file is small beside its lines; these move once, to the buckets of the stored ids.
    lines = scan_raw(landed.join(F.broadcast(new_files), "src_file", "left_semi")).withColumn("key", key_of(F.col("tx_id")))
    fresh = clean(lines, deal_by="key").join(keys.held(), "key", "left_anti")
    stored = _write_part(fresh, table_dir, merge_id)
    keys.append(stored.select(key_of(F.col("tx_id")).alias("key")), merge_id, attempt, held=True)
    _commit(new_files, table_dir, merge_id, attempt, keys.buckets, withdrawn=False)
    return MergeResult(merge_id, n_files)


def withdraw_landed_files(landed: DataFrame, table_dir: str, is_faulty: Column) -> MergeResult:
    """Take the merged files for which ``is_faulty`` (on ``src_file``) holds back out of the clean table.

    Their rows go, and where an id has lines in the remaining files of ``landed``,
    the first that passes cleaning takes its place. Only lines of ids that lose
    their row are cleaned again; all other rows stay as they are stored. The log
    keeps the withdrawn files, so they aren't merged again. Files that never
    landed or are withdrawn already change nothing.
    """
    spark = landed.sparkSession
    log = merge_log(spark, table_dir)
    inside = cut_lineage(log.groupBy("src_file").agg(F.max("withdrawn").alias("gone")).where("not gone").select("src_file", is_faulty.alias("faulty")))
    faulty, sound = inside.where("faulty").select("src_file"), inside.where("not coalesce(faulty, false)").select("src_file")
    n_files = faulty.count()
    if n_files == 0:
        return MergeResult(None, 0)
    merge_id, attempt, keys = _next_id(log), uuid.uuid4().hex, StoredKeys(spark, table_dir, log)
    lost = read_merged_table(spark, table_dir).join(F.broadcast(faulty), "src_file", "left_semi")
    lost = cut_lineage(lost.select(key_of(F.col("tx_id")).alias("key")))

    lines = scan_raw(landed.join(F.broadcast(sound), "src_file", "left_semi"))
    named = lines.where("tx_id is not null").join(lost.select(F.col("key").alias("tx_id")), "tx_id", "left_semi").select(lines.columns)
    # Lines without an id may be very many; cleaning leaves one of them, which is compared then.
    again = clean(named.unionByName(lines.where("tx_id is null")).withColumn("key", key_of(F.col("tx_id"))), deal_by="key")
    stored = _write_part(again.join(lost, "key", "left_semi"), table_dir, merge_id)
    restored = stored.select(key_of(F.col("tx_id")).alias("key"))
    keys.append(lost.join(restored, "key", "left_anti"), merge_id, attempt, held=False)
    _commit(faulty, table_dir, merge_id, attempt, keys.buckets, withdrawn=True)
    return MergeResult(merge_id, n_files)


def table_without_faulty_delivery(spark: SparkSession, data_dir: str, prefix: str = "pay_20250101_") -> DataFrame:
    """Merge the whole feed, withdraw the files whose names start with ``prefix``, and read the clean table back."""
    table = f"{new_run_dir(spark, 'withdraw_landed_files')}/clean"
    landed = read_table(spark, data_dir, PAYMENTS_RAW)
    merge_landed_batch(landed, table)
    withdraw_landed_files(landed, table, F.startswith(F.col("src_file"), F.lit(prefix)))
    return read_merged_table(spark, table)


TABLE_WITHOUT_FAULTY_DELIVERY_SQL = CLEAN_PAYMENTS_SQL.replace("FROM payments_raw", "FROM payments_raw WHERE NOT starts_with(src_file, 'pay_20250101_')")
