"""Per-file counts of rows failing each row-level quality rule, as files land.

Each landed file is read whole within one micro-batch, so a file's counts are
complete when its batch is processed. Every micro-batch writes its per-file
rows into a folder named after the batch (a replay rewrites the same folder)
and logs an alert naming each file with a failure.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.operators.quality import audit_input_from_raw, row_rule
from paylens.sources.raw import scan_raw
from paylens.streaming.clean_append import landed_stream

log = logging.getLogger(__name__)

# Output column -> row check whose failures it counts.
FILE_RULES = (
    ("null_tx_id", "not_null_keys"),
    ("null_timestamp", "not_null_timestamp"),
    ("null_status", "not_null_status"),
    ("bad_status", "status_domain"),
    ("bad_amount", "amount_range"),
    ("bad_window", "timestamp_window"),
)


def per_file_failures(audit_rows: DataFrame) -> DataFrame:
    """One row per src_file: its rows and its rows failing each rule."""
    return audit_rows.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(row_rule(rule)).alias(name) for name, rule in FILE_RULES],
    )


def start_file_quality_monitor(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 64,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the per-file quality stream from ``landing_dir`` into ``out_dir``."""
    audit_rows = audit_input_from_raw(scan_raw(landed_stream(spark, landing_dir, max_files_per_trigger)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counts = per_file_failures(batch)
        counts.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")
        written = batch.sparkSession.read.parquet(f"{out_dir}/batch={batch_id:012d}")
        failing = F.lit(False)
        for name, _ in FILE_RULES:
            failing = failing | (F.col(name) > 0)
        for row in written.where(failing).select("src_file").toLocalIterator():
            log.warning("quality alert: landed file %s has rows failing a quality rule", row["src_file"])

    writer = audit_rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def file_quality_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """All per-file rows written so far."""
    return spark.read.parquet(out_dir).drop("batch")
