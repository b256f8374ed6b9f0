"""Session settings the jobs are designed for, and a builder that applies them.

The library never changes a running session's settings; these are what a
deployment should start with. Adaptive execution coalesces small shuffle
partitions, splits skewed join partitions (a merchant or a NULL key holding a
large share of rows) and turns a join into a broadcast only after measuring the
smaller side. Streams keep their state on local disk (with copies in the checkpoint
folder), so the keys already seen may outgrow an executor's memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.ui.retainedExecutions": "50",
}


def build_session(app_name: str = "paylens", master: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``extra`` (``extra`` wins)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
