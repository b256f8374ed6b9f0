"""Where jobs write their outputs and lineage cuts.

Outputs go under one root: the session setting ``paylens.output.dir`` when it
is set, else a ``paylens`` folder in the Spark warehouse, which on a cluster is
shared storage. Each job run writes into a folder of its own, so a rerun never
touches an earlier run's files and nothing here ever deletes data.

Lineage cuts use ``DataFrame.checkpoint`` in the folder the cluster names in
``spark.checkpoint.dir``; a folder under the output root is set only when the
session has none.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "paylens.output.dir"


def output_root(spark: SparkSession) -> str:
    """The folder under which jobs write their run folders."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/paylens"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` (created by the first write)."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the output root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{output_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used where one computed result feeds several writes, so that the work is
    done once and a lost executor re-reads the copy instead of recomputing.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
