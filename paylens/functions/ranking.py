"""Global rank and running total without a single-partition window.

``Window.orderBy`` with no partition moves every row to one task. Here rows are
range-partitioned on the order, each partition ranks and sums its own rows,
and a small table of per-partition counts and sums (one row per partition, so
its size is bounded by the partition count) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.workspace import cut_lineage


def global_rank_running_sum(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    rank_col: str = "rank",
    running_col: str = "running_sum",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in ``order`` (no ties) and the running sum of ``value``.

    ``order`` must be a total order (end it with a unique key). The range-
    partitioned rows are stored once, with their partition's number, and both
    the local ranks and the offsets are derived from that copy.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = cut_lineage(ranged.withColumn("_pid", F.spark_partition_id()))
    local = Window.partitionBy("_pid").orderBy(*order)
    framed = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumns(
        {"_lrank": F.row_number().over(local), "_lsum": F.sum(value).over(framed)}
    )
    per_part = ranged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_pn"), F.coalesce(F.sum(value), F.lit(0.0)).alias("_psum")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid",
        F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_psum").over(before), F.lit(0.0)).alias("_off_sum"),
    )
    out = ranked.join(F.broadcast(offsets), "_pid")
    return out.withColumns(
        {
            rank_col: (F.col("_off_n") + F.col("_lrank")).cast("int"),
            running_col: F.col("_off_sum") + F.col("_lsum"),
        }
    ).drop("_pid", "_lrank", "_lsum", "_off_n", "_off_sum")
