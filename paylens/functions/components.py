"""Connected components of a link table, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.skew import join_by_weight
from paylens.workspace import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id in ``links(a, b)`` that isn't the smallest of its component.

    Two steps alternate until nothing changes: every id hands first its larger and
    then its smaller neighbours to the smallest neighbour it has. There are never
    more links than at the start, and the number of steps grows with the
    logarithm of the longest chain. In the first step an id may have a large part
    of all others as its neighbours; such ids are broadcast, so that no task
    receives all their links.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).distinct()
    links, before = cut_lineage(links), None
    while True:
        ends = links.unionByName(links.select(F.col("low").alias("id"), F.col("id").alias("low"))).withColumnRenamed("low", "other")
        lowest = ends.groupBy("id").agg(F.least("id", F.min("other")).alias("low"), F.count("*").alias("n"))
        handed = join_by_weight(ends.where("other > id"), lowest, ["id"], "n").select(F.col("other").alias("id"), F.col("low").alias("other")).distinct()
        moved = handed.withColumn("low", F.min("other").over(Window.partitionBy("id")))
        moved = moved.select(F.explode(F.array(F.struct("id", "low"), F.struct(F.col("other").alias("id"), "low"))).alias("s")).select("s.*")
        links = cut_lineage(moved.where("id <> low").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return links.withColumnRenamed("low", "component_id")
        before = state
