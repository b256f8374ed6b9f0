"""Connected components of a link table, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.workspace import cut_lineage


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every id that occurs in ``links(a, b)`` and isn't its component's smallest.

    Alternates two steps until nothing changes: each id hands its larger
    neighbours, then its smaller ones, to the smallest neighbour it has. Links
    stay as many as before, so a hub never gathers its neighbours in one row,
    and the number of steps grows with the logarithm of the longest chain.
    """
    stars = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("component_id"))
    before = None
    while True:
        both = stars.union(stars.select(F.col("component_id").alias("id"), F.col("id").alias("component_id")))
        lowest = both.groupBy("id").agg(F.least("id", F.min("component_id")).alias("low"))
        larger = both.where("component_id > id").join(lowest, "id").select(F.col("component_id").alias("id"), F.col("low").alias("component_id"))
        larger = larger.where("id <> component_id").distinct()
        lowest = larger.groupBy("id").agg(F.min("component_id").alias("low"))
        smaller = larger.join(lowest, "id").select("id", "component_id", "low")
        stars = smaller.select(F.explode(F.array(
            F.struct("id", F.col("low").alias("component_id")),
            F.struct(F.col("component_id").alias("id"), F.col("low").alias("component_id")),
        )).alias("s")).select("s.*").where("id <> component_id").distinct()
        stars = cut_lineage(stars)
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "component_id").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
