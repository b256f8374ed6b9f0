"""Mix sources to target weights by systematic sampling, in DataFrame functions only.

Every document of a source has the same expected number of copies: the source's
target over its size. Documents are laid end to end in order of size, their
expected copies are summed up, one random offset is added, and a document is
taken once for each whole number that its stretch crosses. Neighbours in that
order have like sizes, so the words taken stay close to the target.

The running sum comes from counts per (source, size, slot), where the slot
spreads equal sizes over ``SLOTS`` places: no source, however large, is ordered
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.workspace import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
SLOTS = 1024


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` from one row ``source, source_size`` per source.

    The weights go to the sources by code point, null last, repeating. Together
    the targets equal all sizes. A source stops at ``most`` times its size; the
    others share what it leaves by weight. With sources ordered by the level at
    which they stop, the common level is the first that the next one doesn't reach.
    """
    position = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (position % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most
    weighed = sizes.withColumn("weight", weight).withColumn("stops_at", limit / F.col("weight"))
    upwards = Window.orderBy("stops_at", F.asc_nulls_last("source"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    stopped = F.coalesce(F.sum(limit).over(upwards.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(upwards.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) - stopped) / sharing)
    common = F.max(F.when(F.col("level") <= F.col("stops_at"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(common * F.col("weight"), limit).cast("double").alias("target"))


def with_copies(documents: DataFrame, seed: int = 7, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows that have ``doc_id``, ``source`` and ``size``.

    Reruns with one ``seed`` agree. Documents of size 0 count as documents but
    add no words; a source without any words has target 0 and gives no copies.
    Null ids and null sources are values like others. ``doc_id`` should be
    unique: rows that share one may swap their copies. Other columns stay as they
    are; those with the three names above are replaced.
    """
    kept = [c for c in documents.columns if c not in ("source_size", "target", "copies")]
    whole = documents.select("doc_id", "source", "size", F.struct(*kept).alias("document"))
    slotted = whole.withColumn("slot", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLOTS)))
    slots = cut_lineage(slotted.groupBy("source", "size", "slot").agg(F.count("*").alias("n")))
    sizes = slots.groupBy("source", "size").agg(F.sum("n").alias("n"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    before_size = F.sum("n").over(earlier.partitionBy("source").orderBy("size"))
    sizes = sizes.select("source", "size", F.coalesce(before_size, F.lit(0)).alias("before_size"))
    totals = slots.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(totals, weights, most)
    before_slot = F.coalesce(F.sum("n").over(earlier.partitionBy("source", "size").orderBy("slot")), F.lit(0))
    places = slots.select("source", "size", "slot", before_slot.alias("before_slot")).alias("p")
    places = places.join(sizes.alias("s"), F.expr("p.source <=> s.source and p.size = s.size"))
    places = places.join(targets.alias("t"), F.expr("p.source <=> t.source")).select(
        "p.source", "p.size", "p.slot", (F.col("before_size") + F.col("before_slot")).alias("before"), "source_size", "target"
    )
    same = F.expr("d.source <=> p.source and d.size = p.size and d.slot = p.slot")
    placed = slotted.alias("d").join(places.alias("p"), same).select("d.*", "before", "source_size", "target")
    place = F.col("before") + F.row_number().over(Window.partitionBy("source", "size", "slot").orderBy("doc_id"))
    each = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    crossed = F.floor(each * F.col("place") + offset) - F.floor(each * (F.col("place") - 1) + offset)
    return placed.withColumn("place", place).select("document.*", "source_size", "target", crossed.alias("copies"))


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of all sources."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = cut_lineage(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return with_copies(sized).select("doc_id", "size", "source_size", "target", taken, "source", "copies")
