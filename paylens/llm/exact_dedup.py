"""Exact duplicates by two passes over a Bloom filter, in DataFrame functions only.

The first pass marks each text's digest in a filter and keeps the places that
were marked more than once. The second pass looks every digest up there: a text
whose places were all marked again may be a repeat, the others are certainly
unique. Only possible repeats are shuffled and compared; the rest pass straight
through. Whole texts never leave the task that reads them.

The filter is split into blocks of 32,768 places, one bitmap each, and all
places of a digest lie in one block, so a look-up is one join. It has
``PLACES_PER_ROW`` places for each row up to ``MOST_BLOCKS`` blocks, which bounds
what is broadcast at 128 MB. In tables with more rows than that serves, it lets
more unique digests through to the comparison, and never loses a repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.skew import join_by_weight
from paylens.workspace import cut_lineage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PLACES = 1 << 15
PLACES_PER_ROW = 8
MOST_BLOCKS = 1 << 15


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256))


def with_places(digests: DataFrame, blocks: int) -> DataFrame:
    """Add the filter's ``block`` and the two ``places`` in it that stand for ``digest``."""
    mixed = F.xxhash64("digest")
    places = F.array(F.shiftrightunsigned(mixed, 49), F.shiftrightunsigned(mixed, 34).bitwiseAND(F.lit(PLACES - 1)))
    return digests.withColumns({"block": F.pmod(mixed.bitwiseAND(F.lit((1 << 34) - 1)), F.lit(blocks)), "places": places})


def marked_again(placed: DataFrame) -> DataFrame:
    """``block, again``: per block, a bitmap of the places that were marked more than once."""
    marks = placed.select("block", F.explode("places").alias("place")).groupBy("block", "place").count()
    return marks.where("count > 1").repartition("block").groupBy("block").agg(F.bitmap_construct_agg("place").alias("again"))


def is_marked(bitmap: str, place: str) -> str:
    """SQL for whether a place's bit is set in a bitmap."""
    return f"getbit(int(conv(hex(substr({bitmap}, int({place} div 8) + 1, 1)), 16, 10)), int({place} % 8)) = 1"


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, digest`` for every row of ``documents(doc_id, text)``.

    Texts are equal when they differ in nothing but the length and kind of their
    runs of ASCII white space; null equals empty. ``keep_id`` is the smallest
    ``doc_id`` among equal texts, null only if none has one. ``kept`` is true for
    exactly one row of each group, also where rows share a ``doc_id`` or have
    none. Other columns are ignored.
    """
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), text_digest(F.col("text")).alias("digest"))
    rows = cut_lineage(rows)
    blocks = min(MOST_BLOCKS, rows.count() * PLACES_PER_ROW // PLACES + 1)
    placed = with_places(rows, blocks)
    looked_up = placed.join(F.broadcast(marked_again(placed)), "block", "left")
    maybe = F.expr(f"coalesce(forall(places, p -> {is_marked('again', 'p')}), false)").alias("maybe")
    looked_up = cut_lineage(looked_up.select("doc_id", "row", "digest", maybe))
    possible = looked_up.where("maybe").drop("maybe")
    groups = possible.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"),
        F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("keep_row"),
        F.count("*").alias("group_size"),
    )
    compared = join_by_weight(possible, groups, ["digest"], "group_size")
    compared = compared.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest")
    unique = looked_up.where("not maybe").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "digest")
    return compared.unionByName(unique)


def corpus_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its equals, and the digest they share."""
    found = exact_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")
