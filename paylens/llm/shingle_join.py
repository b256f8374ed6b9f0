"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is exact and never lists the pairs of a group of copies:

1. Documents with equal sets collapse into one set.
2. A set whose shingles mostly occur nowhere else cannot link. That is decided
   on the part of each set that is smallest in hash order, so a third of all
   shingles is shuffled, once, with partial aggregation.
3. The other sets order their shared shingles rarest first. Linked sets must
   meet within a short prefix of that order; sets of one size with identical
   prefixes form a group.
4. Within each prefix shingle the most typical group is compared with the others. Sets
   linked by this are one component already, so only pairs between different
   components remain to be compared, and few survive the size bound.
5. Members of surviving group pairs are verified on their whole sets.

Shingles are 64-bit hashes; the odds that a pair is misjudged by a collision
are below one in 10^12.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.arrays import SMALL_BYTES, offsets_of, pieces, split_words
from paylens.llm.components import smallest_reachable
from paylens.workspace import cut_lineage

WORDS = 5
PERCENT = 80
BROADCAST_IDS = 1_000_000
MIXER = np.uint64(0x9E3779B97F4A7C15)
SHORT = np.uint64(0xFFFFFFFFFFFF0000)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle has is one shingle; a text without words has none.
    """
    ends, codes, vocabulary = split_words(pc.ascii_lower(texts))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))[codes]
    count = max(0, len(hashes) - words + 1)
    rolled = np.zeros(count, np.uint64)
    for i in range(words):
        rolled = rolled * MIXER + hashes[i : i + count]
    rolled = (rolled ^ (rolled >> np.uint64(32))) * MIXER
    sets = []
    for start, end in zip(ends[:-1], ends[1:]):
        if end - start >= words:
            sets.append(np.unique(rolled[start : end - words + 1]))
        elif end > start:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())], np.uint64))
        else:
            sets.append(rolled[:0])
    return sets


def least_shared(size: int, percent: int) -> int:
    """Shingles that a set of ``size`` has in common with any set it links with, at least."""
    return (percent * size + 99) // 100


def sampled_and_needed(size: int, percent: int) -> tuple[int, int]:
    """How many shingles, smallest hashes first, tell whether a set can link, and how many of them must be shared.

    Linked sets have ``least_shared`` shingles in common. The first tenth of
    those lie within the first ``size - least_shared + size / 10`` of either set.
    """
    least = least_shared(size, percent)
    return size - least + (size + 9) // 10, (least + 9) // 10


def _map_sets(documents: DataFrame, words: int, schema: str, rows) -> DataFrame:
    """Apply ``rows(doc_ids, sets, set_ids) -> columns`` to the shingle sets of all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in pieces(batch, SMALL_BYTES):
                sets = shingle_sets(texts, words)
                ids = np.fromiter((xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets), np.uint64, len(sets)).view(np.int64)
                yield pa.RecordBatch.from_pydict(rows(part.column("doc_id"), sets, ids))

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def document_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Size and identity of every document's shingle set."""

    def rows(doc_ids, sets, ids):
        sizes = np.array([len(s) for s in sets], np.int64)
        sampled, needed = sampled_and_needed(sizes, percent)
        return {"doc_id": doc_ids, "set_id": ids, "n_shingles": sizes, "sampled": sampled, "needed": needed}

    return _map_sets(documents, words, "doc_id long, set_id long, n_shingles long, sampled long, needed long", rows)


def unshared_shingles(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``set_id, unshared``: how many sampled shingles of a set occur in no other set.

    48 bits of a hash do here: a chance match only lets a set through to the exact steps.
    """

    def rows(doc_ids, sets, ids):
        samples = [s[: sampled_and_needed(len(s), percent)[0]] for s in sets]
        return {"shingle": (np.concatenate(samples) & SHORT).view(np.int64), "set_id": np.repeat(ids, [len(s) for s in samples])}

    sampled = _map_sets(documents, words, "shingle long, set_id long", rows)
    owners = sampled.groupBy("shingle").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
    return owners.where("set_id = other").groupBy("set_id").agg(F.count("*").alias("unshared"))


def whole_sets(documents: DataFrame, words: int) -> DataFrame:
    """``set_id, size, shingles`` of every document, all shingles in one array."""

    def rows(doc_ids, sets, ids):
        ends = pa.array(offsets_of([len(s) for s in sets]).astype(np.int32))
        shingles = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets).view(np.int64)))
        return {"set_id": ids, "size": np.array([len(s) for s in sets], np.int64), "shingles": shingles}

    return _map_sets(documents, words, "set_id long, size long, shingles array<long>", rows)


def prefix_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id, size, shared, prefix, group_id``: the prefix of every set that can link, and its group.

    ``shared`` counts the shingles that other sets have too. ``prefix`` lists
    the rarest of them, as many as linked sets need to meet in one; sets with
    equal size and prefix have the smallest of their ids as ``group_id``.
    """
    spread = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    counts = spread.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    of_set = Window.partitionBy("set_id")
    ordered = spread.join(counts, "shingle").select(
        "set_id", "size", "shingle", F.count("*").over(of_set).alias("shared"),
        (F.row_number().over(of_set.orderBy("df", "shingle")) - 1).alias("place"),
    ).where(f"100 * (shared - place) >= {percent} * size")
    prefixes = ordered.groupBy("set_id", "size", "shared").agg(F.sort_array(F.collect_list(F.struct("place", "shingle"))).alias("prefix"))
    prefixes = cut_lineage(prefixes)
    groups = prefixes.groupBy("size", "prefix").agg(F.min("set_id").alias("group_id"))
    return cut_lineage(prefixes.join(groups, ["size", "prefix"]))


def can_link(a: str, b: str, percent: int) -> str:
    """Whether two postings of a shingle leave room for enough common shingles.

    At the first shingle that two prefixes share, nothing before it is common.
    """
    room = f"least({a}.shared - {a}.place, {b}.shared - {b}.place)"
    return f"{100 + percent} * {room} >= {percent} * ({a}.size + {b}.size)"


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets reach the similarity."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("shingles").alias(f"in_{side}")), side)
    common = F.size(F.array_intersect("in_a", "in_b"))
    return pairs.where(100 * common >= percent * (F.size("in_a") + F.size("in_b") - common)).select("a", "b")


def linked_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``id, component_id`` of the sets that link with another (see :func:`smallest_reachable`)."""
    members = prefix_groups(sets, percent)
    groups = members.where("set_id = group_id").select("group_id", "size", "shared", F.inline("prefix"))
    typical = F.struct((F.col("shared") / F.col("size")).alias("share"), "group_id", "size", "shared", "place")
    hubs = groups.groupBy("shingle").agg(F.max(typical).alias("hub")).select("shingle", "hub.*")
    to_hub = groups.alias("x").join(hubs.alias("y"), "shingle").where(F.expr("x.group_id <> y.group_id and " + can_link("x", "y", percent)))
    to_hub = to_hub.select(F.col("x.group_id").alias("a"), F.col("y.group_id").alias("b"))
    to_first = members.where("set_id <> group_id").select(F.col("set_id").alias("a"), F.col("group_id").alias("b"))
    first_links = cut_lineage(verified(to_hub.union(to_first).distinct(), sets, percent))
    component = smallest_reachable(first_links)

    members = members.join(component.withColumnRenamed("id", "set_id"), "set_id", "left")
    members = cut_lineage(members.withColumn("component_id", F.coalesce("component_id", "set_id")))
    spans = members.groupBy("group_id").agg(F.min("component_id").alias("low"), F.max("component_id").alias("high"), F.max("shared").alias("shared"))
    postings = groups.drop("shared").join(spans, "group_id")
    smallest = postings.groupBy("shingle").agg(F.min("size").alias("smallest"))
    postings = postings.join(smallest, "shingle").where((100 + percent) * (F.col("shared") - F.col("place")) >= percent * (F.col("size") + F.col("smallest")))
    mixed = postings.groupBy("shingle").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high")
    postings = cut_lineage(postings.join(mixed.select("shingle"), "shingle"))
    apart = "(x.low <> y.low or x.low <> x.high or y.low <> y.high)"
    group_pairs = postings.alias("x").join(postings.alias("y"), F.expr(f"x.shingle = y.shingle and x.group_id <= y.group_id and {apart} and " + can_link("x", "y", percent)))
    group_pairs = group_pairs.select(F.col("x.group_id").alias("ga"), F.col("y.group_id").alias("gb")).distinct()
    for side in "ab":
        own = members.select(F.col("group_id").alias(f"g{side}"), F.col("set_id").alias(side), F.col("component_id").alias(f"c{side}"))
        group_pairs = group_pairs.join(own, f"g{side}")
    pairs = group_pairs.where("ca <> cb").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    late_links = cut_lineage(verified(pairs, sets, percent))
    if late_links.isEmpty():
        return component
    return smallest_reachable(component.select(F.col("id").alias("a"), F.col("component_id").alias("b")).union(late_links))


def linkable_sets(documents: DataFrame, slim: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """The whole sets of the documents that share enough of their sample with others.

    Their ids are broadcast while they number no more than ``BROADCAST_IDS``
    (some 20 MB); beyond that both sides are shuffled. Only texts of ids that
    occur more than once are compared to drop repeated rows.
    """
    unshared = unshared_shingles(documents, words, percent)
    linkable = sets.join(unshared, "set_id", "left").where(F.col("sampled") - F.coalesce("unshared", F.lit(0)) >= F.col("needed"))
    ids = linkable.select("doc_id").distinct()
    repeated = slim.groupBy("doc_id").agg((F.count("*") > 1).alias("again"))
    ids = cut_lineage(ids.join(repeated, "doc_id"))
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = documents.select("doc_id", "text").join(ids, "doc_id")
    once = texts.where("not again").select("doc_id", "text").unionByName(texts.where("again").select("doc_id", "text").distinct())
    return cut_lineage(whole_sets(once, words))


def near_duplicates(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the row's own
    included. Texts that are null, empty or without words link with nothing.
    Repeated rows give repeated results; other columns are ignored.
    """
    slim = cut_lineage(document_sets(documents, words, percent))
    filled = slim.where("n_shingles > 0")
    sets = filled.groupBy("set_id", "sampled", "needed").agg(F.min("doc_id").alias("doc_id"))
    component = linked_sets(linkable_sets(documents, slim, sets, words, percent), percent)

    placed = sets.join(component.withColumnRenamed("id", "set_id"), "set_id", "left")
    placed = placed.select("set_id", "doc_id", F.coalesce("component_id", "set_id").alias("component"))
    first = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = filled.join(placed.join(first, "component").select("set_id", "component_id"), "set_id")
    alone = slim.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return named.select("doc_id", "n_shingles", "component_id").union(alone.select("doc_id", "n_shingles", "component_id"))


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, to keep one document of each."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
