"""Prefix trie of conversations, by collapsing whole sequences first.

Conversations that begin with the same turns can share the work spent on that
beginning. The trie has a node for every distinct beginning and tells how many
conversations go through it and what sharing it saves.

1. Every turn becomes a digest before anything is shuffled; a beginning is known
   by the combined digests of its turns and their places.
2. Identical conversations collapse into one sequence with a weight and a list
   of those that end there. From here on copies cost nothing.
3. Sequences that are a proper beginning of another one are dropped by an
   anti-join; those left are the leaves.
4. Beginnings are aggregated over the weighted sequences. Each node belongs to
   the sequence with the smallest id through it. A sequence owns the last part
   of its path, so sums over a subtree are sums over sequences, without
   walking the trie level by level.

Digests have 128 bits; the odds that two beginnings are taken for one are below
one in 10^15 for a trillion turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.skew import join_by_weight
from paylens.workspace import cut_lineage

NODE = ["depth", "mark_a", "mark_b"]
LIST_BITS = 12


def beginnings(turns: DataFrame) -> DataFrame:
    """One row per turn: the beginning that ends with it, its bytes, those before it, and the conversation's totals."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digests = turns.select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, 16).alias("start"), F.octet_length(text).cast("long").alias("bytes"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
    )
    conversation = Window.partitionBy("conv_id")
    order = conversation.orderBy(F.asc_nulls_first("turn"), "role", "start", "a", "b")
    so_far, whole = order.rowsBetween(Window.unboundedPreceding, Window.currentRow), conversation.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = digests.withColumn("depth", F.row_number().over(order).cast("long"))
    return placed.select(
        "conv_id", "depth", F.bit_xor(F.xxhash64("a", "depth")).over(so_far).alias("mark_a"), F.bit_xor(F.xxhash64("depth", "b")).over(so_far).alias("mark_b"),
        "bytes", (F.sum("bytes").over(so_far) - F.col("bytes")).alias("before"), F.sum("bytes").over(whole).alias("total"), F.count("*").over(whole).alias("turns"),
    )


def end_lists(ends: DataFrame) -> DataFrame:
    """Per sequence, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are joined in runs of neighbouring numbers, 4,096 at most, and the runs
    are hashed one after the other, so no list is ever held as a whole.
    """

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for *node, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if node == last:
                    digest.update(b"," + ids.encode())
                else:
                    if last is not None:
                        done.append((*last, digest.hexdigest()))
                    last, digest = node, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in done], schema=schema)
        if last is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*last, digest.hexdigest())))], schema=schema)

    names = [*NODE, "ends_sha256"]
    schema = pa.schema([*((n, pa.int64()) for n in NODE), ("ends_sha256", pa.string())])
    runs = ends.groupBy(*NODE, F.shiftright("conv_id", LIST_BITS).alias("run")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ordered = runs.repartition(*NODE).sortWithinPartitions(*NODE, "run").select(*NODE, "ids")
    return ordered.mapInArrow(hashed, "depth long, mark_a long, mark_b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    ``conv_id, depth`` name the node: the smallest conversation that begins so,
    and the number of turns. ``parent_conv_id`` is the parent's ``conv_id``, null
    for the root, which has depth 0. ``n_convs`` conversations begin so,
    ``n_children`` nodes follow directly and ``n_leaves`` nodes of the subtree have
    no children. ``saved_tokens`` sums, over the subtree, the UTF-8 bytes of each
    node's last text times the conversations that needn't repeat it.
    ``ends_sha256`` is the digest of the list of conversations that end there.

    Turns are ordered by ``turn``, null first, then role and text. A null role or
    text counts as empty. Ids in ``conversations(conv_id)`` that have no turns are
    conversations of length 0. Rows without ``conv_id`` and other columns are
    ignored. No conversations give no rows.
    """
    placed = cut_lineage(beginnings(turns.where("conv_id is not null")))
    ends = placed.where("depth = turns").select("conv_id", *NODE, "total")
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.selectExpr("conv_id", "0L as depth", "0L as mark_a", "0L as mark_b", "0L as total"))
    ends = cut_lineage(ends)

    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("first"), F.count("*").alias("weight"), F.max("total").alias("total"))
    sequences = cut_lineage(sequences)
    inside = placed.join(sequences.select(F.col("first").alias("conv_id")), "conv_id", "left_semi").select(F.col("conv_id").alias("first"), *NODE, "bytes", "before")
    roots = sequences.selectExpr("first", "0L as depth", "0L as mark_a", "0L as mark_b", "0L as bytes", "0L as before")
    paths = cut_lineage(inside.unionByName(roots))

    owners = paths.groupBy(*NODE).agg(F.min("first").alias("conv_id"), F.count("*").alias("through"))
    paths = cut_lineage(join_by_weight(paths, owners, NODE, "through").drop("through"))
    ends_of = sequences.select("first", F.col("depth").alias("turns"), "mark_a", "mark_b", "weight", "total")
    continued = paths.join(ends_of.select("first", "turns"), "first").where("depth < turns").select(*NODE).distinct()
    leaves = sequences.join(continued, NODE, "left_anti").select("first", F.lit(1).alias("leaf"))

    owned, shared = F.col("conv_id") == F.col("first"), F.col("conv_id") < F.col("first")
    parts = paths.groupBy("first").agg(
        F.count_if(shared).alias("shared"), F.max_by(F.when(shared, F.col("conv_id")), F.when(shared, F.col("depth"))).alias("branched_from"),
        F.coalesce(F.sum(F.when(owned, F.col("bytes"))), F.lit(0)).alias("own_bytes"), F.count("*").alias("nodes"),
    )
    parts = parts.join(ends_of.drop("mark_a", "mark_b"), "first").join(leaves, "first", "left").fillna(0, ["leaf"])
    onward = F.col("total") - F.col("before")
    parent = F.when(F.col("shared") < F.col("depth"), F.col("first")).otherwise(F.col("branched_from"))
    nodes = join_by_weight(paths, parts, ["first"], "nodes").groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.max(F.when(owned & (F.col("depth") > 0), parent)).alias("parent_conv_id"),
        F.sum("weight").alias("n_convs"),
        F.count_if((F.col("shared") <= F.col("depth") + 1) & (F.col("depth") < F.col("turns"))).alias("n_children"),
        F.sum("leaf").cast("long").alias("n_leaves"),
        (F.sum(F.col("weight") * onward) - F.sum(F.least("own_bytes", onward))).alias("saved_tokens"),
    )
    listed = nodes.join(end_lists(ends), NODE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
    return listed.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
