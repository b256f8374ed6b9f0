"""Near-duplicate vectors through an inverted multi-index.

Two small codebooks, one for each half of the vectors, form a product grid.
Every vector is listed in its own cell and looks for neighbours in the cells
nearest to it, visited in order of the summed distances of both halves. How
many it visits is learned: enough to find the wanted share of vectors placed
just at the similarity limit. Every candidate is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.components import smallest_reachable
from paylens.workspace import cut_lineage

COSINE = 0.95
RECALL = 0.99
SAMPLE = 4096
LEAST_TRIALS = 1000
BLOCK = 2048
CELL_ROWS = 64


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1)


def codebook(x: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``x`` by k-means; ends when no vector changes its centre."""
    centres = x[rng.choice(len(x), min(size, len(x)), replace=False)]
    before = None
    while True:
        own = squared_distances(x, centres).argmin(1)
        if before is not None and (own == before).all():
            return centres
        before = own
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        counts = np.bincount(own, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)


class MultiIndex:
    """The product grid of two codebooks and the order in which cells are visited."""

    def __init__(self, sample: np.ndarray, size: int, cosine: float, recall: float, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.half = sample.shape[1] // 2
        self.books = codebook(sample[:, : self.half], size, rng), codebook(sample[:, self.half :], size, rng)
        sample = np.tile(sample, (-(-LEAST_TRIALS // len(sample)), 1))
        away = rng.normal(size=sample.shape)
        away -= (away * sample).sum(1)[:, None] * sample
        away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
        neighbours = cosine * sample + np.sqrt(1 - cosine**2) * away
        first, second = self.distances(sample)
        a, b = (d.argmin(1) for d in self.distances(neighbours))
        rows = np.arange(len(sample))
        reach = first[rows, a] + second[rows, b]
        nearer = np.array([(f[:, None] + s[None, :] < r).sum() for f, s, r in zip(first, second, reach)])
        self.visits = int(np.quantile(nearer, recall, method="higher")) + 1

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return squared_distances(x[:, : self.half], self.books[0]), squared_distances(x[:, self.half :], self.books[1])

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The ``visits`` nearest cells of every vector, its own first.

        The k-th nearest cell lies among the k nearest centres of either half
        whose places multiply to k at most, so only those sums are compared.
        """
        first, second = self.distances(x)
        k = min(self.visits, first.shape[1] * second.shape[1])
        by_first, by_second = np.argsort(first, 1, kind="stable"), np.argsort(second, 1, kind="stable")
        i, j = np.array([(i, j) for i in range(min(k, first.shape[1])) for j in range(min(k // (i + 1), second.shape[1]))]).T
        sums = np.take_along_axis(first, by_first, 1)[:, i] + np.take_along_axis(second, by_second, 1)[:, j]
        nearest = np.argsort(sums, 1, kind="stable")[:, :k]
        return by_first[np.arange(len(x))[:, None], i[nearest]] * second.shape[1] + by_second[np.arange(len(x))[:, None], j[nearest]]


def unit_vectors(lists: pa.Array) -> np.ndarray:
    """One row of length 1 per vector, in double precision."""
    x = lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True, initial=0)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spanning_links(near: np.ndarray, seekers: np.ndarray, listed: np.ndarray) -> set[tuple[int, int]]:
    """Links that connect what ``near`` (seekers by listed) connects, as few as there are vectors."""
    label, other = seekers.copy(), listed.copy()
    largest = np.iinfo(np.int64).max
    while True:
        found = np.minimum(other, np.where(near, label[:, None], largest).min(0, initial=largest))
        new = np.minimum(label, np.where(near, found[None, :], largest).min(1, initial=largest))
        if (new == label).all() and (found == other).all():
            return {(int(a), int(b)) for a, b in zip(np.r_[seekers, listed], np.r_[label, other]) if a != b}
        label, other = new, found


def found_from_here(near: np.ndarray, own_cells: np.ndarray, visited: np.ndarray) -> np.ndarray:
    """The links in ``near`` (seekers by listed) that the listed vector doesn't find by its own search.

    ``own_cells`` are the seekers' cells, ``visited`` the cells that each listed vector visits.
    """
    cells, at = np.unique(own_cells, return_inverse=True)
    seen = np.array([(visited == cell).any(1) for cell in cells]).reshape(len(cells), len(visited))
    return near & ~seen[at]


def vector_links(vectors: DataFrame, cosine: float = COSINE, recall: float = RECALL, sample: int = SAMPLE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other vectors found with at least ``cosine``, equal
    ones included, whichever of the two found the other; ``component_id`` is the
    smallest ``vec_id`` reachable by links. A vector that is null, empty or zero,
    or has a null, infinite or NaN component, links with nothing. Vectors link
    with others of their length; each length has an index of its own. The
    codebooks are fitted on at most ``sample`` vectors; all are indexed and all
    look for neighbours. Repeated rows link with each other.
    """
    usable = "embedding is not null and exists(embedding, x -> x <> 0) and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    fit = vectors.select("vec_id", "embedding", F.expr(f"coalesce({usable}, false)").alias("usable"))
    distinct = fit.where("usable").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct = cut_lineage(distinct)
    linked = fit.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    for size in distinct.groupBy(F.size("embedding").alias("length")).count().orderBy("length").collect():
        known = links_of_length(distinct.where(F.size("embedding") == size["length"]), size["count"], cosine, recall, sample)
        linked = linked.unionByName(fit.where("usable").join(known, "embedding").select("vec_id", "n_links", "component_id"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def links_of_length(distinct: DataFrame, total: int, cosine: float, recall: float, sample: int) -> DataFrame:
    """``embedding, n_links, component_id`` of ``total`` distinct usable vectors of one length."""
    drawn = distinct.orderBy(F.xxhash64("id"), "id").limit(sample).select("embedding").toArrow()
    grid = int(np.clip(np.sqrt(total / CELL_ROWS), 2, 512))
    index = MultiIndex(unit_vectors(drawn.column("embedding").combine_chunks()), grid, cosine, recall)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000)
                cells = index.cells(unit_vectors(rows.column("embedding")))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(list(cells.astype(np.int64)), pa.list_(pa.int64()))], names=["embedding", "id", "copies", "cells"])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        seeks = table.column("seeks").to_numpy()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        if seeks.all() or not seeks.any():
            return pa.table({name: pa.array([], pa.int64()) for name in "abn"})
        x = unit_vectors(table.column("embedding").combine_chunks())
        near = x[seeks] @ x[~seeks].T >= cosine
        near &= ids[seeks][:, None] != ids[~seeks][None, :]
        links = np.array(sorted(spanning_links(near, ids[seeks], ids[~seeks])), np.int64).reshape(-1, 2)
        cells = table.column("cells").combine_chunks()
        own, visited = (cells.filter(pa.array(rows)).flatten().to_numpy() for rows in (seeks, ~seeks))
        unseen = found_from_here(near, own, visited.reshape((~seeks).sum(), -1))
        found = np.r_[near @ copies[~seeks], copies[seeks] @ unseen]
        some, who = found > 0, np.r_[ids[seeks], ids[~seeks]]
        return pa.table({
            "a": pa.array(np.r_[who[some], links[:, 0]]),
            "b": pa.array(np.r_[who[some], links[:, 1]]),
            "n": pa.array(np.r_[found[some], np.zeros(len(links), np.int64)]),
        })

    placed = cut_lineage(distinct.select("embedding", "id", "copies").mapInArrow(place, "embedding array<float>, id long, copies long, cells array<long>"))
    listed = placed.select("id", "copies", "embedding", "cells", F.col("cells")[0].alias("cell"))
    seeking = placed.select("id", "copies", "embedding", F.slice("cells", 1, 1).alias("own"), F.explode("cells").alias("cell")).withColumnRenamed("own", "cells")
    blocks = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    split = blocks(listed, "listed_in").join(blocks(seeking, "seeking_in"), "cell")
    spread = lambda rows, own, other, seeks: rows.join(split, "cell").select(
        "cell", F.pmod(F.xxhash64("id"), own).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other), "id", "copies", "embedding", "cells", F.lit(seeks).alias("seeks")
    )
    both = spread(listed, "listed_in", "seeking_in", False).unionByName(spread(seeking, "seeking_in", "listed_in", True))
    found = cut_lineage(both.groupBy("cell", "listed_in", "seeking_in").applyInArrow(compare, "a long, b long, n long"))
    counts = found.where("a = b").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    component = smallest_reachable(found.where("a <> b").select("a", "b").distinct())
    return distinct.join(counts, "id", "left").join(component, "id", "left").select(
        "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def corpus_vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, to keep one vector of each."""
    return vector_links(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
