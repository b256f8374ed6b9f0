"""Whiten vectors: project them on their leading components, each scaled to variance 1.

Entries are taken as whole multiples of 1/256, so that sums are exact and a fit
doesn't depend on how rows are dealt over tasks. The covariance comes from
vectors that were centred first, multiplied and summed where they lie; only
matrices as wide as the vectors leave a task. The components are found from the
summed matrix and sent to all tasks for the projection.

Equal vectors count once in the fit, so that copies don't turn the components
towards themselves. Vectors of another length are a space of their own.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.eigen import leading_components
from paylens.workspace import cut_lineage

COMPONENTS = 4
STEP = 256
ROWS = 4096
LARGEST = 2**63 - 1


@dataclass
class Whitening:
    """What the fit learned about the vectors of one length."""

    n: int
    sums: list[int]
    trace: float = 0.0
    values: np.ndarray | None = None
    projection: np.ndarray | None = None
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors less the mean, then projected if the components are known."""
        centred = x - np.array([s / self.n for s in self.sums])
        if self.projection is None:
            return centred
        # Not a matrix product: its rounding depends on a vector's place in the batch, and equal vectors need equal results.
        return np.stack([(centred * component).sum(1) for component in self.projection.T], 1) if self.projection.size else centred @ self.projection

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of ``(n * x - sums) ** 2`` of every vector, exact; null where a long can't hold it."""
        width = int(np.abs(x).max(initial=1)) * max(*map(abs, self.sums), int(np.abs(x).max(initial=1)), 1) * len(self.sums)
        kind = np.int64 if width <= LARGEST else object
        x, sums = x.astype(kind), np.array(self.sums, kind)
        constant = sum(s * s for s in self.sums)
        exact = (self.n * (self.n * int(a) - 2 * int(b)) + constant for a, b in zip((x * x).sum(1), x @ sums))
        return [d if d <= LARGEST else None for d in exact]


def stepped(vectors: DataFrame, step: int = STEP) -> DataFrame:
    """``vec_id, x``: entries times ``step``, rounded down, of all vectors whose entries are finite numbers."""
    finite = "size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    return vectors.where(f"embedding is not null and {finite}").selectExpr("vec_id", f"transform(embedding, c -> floor({step} * double(c))) as x")


def matrices(lists: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(length, places, vectors)`` for each length of vector in a batch, a few thousand rows at a time."""
    lengths = lists.value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        for start in range(0, len(places), ROWS):
            part = places[start : start + ROWS]
            yield length, part, lists.take(pa.array(part)).flatten().to_numpy().reshape(-1, length)


def exact_sums(distinct: DataFrame) -> dict[int, Whitening]:
    """Number and exact sums of the vectors of each length."""

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Halves of 32 bits, so that no sum overflows.
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, x in matrices(batch.column("x")):
                sums = np.array([(x >> 32).sum(0), (x & 0xFFFFFFFF).sum(0), np.full(length, len(x))])
                held[length] = held[length] + sums if length in held else sums
        for length, (high, low, n) in held.items():
            yield pa.RecordBatch.from_pydict({"length": [length] * length, "i": range(length), "high": high, "low": low, "n": n}, schema=schema)

    schema = pa.schema([(name, pa.int64()) for name in ("length", "i", "high", "low", "n")])
    sums = distinct.mapInArrow(partial, "length long, i long, high long, low long, n long").groupBy("length", "i").agg(*(F.sum(c).alias(c) for c in ("high", "low", "n")))
    found: dict[int, Whitening] = {}
    for r in sums.orderBy("length", "i").collect():
        found.setdefault(r["length"], Whitening(r["n"], [])).sums.append((r["high"] << 32) + r["low"])
    return found


def covariances(distinct: DataFrame, fits: dict[int, Whitening]) -> dict[int, np.ndarray]:
    """Covariance, by length, of the vectors as ``fits`` centres and projects them."""

    def products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for length, _, x in matrices(batch.column("x")):
                centred = fits[length].centred(x)
                held[length] = held.get(length, 0) + centred.T @ centred
        for length, matrix in held.items():
            yield pa.RecordBatch.from_pydict({"length": [length] * len(matrix), "i": range(len(matrix)), "row": list(matrix)}, schema=schema)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, first = 0, None
        for batch in batches:
            for k in range(batch.num_rows):
                first = batch.slice(k, 1) if first is None else first
                total = total + batch.column("row")[k].values.to_numpy()
        yield pa.RecordBatch.from_arrays([*first.columns[:2], pa.array([total], pa.list_(pa.float64()))], schema=schema)

    schema = pa.schema([("length", pa.int64()), ("i", pa.int64()), ("row", pa.list_(pa.float64()))])
    form = "length long, i long, row array<double>"
    rows = distinct.mapInArrow(products, form).groupBy("length", "i").applyInArrow(added, form)
    found: dict[int, list] = {}
    for r in sorted(rows.collect(), key=lambda r: (r["length"], r["i"])):
        found.setdefault(r["length"], []).append(r["row"])
    return {length: np.array(m) / fits[length].n for length, m in found.items()}


def learn_whitening(distinct: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Fit every length of vector in ``distinct(x)``, which holds each vector once.

    A component whose variance is rounding error is left out, as it can't be scaled to 1.
    """
    fits = exact_sums(distinct)
    for length, covariance in covariances(distinct, fits).items():
        fit = fits[length]
        values, vectors = leading_components((covariance + covariance.T) / 2, components)
        fit.trace = float(np.trace(covariance))
        real = values > 1e-12 * fit.trace
        fit.values, fit.projection = values[real], vectors[:, real] / np.sqrt(values[real])
    for length, covariance in covariances(distinct, fits).items():
        fits[length].identity_error = float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
    return fits


def whiten(vectors: DataFrame, components: int = COMPONENTS, step: int = STEP) -> DataFrame:
    """One row per usable row of ``vectors(vec_id, embedding)`` and component, the largest first.

    ``n`` distinct vectors were fitted. ``deviation`` is the sum over all entries
    of ``(n * x - sum of x) ** 2``, exact, null where it exceeds a long.
    ``whitened`` is the vector's place along the component in standard
    deviations, ``explained`` the component's share of the variance.
    ``identity_error`` tells how far the covariance of the whitened vectors is
    from the identity, at most.

    Vectors that are null or empty, or have a null, infinite or NaN entry, are left
    out. Repeated rows give repeated results. Where vectors vary in fewer
    directions than ``components``, there are fewer; a single vector has none.
    """
    rows = cut_lineage(stepped(vectors, step))
    distinct = cut_lineage(rows.select("x").distinct())
    fits = learn_whitening(distinct, components)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, places, x in matrices(batch.column("x")):
                fit = fits[length]
                k = len(fit.values)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(places, k))),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(k * len(x), fit.n)),
                    "deviation": pa.array([d for d in fit.deviations(x) for _ in range(k)], pa.int64()),
                    "whitened": pa.array(fit.centred(x).ravel()),
                    "explained": pa.array(np.tile(fit.values / fit.trace if k else fit.values, len(x))),
                    "identity_error": pa.array(np.full(k * len(x), fit.identity_error)),
                })

    return rows.mapInArrow(project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def corpus_whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their four leading components."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
