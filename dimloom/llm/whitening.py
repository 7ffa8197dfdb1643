"""Whiten embeddings: centre them, turn them to their leading components and scale those to unit variance.

Entries are first put on a grid of whole numbers, so sums and deviations are
exact. Tasks add up sums and centred products; what reaches the driver is one
row per dimension and one per pair of dimensions, however many vectors there
are. There the covariance is reduced to tridiagonal form, its largest eigenvalues
are found by bisection and their vectors by inverse iteration.

A vector counts if it has as many entries as most vectors have, and none that is
null, not finite or beyond ``LARGEST_ENTRY``. All others are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimloom.sources.tables import scan_table

GRID = 1024
GRID_OFFSET = 100_000
#: Sums over a batch of vectors with such entries still fit 64 bits.
LARGEST_ENTRY = 2.0**38
COMPONENTS = 8
#: Eigenvalues closer than this share of the largest one get their vectors made orthogonal step by step.
CLUSTER = 1e-3


def grid_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a batch, by size: their rows, and their entries on the grid."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts = column.offsets.to_numpy()[:-1]
    entries = column.values.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        matrix = entries[starts[rows][:, None] + np.arange(size)]
        usable = (np.abs(matrix) <= LARGEST_ENTRY).all(axis=1)
        if usable.any():
            yield rows[usable], np.floor(matrix[usable] * GRID).astype(np.int64) + GRID_OFFSET


def householder(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A symmetric ``matrix`` as tridiagonal ``t`` and orthogonal ``q`` with matrix = q t qᵀ."""
    t, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(t) - 2):
        v = t[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            t[k + 1 :] -= 2 * np.outer(v, v @ t[k + 1 :])
            t[:, k + 1 :] -= 2 * np.outer(t[:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(np.diag(t)) + np.diag(np.diag(t, -1), -1) + np.diag(np.diag(t, -1), 1), q


def smaller_eigenvalues(t: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues of tridiagonal ``t`` lie below each of ``bounds``: the negative terms of its Sturm sequence."""
    least = np.finfo(float).tiny
    squares = np.append(0.0, np.diag(t, -1) ** 2)
    below, term = np.zeros(len(bounds), dtype=int), np.ones(len(bounds))
    for value, square in zip(np.diag(t), squares, strict=True):
        with np.errstate(over="ignore"):  # an infinite term has the right sign
            term = value - bounds - square / term
        term = np.where(np.abs(term) < least, -least, term)
        below += term < 0
    return below


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    t, q = householder(matrix)
    radius = np.abs(t).sum(axis=1).max()
    if not radius:
        return np.zeros(k), q[:, :k]
    low, high = np.full(k, -radius), np.full(k, np.nextafter(radius, np.inf) * (1 + 1e-12))
    rank = len(t) - np.arange(k)
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            break
        above = smaller_eigenvalues(t, middle) >= rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    values, vectors, random = low, np.zeros((len(t), k)), np.random.default_rng(5)
    step = np.finfo(float).eps * radius
    for i in range(k):
        near = vectors[:, [j for j in range(i) if values[j] - values[i] <= CLUSTER * radius]]
        vector = random.standard_normal(len(t))
        for _ in range(5):
            # The shift is off by a few roundings, so the system can be solved; equal eigenvalues get different shifts.
            vector = np.linalg.solve(t - (values[i] + (2 + i) * step) * np.eye(len(t)), vector / np.linalg.norm(vector))
            for _ in range(2):
                vector -= near @ (near.T @ vector)
        vectors[:, i] = vector / np.linalg.norm(vector)
    return values, q @ vectors


@dataclass
class Whitening:
    """What ``fit_whitening`` learned: ``components`` are columns, scaled so that projections have unit variance."""

    n: int
    sums: list[int]
    trace: float
    eigenvalues: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Grid vectors without their mean; the whole part is taken off first, so nothing is lost to rounding."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], dtype=np.int64).T
        return (vectors - whole) - rest / self.n

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """For each vector the exact sum of (n x - S)² over its dimensions."""
        whole, rest = np.array([divmod(s, self.n) for s in self.sums], dtype=np.int64).T
        apart = vectors - whole
        widest = int(np.abs(apart).max()) + 1
        if widest * max(widest, self.n) * len(whole) >= 1 << 63:
            apart, rest = apart.astype(object), rest.astype(object)
        squares, crossed = (apart * apart).sum(axis=1).tolist(), (apart * rest).sum(axis=1).tolist()
        fixed = sum(r * r for r in rest.tolist())
        return [self.n * self.n * s - 2 * self.n * c + fixed for s, c in zip(squares, crossed, strict=True)]


def _products(vectors: DataFrame, size: int, features: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of f fᵀ over all vectors, for the ``features`` f of each."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for _, found in grid_vectors(batch.column(0)):
                if found.shape[1] == size:
                    rows = features(found)
                    total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.mapInArrow(multiply, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    values = cells.sort_values("cell")["value"].to_numpy()
    side = int(len(values) ** 0.5)
    return values.reshape(side, side)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all ``vectors`` (one array column); None if there is no usable one.

    Directions without variance give no component, so there can be fewer than asked for.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in grid_vectors(batch.column(0)):
                size = found.shape[1]
                yield pa.record_batch([pa.array([size]), pa.array([len(found)]), pa.array([found.sum(axis=0).tolist()], type=pa.list_(pa.int64()))], names=["size", "n", "sums"])

    sums = vectors.mapInArrow(add, "size long, n long, sums array<long>")
    common = sums.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common
    each = sums.where(F.col("size") == size).select(F.posexplode("sums").alias("dimension", "value"))
    totals = each.groupBy("dimension").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("dimension").collect()
    model = Whitening(n, [int(row["value"]) for row in totals], 0.0, np.zeros(0), np.zeros((size, 0)))

    covariance = _products(vectors, size, model.centred) / n
    model.trace = float(np.trace(covariance))
    values, directions = leading_eigenvectors(covariance, min(components, size))
    real = values > 100 * size * np.finfo(float).eps * max(values[0], 0.0)
    model.eigenvalues, model.components = values[real], directions[:, real] / np.sqrt(values[real])
    if real.any():
        measured = _products(vectors, size, lambda found: np.column_stack([model.centred(found) @ model.components, np.ones(len(found))])) / n
        mean = measured[-1, :-1]
        model.identity_error = float(np.abs(measured[:-1, :-1] - np.outer(mean, mean) - np.eye(len(mean))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Project ``vectors`` (vec_id, embedding): vec_id, deviation and ``whitened``, an array with a value for each component.

    Rows that don't count are left out, repeated rows all stay, and a null vec_id stays null.
    """

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, found in grid_vectors(batch.column(1)):
                if found.shape[1] == len(model.sums):
                    values = model.centred(found) @ model.components
                    offsets = pa.array(np.arange(len(values) + 1) * values.shape[1], type=pa.int32())
                    yield pa.record_batch(
                        [batch.column(0).take(pa.array(rows)), pa.array(model.deviations(found), type=pa.decimal128(38, 0)), pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))],
                        names=["vec_id", "deviation", "whitened"],
                    )

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(project, "vec_id long, deviation decimal(38,0), whitened array<double>")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each usable vector of the embeddings table and component, with the variance that the component explains.

    A deviation that doesn't fit a long is null; that takes millions of vectors.
    """
    vectors = scan_table(spark, folder, "embeddings")
    model = fit_whitening(vectors.select("embedding"))
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*[F.lit(float(e / model.trace)) for e in model.eigenvalues]) if len(model.eigenvalues) else F.array().cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").try_cast("long").alias("deviation"),
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
