"""Whitening of embeddings by their leading principal components, found by Jacobi-Davidson.

The covariance matrix is never formed. Each step needs its product with a few directions, which
one pass over the vectors gives: every partition centres its vectors, projects them and adds up.
The search space grows by the solutions of the projected correction equations, solved roughly by
MINRES, and pairs are locked as soon as their residual is down to rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fathom.llm.vectors import matrix, valid_vectors
from fathom.sources.storage import new_run_dir, write_table
from fathom.sources.tables import table_path

STEPS_PER_UNIT = 256
#: Vectors that are multiplied at once.
BLOCK_ROWS = 4096
EPS = np.finfo(float).eps


def orthonormal(vectors: np.ndarray, against: np.ndarray) -> np.ndarray:
    """The directions of ``vectors`` that ``against`` lacks, as orthonormal columns."""
    for _ in range(2):
        vectors = vectors - against @ (against.T @ vectors)
        sizes = np.linalg.norm(vectors, axis=0)
        vectors = vectors[:, sizes > 0] / sizes[sizes > 0]
        left, weights, _ = np.linalg.svd(vectors, full_matrices=False)
        vectors = left[:, weights > 1e-10]
    return vectors


def minres(multiply: Callable, right: np.ndarray, steps: int, enough: float) -> np.ndarray:
    """Solve one symmetric system per column of ``right``; all columns share each product.

    Stops after ``steps`` products or when every residual has shrunk by ``enough``.
    """
    size = np.linalg.norm(right, axis=0)
    live = np.where(size > 0, size, 1.0)
    v_old, v = np.zeros_like(right), right / live
    d_old, d, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    beta, eta = np.zeros_like(size), size.copy()
    c_old, c, s_old, s = (np.full_like(size, k) for k in (1.0, 1.0, 0.0, 0.0))
    for _ in range(steps):
        w = multiply(v) - beta * v_old
        alpha = (v * w).sum(axis=0)
        w -= alpha * v
        following = np.linalg.norm(w, axis=0)
        # The new column of the tridiagonal matrix, turned by the last two rotations.
        third, bend = s_old * beta, c_old * beta
        second, first = c * bend + s * alpha, c * alpha - s * bend
        length = np.hypot(first, following)
        length = np.where(length > 0, length, 1.0)
        c_old, s_old, c, s = c, s, first / length, following / length
        d_old, d = d, (v - third * d_old - second * d) / length
        x += c * eta * d
        eta = -s * eta
        if (np.abs(eta) <= enough * size).all():
            break
        v_old, v, beta = v, w / np.where(following > 0, following, 1.0), following
    return x


def leading_pairs(
    multiply: Callable, start: np.ndarray, k: int, widest: int = 96, guard: int = 8, inner_steps: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their eigenvectors of a symmetric matrix given by ``multiply``.

    Jacobi-Davidson over all wanted pairs and the next ``guard`` ones at once, since a wider product costs
    no further pass over the data. ``start`` holds the first search directions. Pairs are locked in order when
    their residual reaches rounding error. Beyond ``widest`` directions the search restarts from the best ones.
    """
    dims = len(start)
    k = min(k, dims)
    space = orthonormal(start, np.zeros((dims, 0)))
    images = multiply(space)
    locked, last = 0, np.inf
    while True:
        small = space.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        near = values[: k + guard]
        found = space @ turns[:, : k + guard]
        left = images @ turns[:, : k + guard] - found * near
        sizes = np.linalg.norm(left, axis=0)[:k]
        rounding = 8 * EPS * np.sqrt(dims) * max(abs(values[0]), np.finfo(float).tiny)
        while locked < len(sizes) and sizes[locked] <= rounding:
            locked += 1
        worst = sizes[locked:].max(initial=0.0)
        # A complete space gives exact pairs, and residuals that stopped falling are rounding error too.
        if (locked >= k and len(sizes) >= k) or space.shape[1] == dims or (worst >= last / 2 and worst <= 1000 * rounding):
            return values[:k], found[:, :k]
        last = min(last, worst)
        if space.shape[1] + k + guard > max(widest, 3 * (k + guard)):
            space, images = space @ turns[:, : 2 * (k + guard)], images @ turns[:, : 2 * (k + guard)]
        shifts = near[locked:]

        def project(t: np.ndarray) -> np.ndarray:
            return t - found @ (found.T @ t)

        def corrected(t: np.ndarray) -> np.ndarray:
            inner = project(t)
            return project(multiply(inner) - shifts * inner)

        change = minres(corrected, -project(left[:, locked:]), inner_steps, enough=1e-3)
        fresh = orthonormal(change, space)
        if not fresh.size:
            return values[:k], found[:, :k]
        space, images = np.hstack([space, fresh]), np.hstack([images, multiply(fresh)])


def whole_steps(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers of 1/256, without a negative zero."""
    return np.floor(vectors * STEPS_PER_UNIT) + 0.0


class Whitening:
    """Components fitted on the distinct vectors of a table, each counted once.

    ``n`` vectors have the sums ``total`` per dimension. ``directions`` holds one unit eigenvector per
    column, by falling ``values``; directions without spread cannot be whitened and are left out.
    """

    def __init__(self, embeddings: DataFrame, components: int = 4):
        spark = embeddings.sparkSession
        steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT))
        distinct = valid_vectors(embeddings).select(steps.alias("embedding")).distinct()

        def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for at in range(0, len(batch), BLOCK_ROWS):
                    x = matrix(batch.iloc[at : at + BLOCK_ROWS])
                    yield pd.DataFrame({"n": [len(x)], "total": [x.astype(np.int64).sum(axis=0)], "block": [x.tobytes()]})

        self.blocks = write_table(distinct.mapInPandas(blocks, "n long, total array<long>, block binary"), new_run_dir(spark, "whitening"))
        parts = self.blocks.select("n", F.posexplode("total").alias("at", "part")).groupBy("at").agg(F.sum("n").alias("n"), F.sum("part").alias("total"))
        sums: list[Row] = parts.orderBy("at").collect()  # one row per dimension
        self.n = sums[0]["n"] if sums else 0
        self.total = [row["total"] for row in sums]
        self.mean = np.array([t / self.n for t in self.total])
        self.values, self.directions, self.trace = np.zeros(0), np.zeros((len(sums), 0)), 0.0
        if self.n > 1:
            self.trace = float(self._summed(lambda x: (x * x).sum(axis=0), (len(sums),)).sum())
        if self.trace > 0:
            start = np.random.default_rng(0).standard_normal((len(sums), min(len(sums), 4 * components)))
            values, directions = leading_pairs(self.multiply, self.multiply(start), components)
            spread = values > EPS * len(sums) * self.trace
            self.values, self.directions = values[spread], directions[:, spread]

    def _summed(self, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
        """The mean over all fitted vectors of what ``part`` sums over a block of centred ones."""
        mean = self.mean

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros(shape)
            for batch in batches:
                for block in batch["block"]:
                    total += part(np.frombuffer(block).reshape(-1, len(mean)) - mean)
            yield pd.DataFrame({"at": np.arange(total.size), "part": total.ravel()})

        found = self.blocks.select("block").mapInPandas(sums, "at int, part double").groupBy("at").agg(F.sum("part").alias("part"))
        rows = found.toPandas().sort_values("at")  # as many numbers as ``shape`` holds
        return rows["part"].to_numpy().reshape(shape) / self.n

    def multiply(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``directions``, in one pass over the vectors."""
        return self._summed(lambda x: x.T @ (x @ directions), directions.shape)

    def identity_error(self) -> float | None:
        """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
        if not len(self.values):
            return None
        scaled = self.directions / np.sqrt(self.values)
        k = len(self.values)
        products = self._summed(lambda x: (x @ scaled).T @ (x @ scaled), (k, k))
        means = self._summed(lambda x: (x @ scaled).sum(axis=0), (k,))
        return float(np.abs(products - np.outer(means, means) - np.eye(k)).max())


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Each vector on the leading components, scaled to unit variance: one row per vector and component.

    Components are in steps of 1/256. Columns: vec_id; component, from 1; n, the distinct vectors fitted; deviation,
    the sum over dimensions of (n x - total)^2; whitened; explained, the component's share of all variance; and
    identity_error. Vectors that are NULL, empty, of an unusual length or with a NULL or non-finite entry have no
    row. Repeated ids keep a row for each vector; NULL ids stay NULL. A table whose vectors are all equal, or that
    has none, gives no rows. A deviation beyond the range of a long is NULL.
    """
    fit = Whitening(embeddings, components)
    n, total, mean = fit.n, fit.total, fit.mean
    scaled = fit.directions / np.sqrt(fit.values)
    explained, error = fit.values / (fit.trace or 1.0), fit.identity_error()
    k = len(explained)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch) or not k:
                continue
            x = whole_steps(matrix(batch))
            whitened = (x - mean) @ scaled
            widest = n * np.abs(x - mean).max() * 1.01 + 1
            whole = np.int64 if widest**2 * x.shape[1] < 2**62 and n * np.abs(x).max() < 2**62 else object
            gaps = n * x.astype(np.int64).astype(whole) - np.array(total, dtype=whole)
            deviation = [int(d) if d < 2**63 else None for d in (gaps * gaps).sum(axis=1)]
            yield pd.DataFrame({
                "vec_id": batch["vec_id"].repeat(k).to_numpy(), "component": np.tile(np.arange(1, k + 1), len(x)), "n": n,
                "deviation": pd.array(deviation, dtype="Int64").repeat(k), "whitened": whitened.ravel(),
                "explained": np.tile(explained, len(x)), "identity_error": error,
            })

    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return valid_vectors(embeddings).mapInPandas(project, columns)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vectors of ``embeddings`` on their four leading components."""
    return whiten(spark.read.parquet(table_path(data_dir, "embeddings")))
