"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: the signs of learned rotations. A code is split into bytes and each byte
position has an index from value to rows. If two codes of m bytes differ in at most r bits, some byte
differs in at most r // m bits, so probing every byte's index that far finds all codes within r bits.
Those are ranked by the exact cosine of the original vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.vectors import best, sample_vectors, search_blocks, valid_vectors
from fathom.sources.tables import table_path

#: Vectors from which the rotations and the radius are learned.
SAMPLE = 10_000
_BITS = np.bitwise_count(np.arange(256, dtype=np.uint8))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Codes:
    """Binary codes whose bits keep neighbours close, learned from a sample of unit vectors.

    Each rotation alternates between the sample's nearest sign vectors and the rotation that fits them
    best. The radius covers the share ``recall`` of the sample's true neighbours; in a larger table
    neighbours are closer, so more of them lie within it.
    """

    def __init__(self, sample: np.ndarray, k: int, rotations: int = 2, recall: float = 0.98):
        self.mean = sample.mean(axis=0)
        centred, dims = sample - self.mean, sample.shape[1]
        self.turns = []
        for seed in range(rotations):
            turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))[0]
            for _ in range(25):
                a, _, b = np.linalg.svd(centred.T @ np.where(centred @ turn > 0, 1.0, -1.0))
                turn = a @ b
            self.turns.append(turn)
        codes, asked = self.encode(sample), min(500, len(sample))
        near = np.argsort(-(sample[:asked] @ sample.T), axis=1)[:, 1 : k + 1]
        apart = np.bitwise_count(codes[:asked, None] ^ codes[near]).sum(axis=2)
        self.radius = int(np.quantile(apart, recall)) if apart.size else 0

    def encode(self, units: np.ndarray) -> np.ndarray:
        """One row of bytes per vector."""
        return np.packbits(np.hstack([(units - self.mean) @ turn > 0 for turn in self.turns]), axis=1)


class ByteIndexes:
    """An index per byte position of a block's codes, from byte value to rows."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.orders, strict=True)]
        self.probed: dict[tuple[int, int, int], np.ndarray] = {}

    def probe(self, position: int, value: int, reach: int) -> np.ndarray:
        """Rows whose byte at ``position`` differs from ``value`` in at most ``reach`` bits."""
        if (key := (position, value, reach)) not in self.probed:
            values = np.flatnonzero(_BITS[np.arange(256) ^ value] <= reach)
            order, start = self.orders[position], self.starts[position]
            self.probed[key] = np.concatenate([order[start[v] : start[v + 1]] for v in values])
        return self.probed[key]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for position, value in enumerate(code):
            found[self.probe(position, int(value), radius // len(code))] = True
        rows = np.flatnonzero(found)
        return rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1) <= radius]


def nearest_by_codes(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest other rows of ``embeddings`` found, by cosine.

    Both tables have vec_id and embedding; other columns are ignored. Returns query_id, rank, vec_id and
    score. Vectors that are NULL, zero or not finite take no part. A query with fewer than ``k`` codes within
    the learned radius widens it until it has them, so it gets ``k`` rows whenever there are as many.
    """
    zero = F.forall("embedding", lambda x: x == 0)
    rows, asked = (valid_vectors(table).where(~zero) for table in (embeddings, queries))
    _, sample = sample_vectors(rows, SAMPLE)
    if not len(sample):
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    codes = Codes(_unit(sample), k)

    def search(row_ids, vectors, query_ids, wanted):
        units, lengths = _unit(vectors), np.sqrt((vectors * vectors).sum(axis=1))
        index, found = ByteIndexes(codes.encode(units)), []
        for query_id, query, code in zip(query_ids, wanted, codes.encode(_unit(wanted)), strict=True):
            radius = codes.radius
            near = index.within(code, radius)
            while len(near) <= k and len(near) < len(row_ids):
                radius += len(code)
                near = index.within(code, radius)
            near = near[row_ids[near] != query_id]
            close = units[near] @ (query / np.linalg.norm(query))
            if len(near) > k:  # rounding aside, only these can be among the best
                near = near[close >= np.partition(close, -k)[-k] - 1e-9]
            # The same sum in the same order for equal vectors, so that ties are ties.
            scores = (vectors[near] * query).sum(axis=1) / (lengths[near] * np.sqrt((query * query).sum()))
            top = best(row_ids[near], scores, k)
            found.append((np.full(len(top), query_id), row_ids[near][top], scores[top]))
        return map(np.concatenate, zip(*found, strict=True))

    return search_blocks(rows, asked, search, "double", k)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest vectors by cosine for every fiftieth vector id."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_by_codes(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))
