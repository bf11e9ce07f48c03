"""Exact search for the highest inner products with k-d trees.

Each block of rows has a tree: the widest dimension is split at the median until few rows are left, and
every node keeps the tight box around its rows. A box bounds the inner product of a query with anything
inside, so a best-first walk can stop once no box left may hold a better row than the k found.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.vectors import best, sample_vectors, search_blocks, valid_vectors
from fathom.sources.tables import table_path

LEAF_ROWS = 128
#: Rows whose scores give every block a first bound for the k-th best score.
SAMPLE = 1000


class Tree:
    """A k-d tree over integer vectors, as arrays of boxes, children and rows by node."""

    def __init__(self, vectors: np.ndarray):
        low, high, self.children, self.rows = [], [], [], []
        waiting = [np.arange(len(vectors))]
        for rows in waiting:  # grows as nodes are split
            box = vectors[rows]
            low.append(box.min(axis=0))
            high.append(box.max(axis=0))
            wide = int((high[-1] - low[-1]).argmax())
            if len(rows) <= LEAF_ROWS or high[-1][wide] == low[-1][wide]:
                self.children.append(None)
                self.rows.append(rows)
                continue
            order = rows[np.argsort(box[:, wide], kind="stable")]
            self.children.append((len(waiting), len(waiting) + 1))
            self.rows.append(None)
            waiting += [order[: len(order) // 2], order[len(order) // 2 :]]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have with anything in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def _search_tree(tree: Tree, vectors, ids, query_id, query, bounds, k, least):
    """The ``k`` best rows with a score of ``least`` or more."""
    held_ids, held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    heap = [(-bounds[0], 0)]
    while heap and -heap[0][0] >= least:
        _, node = heapq.heappop(heap)
        if tree.children[node]:
            for child in tree.children[node]:
                if bounds[child] >= least:
                    heapq.heappush(heap, (-bounds[child], child))
            continue
        rows = tree.rows[node]
        scores = vectors[rows] @ query
        good = (scores >= least) & (ids[rows] != query_id)
        if good.any():
            held_ids, held = np.r_[held_ids, ids[rows][good]], np.r_[held, scores[good]]
            top = best(held_ids, held, k)
            held_ids, held = held_ids[top], held[top]
            if len(held) == k:
                least = max(least, held[-1])
    return held_ids, held


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.floor(vectors * scale).astype(np.int64)


def highest_products(embeddings: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row of ``queries`` the ``k`` other rows of ``embeddings`` with the highest inner product.

    Components are floor(``scale`` * x), so scores are exact integers. Both tables have vec_id and
    embedding; other columns are ignored. Returns query_id, rank, vec_id and score, ties to the smaller
    vec_id. Vectors that are NULL or not finite take no part. The k-th best score within a small sample
    of the rows is a valid bound for all blocks, whose walks start from it.
    """
    rows, asked = valid_vectors(embeddings), valid_vectors(queries)
    sample_ids, sample = sample_vectors(rows, SAMPLE)
    sample = whole_numbers(sample, scale)

    def search(row_ids, vectors, query_ids, wanted):
        numbers, asking = whole_numbers(vectors, scale), whole_numbers(wanted, scale)
        tree = Tree(numbers)
        bounds, found = tree.bounds(asking), []
        for query_id, query, bound in zip(query_ids, asking, bounds, strict=True):
            known = (sample @ query)[sample_ids != query_id]
            least = np.partition(known, -k)[-k] if len(known) >= k else np.iinfo(np.int64).min
            ids, scores = _search_tree(tree, numbers, row_ids, query_id, query, bound, k, least)
            found.append((np.full(len(ids), query_id), ids, scores))
        return map(np.concatenate, zip(*found, strict=True))

    return search_blocks(rows, asked, search, "long", k)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 highest integer inner products for every fiftieth vector id."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return highest_products(embeddings, embeddings.where(F.col("vec_id") % 50 == 0))
