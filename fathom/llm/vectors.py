"""Shared parts of the vector searches: valid rows, and a set of queries against all rows in blocks."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score {kind}"
#: Rows and queries that meet in one task.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 16384


def valid_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and embedding of the rows whose vector has only finite components.

    Vectors that are NULL, empty or of another length than most take no part either.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = embeddings.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & ~odd & (F.size("embedding") > 0))
    usual = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    return rows.where(F.size("embedding") == (usual["dims"] if usual else 0))


def sample_vectors(rows: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of at most ``size`` rows, drawn by a hash of the id."""
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(size).toPandas()
    return drawn["vec_id"].to_numpy(np.int64), matrix(drawn)


def matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["embedding"].to_numpy()).astype(np.float64) if len(rows) else np.zeros((0, 1))


def search_blocks(rows: DataFrame, queries: DataFrame, search: Callable, kind: str, k: int) -> DataFrame:
    """The ``k`` best rows of each query: query_id, rank, vec_id and score, ties to the smaller vec_id.

    Rows and queries are dealt into blocks of bounded size and each pair of blocks meets in one group, where
    ``search(row_ids, rows, query_ids, queries)`` gives arrays of query ids, row ids and scores. Copies of one
    vector spread over all blocks. Each block keeps its best ``k`` per query, and those are merged.
    """
    row_blocks = max(1, ceil(rows.count() / BLOCK_ROWS))
    query_blocks = max(1, ceil(queries.count() / BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        placed = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = search(left["vec_id"].to_numpy(), matrix(left), right["vec_id"].to_numpy(), matrix(right))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    left = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("row_block", "query_block")
    right = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy("row_block", "query_block")
    found = left.cogroup(right).applyInPandas(meet, FOUND.format(kind=kind))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]
