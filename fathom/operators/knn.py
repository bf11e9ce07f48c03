"""Exact k-nearest-neighbour classification in two dimensions, for the nodes of a
regular grid (:func:`knn_grid`) or for arbitrary query points (:func:`knn_classify`).

Comparing every query with every training row would emit all pairs. Instead the plane is cut
where the rows are: into strips with equally many rows, and those into regions. Each region
holds its rows in a tree of halves with tight boxes, so a query looks at a few rows near it,
however many there are and however unevenly they lie. Its k-th distance then tells which other
regions could hold a nearer row, and the query visits only those.

The result equals brute force, including ties at the k-th distance (broken by id).
"""

from __future__ import annotations

from collections.abc import Sequence
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.sources.storage import checkpointed

#: Rows that are searched without further halving.
LEAF_ROWS = 32
#: The plane has at most this many strips, each with as many regions.
MOST_STRIPS = 64


def grid_axis(lo: float, hi: float, steps: int) -> list[float]:
    """``steps`` evenly spaced values from lo to hi inclusive."""
    if steps == 1:
        return [lo]
    width = (hi - lo) / (steps - 1)
    return [hi if i == steps - 1 else lo + i * width for i in range(steps)]


def _gap(box: np.ndarray, x: float, y: float) -> np.ndarray:
    """Squared distance from a point to boxes given as (x low, x high, y low, y high)."""
    dx = np.maximum(np.maximum(box[..., 0] - x, x - box[..., 1]), 0.0)
    dy = np.maximum(np.maximum(box[..., 2] - y, y - box[..., 3]), 0.0)
    return dx * dx + dy * dy


class PlaneTree:
    """Points in nested halves. ``compared`` counts the points that searches have looked at."""

    def __init__(self, x: np.ndarray, y: np.ndarray, key: np.ndarray):
        self.x, self.y, self.key, self.compared = x, y, key, 0
        self.root = self._halved(np.arange(len(x)))

    def _halved(self, rows: np.ndarray) -> tuple:
        x, y = self.x[rows], self.y[rows]
        box = (x.min(), x.max(), y.min(), y.max()) if len(rows) else (0.0, 0.0, 0.0, 0.0)
        if len(rows) <= LEAF_ROWS:
            return box, rows, None
        order = np.argpartition(x if box[1] - box[0] >= box[3] - box[2] else y, len(rows) // 2)
        return box, self._halved(rows[order[: len(rows) // 2]]), self._halved(rows[order[len(rows) // 2 :]])

    def nearest(self, x: float, y: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and squared distances of the ``k`` nearest points, ties to the smaller key."""
        best, far = np.zeros(0, int), np.zeros(0)
        heap, count = [(0.0, 0, self.root)], 0
        while heap:
            gap, _, (_, left, right) = heappop(heap)
            if len(best) == k and gap > far[-1]:
                break
            if right is None:
                self.compared += len(left)
                dx, dy = self.x[left] - x, self.y[left] - y
                best, far = np.concatenate([best, left]), np.concatenate([far, dx * dx + dy * dy])
                order = np.lexsort((self.key[best], far))[:k]
                best, far = best[order], far[order]
                continue
            for half in (left, right):
                (x0, x1, y0, y1), count = half[0], count + 1
                dx, dy = max(x0 - x, x - x1, 0.0), max(y0 - y, y - y1, 0.0)
                heappush(heap, (dx * dx + dy * dy, count, half))
        return best, far


class _Regions:
    """A division of the plane into regions with about equally many rows, from quantiles of all rows."""

    def __init__(self, points: DataFrame, rows: int, region_rows: int):
        side = int(min(MOST_STRIPS, max(1, round((rows / region_rows) ** 0.5))))
        shares = [(i + 1) / side for i in range(side - 1)]
        self.side = side
        self.strips = points.agg(F.percentile_approx("px", shares)).first()[0] if shares else []
        cuts = F.percentile_approx("py", shares) if shares else F.array().cast("array<double>")
        # One row per strip.
        found = {r["strip"]: r["cuts"] for r in points.groupBy(self._strip("px").alias("strip")).agg(cuts.alias("cuts")).collect()}
        self.cuts = points.sparkSession.createDataFrame([(i, found.get(i, [])) for i in range(side)], "strip int, cuts array<double>")

    def _strip(self, x: str) -> Column:
        cuts = F.array(*map(F.lit, self.strips)).cast("array<double>")
        return F.size(F.filter(cuts, lambda cut: cut <= F.col(x)))

    def locate(self, df: DataFrame, x: str, y: str) -> DataFrame:
        """Add the region of each point."""
        inside = F.size(F.filter("cuts", lambda cut: cut <= F.col(y)))
        placed = df.withColumn("strip", self._strip(x)).join(F.broadcast(self.cuts), "strip")
        return placed.withColumn("region", F.col("strip") * self.side + inside).drop("strip", "cuts")


def _nearest_rows(train: DataFrame, queries: DataFrame, k: int, region_rows: int) -> DataFrame | None:
    """``qx, qy, lbl, _rank``: the labels of the ``k`` nearest rows of each distinct query position, or None
    without rows. ``train`` has px, py, lbl and key."""
    per_position = Window.partitionBy("px", "py").orderBy("key")
    # Of rows at one position only the first k can matter.
    points = train.withColumn("_r", F.row_number().over(per_position)).where(F.col("_r") <= k).drop("_r")
    points = checkpointed(points)
    rows = points.count()
    if not rows:
        return None
    regions = _Regions(points, rows, region_rows)
    placed = checkpointed(regions.locate(points, "px", "py"))
    # At most MOST_STRIPS squared boxes.
    edges = [F.min("px"), F.max("px"), F.min("py"), F.max("py"), F.count(F.lit(1))]
    boxes = np.array([tuple(r) for r in placed.groupBy("region").agg(*edges).collect()], dtype=float)
    numbers, counts, boxes = boxes[:, 0].astype(int), boxes[:, 5], boxes[:, 1:5]

    def visits(x: float, y: float, region: int, far: np.ndarray) -> list[int]:
        """The other regions that may hold one of the k nearest rows."""
        corner = np.maximum(np.abs(boxes[:, 0] - x), np.abs(boxes[:, 1] - x)) ** 2 + np.maximum(np.abs(boxes[:, 2] - y), np.abs(boxes[:, 3] - y)) ** 2
        order = np.argsort(corner)
        enough = np.searchsorted(np.cumsum(counts[order]), min(k, rows))
        limit = corner[order[enough]] * (1 + 1e-9)
        if len(far) == k:
            limit = min(limit, far[-1])
        return [int(n) for n in numbers[_gap(boxes, x, y) <= limit] if n != region]

    # Arrays of numbers take a fraction of the memory of one object per row found.
    columns = "qx double, qy double, d2 array<double>, key array<long>, lbl array<double>, more array<int>"

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        tree = PlaneTree(rows["px"].to_numpy(float), rows["py"].to_numpy(float), rows["key"].to_numpy())
        keys, labels, out = rows["key"].to_numpy(), rows["lbl"].to_numpy(float), []
        for x, y, region, first in zip(queries["qx"], queries["qy"], queries["region"], queries["first"], strict=True):
            best, far = tree.nearest(x, y, k)
            out.append((x, y, far, keys[best], labels[best], visits(x, y, region, far) if first else []))
        return pd.DataFrame(out, columns=["qx", "qy", "d2", "key", "lbl", "more"])

    def searched(asked: DataFrame) -> DataFrame:
        return asked.groupBy("region").cogroup(placed.groupBy("region")).applyInPandas(search, columns)

    asked = regions.locate(queries.select("qx", "qy").distinct(), "qx", "qy").withColumn("first", F.lit(True))
    home = checkpointed(searched(asked))
    away = searched(home.select("qx", "qy", F.explode("more").alias("region"), F.lit(False).alias("first")))
    rank = Window.partitionBy("qx", "qy").orderBy("d2", "key")
    near = home.unionByName(away).select("qx", "qy", F.inline(F.arrays_zip("d2", "key", "lbl"))).withColumn("_rank", F.row_number().over(rank))
    return near.where(F.col("_rank") <= k).select("qx", "qy", "lbl", "_rank")


def knn_classify(
    train: DataFrame,
    queries: DataFrame,
    x: str,
    y: str,
    label: str,
    key: str,
    query_key: str,
    ks: Sequence[int],
    region_rows: int = 100_000,
) -> DataFrame:
    """``query_key, k, predicted`` for arbitrary 2-D query points: the majority 0/1 label of
    the k nearest training rows (distance ties by smaller ``key``, vote ties to the smaller
    label), exact, without forming all pairs. Rows and queries without a coordinate take no part.

    ``region_rows`` is how many training rows one task should hold.
    """
    complete = F.col(x).isNotNull() & F.col(y).isNotNull()
    points = train.where(complete).select(
        F.col(x).cast("double").alias("px"), F.col(y).cast("double").alias("py"), F.col(label).alias("lbl"), F.col(key).alias("key")
    )
    asked = queries.where(complete).select(query_key, F.col(x).cast("double").alias("qx"), F.col(y).cast("double").alias("qy"))
    near = _nearest_rows(points, asked, max(ks), region_rows)
    if near is None:
        return asked.limit(0).select(query_key, F.lit(0).alias("k"), F.lit(0).alias("predicted"))
    votes = []
    for k in ks:
        within = F.when(F.col("_rank") <= k, F.col("lbl"))
        votes.append(F.struct(F.lit(k).alias("k"), (F.sum(within) * 2 > F.count(within)).cast("int").alias("predicted")))
    voted = near.groupBy("qx", "qy").agg(F.array(*votes).alias("votes"))
    return asked.join(voted, ["qx", "qy"]).select(query_key, F.inline("votes"))


def knn_grid(
    train: DataFrame,
    x: str,
    y: str,
    label: str,
    key: str,
    ks: Sequence[int],
    steps: int = 50,
) -> DataFrame:
    """``k, i, j, <x>, <y>, predicted`` for every k and node of a ``steps`` x ``steps`` grid
    spanning the training range, classified as by :func:`knn_classify`."""
    spark: SparkSession = train.sparkSession
    edges = train.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    schema = f"node int, i int, j int, {x} double, {y} double"
    if edges[0] is None:
        nodes = spark.createDataFrame([], schema)
        return nodes.select(F.col("node").alias("k"), "i", "j", x, y, F.col("node").alias("predicted"))
    xs, ys = grid_axis(float(edges[0]), float(edges[1]), steps), grid_axis(float(edges[2]), float(edges[3]), steps)
    nodes = spark.createDataFrame([(i * steps + j, i, j, xs[i], ys[j]) for i in range(steps) for j in range(steps)], schema)
    return nodes.join(knn_classify(train, nodes, x, y, label, key, "node", ks), "node").select("k", "i", "j", x, y, "predicted")
