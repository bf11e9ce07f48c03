"""Integer k-means on 2-D points.

* Distance is the squared Euclidean distance; ties go to the lowest centre index.
* A centre moves to the mean of its points with each coordinate truncated toward
  zero; a centre without points stays where it is.
* Iteration stops after the first step whose summed squared centre shift is below
  ``eta``, or after ``max_iter`` steps.

Scale: points are first collapsed to ``(x, y, weight)`` -- the assignment depends only
on the coordinates -- and that compact table is persisted. Each step is one
aggregate over it that returns at most k rows to the driver, and the nearest-centre
search is an ``array_min`` over k ``struct(distance, index)`` values computed from
one constant array of centres (no UDF, no join, no shuffle of points).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centre = tuple[int, int]


def nearest_centre(centres: Sequence[Centre], x: str = "x", y: str = "y") -> Column:
    """``struct(distance, centre_index)`` of the nearest centre (ties: lowest index).

    The centres travel as one constant array, so the generated code is the same at
    every k-means step (only the constant changes). The expression is written as SQL
    text: building k structs through the Column API would cost one py4j round trip
    per node at every step.
    """
    table = ", ".join(
        f"named_struct('x', CAST({int(px)} AS BIGINT), 'y', CAST({int(py)} AS BIGINT), 'i', {i})"
        for i, (px, py) in enumerate(centres)
    )
    px, py = f"CAST(`{x}` AS BIGINT)", f"CAST(`{y}` AS BIGINT)"
    distance = f"({px} - c.x) * ({px} - c.x) + ({py} - c.y) * ({py} - c.y)"
    return F.expr(
        f"array_min(transform(array({table}), c -> named_struct('distance', {distance}, 'centre_index', c.i)))"
    )


def assign_clusters(points: DataFrame, centres: Sequence[Centre], x: str = "x", y: str = "y") -> DataFrame:
    """Adds ``centre_index`` and ``distance`` (squared, BIGINT) to every point."""
    near = nearest_centre(centres, x, y)
    return points.withColumn("_near", near).select(
        *points.columns,
        F.col("_near.centre_index").cast("int").alias("centre_index"),
        F.col("_near.distance").cast("bigint").alias("distance"),
    )


def compact_points(points: DataFrame, extra: Sequence[str] = (), x: str = "x", y: str = "y") -> DataFrame:
    """Collapse repeated coordinates into ``x, y, extra..., weight``."""
    return points.groupBy(F.col(x).alias("x"), F.col(y).alias("y"), *extra).agg(
        F.count(F.lit(1)).alias("weight")
    )


def _trunc_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


@dataclass
class StepResult:
    old: list[Centre]
    new: list[Centre]
    points: list[int]

    @property
    def shifts(self) -> list[int]:
        return [(a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(self.old, self.new)]

    @property
    def total_shift(self) -> int:
        return sum(self.shifts)


def update_centres(compact: DataFrame, centres: Sequence[Centre]) -> StepResult:
    """One Lloyd step over a compact ``x, y, weight`` table."""
    near = nearest_centre(centres)
    sums = (
        compact.select(near["centre_index"].alias("c"), "x", "y", "weight")
        .groupBy("c")
        .agg(
            F.sum(F.col("x") * F.col("weight")).alias("sx"),
            F.sum(F.col("y") * F.col("weight")).alias("sy"),
            F.sum("weight").alias("n"),
        )
        .collect()
    )
    by_centre = {r["c"]: (int(r["sx"]), int(r["sy"]), int(r["n"])) for r in sums}
    new, counts = [], []
    for i, c in enumerate(centres):
        sx, sy, n = by_centre.get(i, (0, 0, 0))
        counts.append(n)
        new.append((_trunc_div(sx, n), _trunc_div(sy, n)) if n > 0 else (int(c[0]), int(c[1])))
    return StepResult([(int(a), int(b)) for a, b in centres], new, counts)


@dataclass
class KMeansResult:
    centres: list[Centre]
    steps: int
    trace: list[int]


def kmeans_compact(compact: DataFrame, centres: Sequence[Centre], eta: float = 20.0, max_iter: int = 120) -> KMeansResult:
    """Iterate :func:`update_centres` over a compact ``x, y, weight`` table (which the
    caller should persist) until the summed squared shift is below ``eta``."""
    current = [(int(a), int(b)) for a, b in centres]
    trace: list[int] = []
    steps = 0
    while steps < max_iter:
        step = update_centres(compact, current)
        steps += 1
        trace.append(step.total_shift)
        current = step.new
        if step.total_shift < eta:
            break
    return KMeansResult(current, steps, trace)


def kmeans(
    points: DataFrame, centres: Sequence[Centre], eta: float = 20.0, max_iter: int = 120, x: str = "x", y: str = "y"
) -> KMeansResult:
    """k-means over raw points: collapse them, persist the compact table, iterate."""
    compact = compact_points(points, x=x, y=y).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kmeans_compact(compact, centres, eta, max_iter)
    finally:
        compact.unpersist()


def centres_frame(spark, centres: Sequence[Centre]) -> DataFrame:
    return spark.createDataFrame(
        [(i, int(a), int(b)) for i, (a, b) in enumerate(centres)], "centre_index int, x bigint, y bigint"
    )
