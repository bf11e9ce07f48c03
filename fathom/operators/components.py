"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.sources.storage import new_run_dir, write_table


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours (and itself) in ``edges`` (node, near) to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("near").alias("least"))
    return edges.join(least, "node")


def _pairs(edges: DataFrame, *columns: tuple[str, str]) -> DataFrame:
    """One edge (node, near) from each of the given pairs of columns of a row."""
    both = F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("near")) for a, b in columns])
    return edges.select(F.inline(both))


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) per node of ``edges`` that reaches a smaller one; component is the smallest.

    Two steps alternate until nothing moves: every node links its larger neighbours to its
    smallest neighbour, then its smaller neighbours. The number of rounds grows with the
    logarithm of the longest chain. Each round is written to the shared folder, which cuts the
    lineage and survives lost executors. Rows with a NULL end and self-loops add nothing.
    The smallest node of each component has no row.
    """
    spark = edges.sparkSession
    folder = new_run_dir(spark, "components")
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    current = write_table(pairs.distinct(), f"{folder}/edges-0")
    state, step = None, 0
    while True:
        large = (
            _towards_smallest(_pairs(current, ("node", "near"), ("near", "node")))
            .where(F.col("near") > F.col("node"))
            .select(F.col("near").alias("node"), F.least("least", "node").alias("near"))
        )
        small = _pairs(_towards_smallest(large), ("near", "least"), ("node", "least")).where("node != near").distinct()
        step += 1
        current = write_table(small, f"{folder}/edges-{step}")
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
    return current.select("node", F.col("near").alias("component"))
