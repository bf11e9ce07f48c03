"""Repeatable sampling and splitting.

Every draw is a function of a seed and the row's key only (``xxhash64``), never of
``rand()``, partitioning or row order, so a re-run on another cluster layout picks
the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.columns import hash_order, uniform_hash
from fathom.sources.storage import new_run_dir, write_table


def sample_uniform(df: DataFrame, n: int, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, each equally likely; ``key`` must be unique.

    ``orderBy(hash).limit(n)`` plans as a per-partition top-n and one small merge.
    """
    order = hash_order(seed, *key)
    return df.withColumn("_h", order).orderBy("_h", *key).limit(n).drop("_h")


def sample_per_group(df: DataFrame, by: Sequence[str], n: int, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, group size)`` rows from each group.

    ``row_number() <= n`` is planned with a partial ``WindowGroupLimit`` before the
    shuffle, so even a group holding a third of the rows sends only n rows per input
    partition across the network.
    """
    w = Window.partitionBy(*by).orderBy(hash_order(seed, *key), *key)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def split_random(df: DataFrame, key: Sequence[str], test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Adds ``split`` ('train'/'test'): each row is test with probability ``test_fraction``."""
    u = uniform_hash(seed, *key)
    return df.withColumn("split", F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def hash_rank(df: DataFrame, by: Sequence[str], key: Sequence[str], seed: int, buckets: int = 1024) -> DataFrame:
    """Adds ``_rank``, the 1-based position of each row in a seeded random order within ``by``, and ``_size``,
    the rows of its group.

    A plain window over ``by`` would send a whole class to one task. Instead rows are
    spread over ``buckets`` hash ranges; each (group, bucket) is ranked on its own and
    offset by the sizes of the preceding buckets. These are stored first, so that Spark knows
    how small the table is and joins it without another shuffle.
    """
    u = uniform_hash(seed, *key)
    h = hash_order(seed + 1, *key)
    with_bucket = df.withColumn("_b", F.floor(u * F.lit(buckets)).cast("int")).withColumn("_h", h)
    counts = with_bucket.groupBy(*by, "_b").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    size = F.sum("_c").over(Window.partitionBy(*by))
    offsets = counts.select(*by, "_b", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"), size.alias("_size"))
    offsets = write_table(offsets, new_run_dir(df.sparkSession, "hash_ranks"))
    within = Window.partitionBy(*by, "_b").orderBy("_h", *key)
    ranked = with_bucket.withColumn("_in", F.row_number().over(within))
    return (
        ranked.join(offsets, [*by, "_b"], "left")
        .withColumn("_rank", F.col("_off") + F.col("_in"))
        .drop("_b", "_h", "_in", "_off")
    )


def split_stratified(
    df: DataFrame, label: str, key: Sequence[str], test_fraction: float = 0.25, seed: int = 0
) -> DataFrame:
    """Adds ``split``: exactly ``ceil(test_fraction * n_c)`` rows of each class ``c`` are test."""
    ranked = hash_rank(df, [label], key, seed)
    is_test = F.col("_rank") <= F.ceil(F.lit(test_fraction) * F.col("_size"))
    return ranked.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))).drop("_rank", "_size")
