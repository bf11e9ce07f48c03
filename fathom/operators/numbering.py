"""Global positions and running totals without a global window.

The rows are range-partitioned and sorted by the wanted order, which splits any hot key over
several ranges. Each range is summed on its own and shifted by the totals of the ranges before
it, so the only single-task step works on one row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.sources.storage import new_run_dir, write_table

_RANGE, _AT = "__range", "__at"


def _ranges(df: DataFrame, order: list[str | Column], job: str) -> DataFrame:
    """``df`` with its range and its place in it, stored so that both stay as drawn."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = ranged.withColumns({_RANGE: F.spark_partition_id(), _AT: F.monotonically_increasing_id()})
    return write_table(placed, new_run_dir(spark, job))


def number_rows(df: DataFrame, order: list[str | Column], position: str = "position") -> DataFrame:
    """Add ``position``: 0, 1, 2 ... over all rows in the given order.

    The order should be total (end with a key); rows that tie get any of their positions.
    An empty table stays empty.
    """
    stored = _ranges(df, order, "numbering")
    counts = stored.groupBy(_RANGE).agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.orderBy(_RANGE)) - F.col("__n")
    offsets = counts.select(_RANGE, before.alias("__earlier"))  # one row per range
    place = F.col(_AT).bitwiseAND(F.lit((1 << 33) - 1))
    return (
        stored.join(F.broadcast(offsets), _RANGE)
        .withColumn(position, F.col("__earlier") + place)
        .drop(_RANGE, _AT, "__earlier")
    )


def running_total(df: DataFrame, group: str, order: list[str | Column], value: str, total: str = "before") -> DataFrame:
    """Add ``total``: the sum of ``value`` over the earlier rows of the same ``group``.

    NULL groups form one group; a NULL value counts as 0. A group of any size is summed range
    by range. The order should be total within a group.
    """
    stored = _ranges(df, [group, *order], "totals")
    amount = F.coalesce(F.col(value), F.lit(0)).cast("long")
    sums = stored.groupBy(_RANGE, group).agg(F.sum(amount).alias("__sum"))
    by_group = Window.partitionBy(group).orderBy(_RANGE)
    offsets = sums.select(
        F.col(_RANGE).alias("__r"), F.col(group).alias("__g"), (F.sum("__sum").over(by_group) - F.col("__sum")).alias("__earlier")
    )
    within = Window.partitionBy(_RANGE, group).orderBy(_AT)
    summed = stored.withColumn("__own", F.sum(amount).over(within) - amount)
    same = (F.col(_RANGE) == F.col("__r")) & F.col(group).eqNullSafe(F.col("__g"))
    return (
        summed.join(offsets, same)
        .withColumn(total, F.col("__earlier") + F.col("__own"))
        .drop(_RANGE, _AT, "__r", "__g", "__earlier", "__own")
    )
