"""Profiling and reshaping: null profiles, typed summaries, value counts, histograms,
kernel densities and column comparisons.

Each profile is one scan with many aggregate expressions, followed by a reshape of
the single result row (``stack``) -- never one job per column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def long_form(row_df: DataFrame, labels: Sequence[str], metrics: Sequence[str], label_name: str = "field") -> DataFrame:
    """Reshape a one-row-per-group table with columns ``<label>__<metric>`` into rows
    ``(group..., label_name, metric...)``, one row per label."""
    keep = [c for c in row_df.columns if "__" not in c]
    structs = [
        F.struct(F.lit(label).alias(label_name), *[F.col(f"`{label}__{m}`").alias(m) for m in metrics])
        for label in labels
    ]
    return row_df.select(*keep, F.inline(F.array(*structs)))


def null_profile(df: DataFrame) -> DataFrame:
    """``position, field, rows, missing``: NULL count per column, fewest missing first
    (ties by field name). Empty strings are not missing."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"{c}__missing") for c in cols
    ]
    wide = df.agg(*aggs)
    long = long_form(wide, cols, ["missing"])
    w = Window.orderBy(F.col("missing").asc(), F.col("field").asc())
    return long.select(
        F.row_number().over(w).cast("int").alias("position"),
        "field",
        F.col("rows").cast("bigint"),
        F.col("missing").cast("bigint"),
    )


def describe_columns(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``by..., field, count, mean, stddev, min, max`` per column, typed numbers.

    ``count`` counts non-NULL values; ``stddev`` is the sample deviation (NULL below two
    values). One aggregate over the table, reshaped into one row per column.
    """
    aggs = []
    for c in cols:
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return long_form(wide, cols, ["count", "mean", "stddev", "min", "max"])


def value_counts(df: DataFrame, col: str, order: Sequence[Column] = ()) -> DataFrame:
    """``position, <col>, count, share``: frequency and share of each value, most common
    first; NULL is its own group. ``order`` breaks count ties (default: value, NULL last)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    tie = list(order) or [F.col(col).asc_nulls_last()]
    w = Window.orderBy(F.col("count").desc(), *tie)
    return counts.select(
        F.row_number().over(w).cast("int").alias("position"),
        col,
        F.col("count").cast("bigint"),
        (F.col("count") / total).alias("share"),
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """``matches, non_matches, ratio`` of a boolean label; ratio NULL without negatives."""
    pos = F.count_if(F.col(label) == F.lit(True))
    neg = F.count_if(F.col(label) == F.lit(False))
    return df.agg(pos.alias("matches"), neg.alias("non_matches")).select(
        F.col("matches").cast("bigint"),
        F.col("non_matches").cast("bigint"),
        F.try_divide(F.col("matches").cast("double"), F.col("non_matches").cast("double")).alias("ratio"),
    )


def histogram(df: DataFrame, col: str, bins: int = 25, count_name: str = "count") -> DataFrame:
    """``bin, lo, hi, <count>``: equal-width bins over [min, max]; the last bin is closed
    and empty bins are kept. Edges are min + b * (max - min) / bins, and a value is
    moved across an edge when rounding put it on the wrong side, so bin membership
    agrees with the printed edges.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    rng = df.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    def edge(b: Column) -> Column:
        return F.when(b >= F.lit(bins), F.col("_hi")).otherwise(F.col("_lo") + b.cast("double") * width)

    raw = F.when(width > 0, F.floor((x - F.col("_lo")) / width)).otherwise(F.lit(0)).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    adjusted = (
        F.when(x < edge(b0), b0 - F.lit(1))
        .when((x >= edge(b0 + F.lit(1))) & (b0 != F.lit(bins - 1)), b0 + F.lit(1))
        .otherwise(b0)
    )
    binned = (
        df.where(x.isNotNull())
        .crossJoin(F.broadcast(rng))
        .select(F.when(width > 0, adjusted).otherwise(F.lit(0)).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("_count"))
    )
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    return grid.join(binned, "bin", "left").select(
        "bin",
        edge(F.col("bin")).alias("lo"),
        edge(F.col("bin") + F.lit(1)).alias("hi"),
        F.coalesce(F.col("_count"), F.lit(0)).cast("bigint").alias(count_name),
    )


def density_curve(df: DataFrame, col: str, points: int = 200, bandwidth: float | None = None) -> DataFrame:
    """``step, <col>, density``: Gaussian kernel density on an even grid from min to max.

    The bandwidth defaults to Scott's rule, s * n^(-1/5). Repeated values are collapsed
    first. Groups of distinct values then sum their weighted kernels for every grid point, so
    that only one row per group and grid point is added up. If all values are equal there
    is no bandwidth and the density is NULL.
    """
    x = F.col(col).cast("double")
    vals = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).cast("double").alias("w"))
    stats = df.where(x.isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(x).alias("_s"), F.min(x).alias("_lo"), F.max(x).alias("_hi")
    )
    h = F.lit(bandwidth) if bandwidth is not None else F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    step_width = (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))

    def grid_value(step: Column) -> Column:
        return F.when(step == F.lit(points - 1), F.col("_hi")).otherwise(F.col("_lo") + step.cast("double") * step_width)

    # Ids are consecutive within a partition, so a group holds at most 1024 values.
    grouped = vals.groupBy(F.shiftright(F.monotonically_increasing_id(), 10).alias("_group")).agg(F.collect_list(F.struct("v", "w")).alias("_values"))

    def kernels(at: Column) -> Column:
        def add(total: Column, value: Column) -> Column:
            u = F.try_divide(at - value["v"], F.col("_h"))
            return total + value["w"] * F.exp(-(u * u) / F.lit(2.0))

        return F.aggregate("_values", F.lit(0.0), add)

    grid = F.transform(F.sequence(F.lit(0), F.lit(points - 1)), grid_value)
    parts = grouped.crossJoin(F.broadcast(stats.withColumn("_h", h).withColumn("_grid", grid)))
    sums = parts.select(F.posexplode(F.transform("_grid", kernels)).alias("step", "_part")).groupBy("step").agg(F.sum("_part").alias("_sum"))
    height = F.try_divide(F.col("_sum"), F.col("_n").cast("double") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    measured = sums.crossJoin(F.broadcast(stats.withColumn("_h", h)))
    return measured.select("step", grid_value(F.col("step")).alias(col), height.alias("density"))


def compare_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """``column, in_left, in_right, left_rows, right_rows, left_non_null, right_non_null``
    for every column name present in either table."""

    def side(df: DataFrame, prefix: str) -> DataFrame:
        cols = df.columns
        wide = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(F.col(f"`{c}`")).alias(f"{c}__non_null") for c in cols],
        )
        long = long_form(wide, cols, ["non_null"], label_name="column")
        return long.select(
            "column",
            F.col("rows").alias(f"{prefix}_rows"),
            F.col("non_null").alias(f"{prefix}_non_null"),
        )

    lrows = left.agg(F.count(F.lit(1)).alias("left_rows"))
    rrows = right.agg(F.count(F.lit(1)).alias("right_rows"))
    l, r = side(left, "left"), side(right, "right")
    joined = l.join(r, "column", "full_outer").drop("left_rows", "right_rows").crossJoin(lrows).crossJoin(rrows)
    return joined.select(
        "column",
        F.col("left_non_null").isNotNull().alias("in_left"),
        F.col("right_non_null").isNotNull().alias("in_right"),
        F.col("left_rows").cast("bigint"),
        F.col("right_rows").cast("bigint"),
        F.col("left_non_null").cast("bigint"),
        F.col("right_non_null").cast("bigint"),
    )


def group_means(df: DataFrame, by: Sequence[str], cols: Sequence[str], size: str = "n") -> DataFrame:
    """Size and mean of each column per group (the mean of a 0/1 label is its rate)."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias(size), *[F.avg(c).alias(f"mean_{c}") for c in cols]
    )


def contingency_counts(df: DataFrame, row: str, col: str, name: str = "count") -> DataFrame:
    """Counts for each pair of categories present (NULL is a category of its own)."""
    return df.groupBy(row, col).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def interaction_rates(df: DataFrame, a: str, b: str, label: str) -> DataFrame:
    """Outcome rate per pair of factors with its sample deviation and standard error."""
    g = df.groupBy(a, b).agg(
        F.count(F.lit(1)).alias("n"), F.avg(label).alias("rate"), F.stddev_samp(label).alias("stddev")
    )
    return g.select(
        a, b, F.col("n").cast("bigint"), "rate", "stddev",
        (F.col("stddev") / F.sqrt(F.col("n").cast("double"))).alias("std_error"),
    )


def group_totals(df: DataFrame, by: Sequence[str] | Column, col: str, rows: str = "rows") -> DataFrame:
    """Row count and sum of ``col`` per group (the sum ignores NULLs; NULL if all are)."""
    keys = [by] if isinstance(by, Column) else list(by)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(rows), F.sum(col).alias(col))


def conditional_share(base: Column, condition: Column) -> Column:
    """Aggregate: 100 * rows meeting both / rows meeting ``base``; NULL without base rows."""
    num = F.count_if(base & condition)
    den = F.count_if(base)
    return F.try_divide(F.lit(100.0) * num, den.cast("double"))


SUMMARY_METRICS = ("count", "mean", "stddev", "min", "max")


def pivot_summary(long: DataFrame, metrics: Sequence[str] = SUMMARY_METRICS, by: Sequence[str] = ()) -> DataFrame:
    """Turn ``(field, metric, value)`` rows into one row per field (and group ``by``) with a column
    per metric; the metric values are declared, which saves Spark a job to find them."""
    return long.groupBy(*by, "field").pivot("metric", list(metrics)).agg(F.first("value"))


def melt_summary(summary: DataFrame, metrics: Sequence[str] = SUMMARY_METRICS, by: Sequence[str] = ()) -> DataFrame:
    """The inverse of :func:`pivot_summary`: ``(field, metric, value)`` rows."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return summary.select(*by, "field", F.inline(pairs))
