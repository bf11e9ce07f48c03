"""Descriptive statistics that Spark's built-ins do not give exactly.

Exact order statistics (medians, median-of-halves quartiles, interpolated quantiles,
modes) are computed from the *distribution of distinct values*: rows are first
counted per ``(group, value)`` -- a partial aggregation that collapses repeats before
any shuffle -- and a running sum over the distinct values gives each value's
cumulative count. The value at rank ``r`` is then the least value whose cumulative
count reaches ``r``, found with one conditional ``min`` per rank. Frequencies (weights)
are summed, never expanded into rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.operators.numbering import running_total


def value_distribution(df: DataFrame, by: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """``by..., value, w, cum, n``: weight per distinct value, running and total weight.

    NULL values and non-positive weights are left out. Rows are first collapsed to one
    per distinct value; the running sum is taken range by range, so a group with any
    number of distinct values is spread over the cluster.
    """
    base = df.where(F.col(value).isNotNull())
    if weight is None:
        counted = base.groupBy(*by, value).agg(F.count(F.lit(1)).alias("w"))
    else:
        counted = (
            base.where(F.col(weight).isNotNull() & (F.col(weight) > 0))
            .groupBy(*by, value)
            .agg(F.sum(weight).cast("bigint").alias("w"))
        )
    group = F.struct(*by) if by else F.lit(0)
    running = running_total(counted.withColumn("_group", group), "_group", [value], "w", "_earlier")
    totals = running.groupBy(F.col("_group").alias("_all")).agg(F.sum("w").alias("n"))
    return running.join(totals, F.col("_group").eqNullSafe(F.col("_all"))).select(
        *by, value, "w", (F.col("_earlier") + F.col("w")).alias("cum"), "n"
    )


def value_at_rank(value: str, rank: Column) -> Column:
    """Aggregate over a value distribution: the value at 1-based ``rank``."""
    return F.min(F.when(F.col("cum") >= rank, F.col(value)))


def _half_up(m: Column) -> Column:
    """(m + 1) div 2"""
    return F.floor((m + F.lit(1)) / F.lit(2)).cast("bigint")


def _half_down(m: Column) -> Column:
    """m div 2"""
    return F.floor(m / F.lit(2)).cast("bigint")


def median_of(value: str, offset: Column, m: Column) -> Column:
    """Aggregate: the median of the ``m`` values that follow the first ``offset`` values,
    averaging the two middle ones when ``m`` is even; NULL when ``m`` is 0."""
    lo = value_at_rank(value, offset + _half_up(m))
    hi = value_at_rank(value, offset + _half_down(m) + F.lit(1))
    return F.when(F.max(m) > 0, (lo.cast("double") + hi.cast("double")) / F.lit(2.0))


def exact_summary(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    weight: str | None = None,
    median: bool = True,
    quartiles: bool = False,
    mode: bool = False,
    quantiles: Sequence[float] = (),
    mean: bool = False,
) -> DataFrame:
    """Exact order statistics per group.

    Columns: ``by..., n`` and, as requested, ``median``; ``q1, q2, q3`` by the
    median-of-halves rule (with ``h = n div 2`` the lower quartile is the median of the
    ``h`` smallest values, the upper one of the ``h`` largest; NULL for n = 1);
    ``mode`` (most frequent, smallest on ties); ``p<q>`` linear-interpolated
    quantiles at 0-based position ``q (n - 1)``; and the (weighted) ``mean``.
    """
    dist = value_distribution(df, by, value, weight)
    aggs: list[Column] = [F.first("n").alias("n")]
    # Target ranks are functions of n, which is constant within a group, so they can be
    # evaluated inside the aggregate through the per-row column n.
    nn = F.col("n")
    if median or quartiles:
        aggs.append(median_of(value, F.lit(0), nn).alias("_median"))
    if quartiles:
        h = _half_down(nn)
        aggs.append(median_of(value, F.lit(0), h).alias("_q1"))
        aggs.append(median_of(value, nn - h, h).alias("_q3"))
    if mean:
        aggs.append(
            (F.sum(F.col(value).cast("double") * F.col("w").cast("double")) / F.sum("w").cast("double")).alias("_mean")
        )
    if mode:
        aggs.append(F.min_by(F.col(value), F.struct(-F.col("w"), F.col(value))).alias("mode"))
    qcols = []
    for q in quantiles:
        pos = F.lit(float(q)) * (nn - F.lit(1)).cast("double")
        lower = F.floor(pos).cast("bigint")
        frac = pos - lower.cast("double")
        lo_v = value_at_rank(value, lower + F.lit(1)).cast("double")
        hi_v = value_at_rank(value, F.least(lower + F.lit(2), nn)).cast("double")
        name = f"p{int(round(q * 100)):02d}"
        qcols.append(name)
        aggs.append(F.first(frac).alias(f"_f{name}"))
        aggs.append(lo_v.alias(f"_lo{name}"))
        aggs.append(hi_v.alias(f"_hi{name}"))
    out = dist.groupBy(*by).agg(*aggs)
    select = [*[F.col(b) for b in by], F.col("n").cast("bigint").alias("n")]
    if mean:
        select.append(F.col("_mean").alias("mean"))
    if median:
        select.append(F.col("_median").alias("median"))
    if quartiles:
        select += [F.col("_q1").alias("q1"), F.col("_median").alias("q2"), F.col("_q3").alias("q3")]
    if mode:
        select.append(F.col("mode"))
    for name in qcols:
        select.append((F.col(f"_lo{name}") + F.col(f"_f{name}") * (F.col(f"_hi{name}") - F.col(f"_lo{name}"))).alias(name))
    return out.select(*select)


def rank_max(df: DataFrame, by: Sequence[str], value: str, rank_name: str = "rank") -> DataFrame:
    """Adds the ascending rank of ``value`` within ``by`` where ties take the highest
    position, i.e. the number of rows in the group whose value is at most this one.

    The running count is taken over distinct values only and joined back on
    ``(by, value)``, so a group is never sorted row by row.
    """
    dist = value_distribution(df, by, value).select(
        *[F.col(k).alias(f"_r_{k}") for k in by], F.col(value).alias("_r_v"), F.col("cum").alias(rank_name)
    )
    cond = F.col(value).eqNullSafe(F.col("_r_v"))
    for k in by:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return df.join(dist, cond, "left").drop("_r_v", *[f"_r_{k}" for k in by])


def pearson(x: str, y: str) -> Column:
    """Aggregate: population covariance over the product of population deviations; NULL
    when either deviation is 0 (``try_divide`` instead of an ANSI error)."""
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def spearman_max_ties(df: DataFrame, by: Sequence[str], x: str, y: str, **dist_options) -> DataFrame:
    """``by..., n, spearman``: 1 - 6 sum(d^2) / (n (n^2 - 1)) over highest-position ranks."""
    ranked = rank_max(rank_max(df, by, x, "_rx", **dist_options), by, y, "_ry", **dist_options)
    d = (F.col("_rx") - F.col("_ry")).cast("double")
    n = F.count(F.lit(1)).cast("double")
    rho = F.lit(1.0) - F.lit(6.0) * F.sum(d * d) / (n * (n * n - F.lit(1.0)))
    return ranked.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.when(n >= 2, rho).alias("spearman"))


def weighted_mean(value: str, weight: str) -> Column:
    """Aggregate: sum(value * weight) / sum(weight) over rows having both; NULL for zero weight."""
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    num = F.sum(F.when(both, F.col(value).cast("double") * F.col(weight).cast("double")))
    den = F.sum(F.when(both, F.col(weight).cast("double")))
    return F.try_divide(num, den)
