"""Probability models fitted per group.

Each operator estimates its parameter per group of a table (a success rate, a mean
count, a mean and deviation) in one aggregate, then evaluates the distribution as
column arithmetic on the small per-group result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.columns import binomial_cdf_range, normal_cdf, poisson_pmf


def success_rate(df: DataFrame, flag: Column, by: Sequence[str]) -> DataFrame:
    """``by..., trials, p``: rows per group and the share where ``flag`` holds."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("trials"), F.avg(flag.cast("double")).alias("p"))


def binomial_batch_risk(df: DataFrame, flag: Column, n: int, lo: int, hi: int, by: Sequence[str]) -> DataFrame:
    """Chance of between ``lo`` and ``hi`` successes (inclusive) in ``n`` trials at each
    group's rate; an omitted bound is open."""
    rates = success_rate(df, flag, by)
    return rates.withColumn("prob", binomial_cdf_range(F.col("p"), n, lo, hi))


def first_success_probability(df: DataFrame, flag: Column, n: int, by: Sequence[str]) -> DataFrame:
    """Geometric chances: first success exactly on trial ``n``, and within ``n`` trials."""
    rates = success_rate(df, flag, by)
    p = F.col("p")
    return rates.select(
        *by, "trials", "p",
        (F.pow(F.lit(1.0) - p, F.lit(float(n - 1))) * p).alias("on_trial"),
        (F.lit(1.0) - F.pow(F.lit(1.0) - p, F.lit(float(n)))).alias("within"),
    )


def nth_success_probability(df: DataFrame, flag: Column, r: int, n: int, by: Sequence[str]) -> DataFrame:
    """Negative binomial chance that success ``r`` comes exactly on trial ``n``."""
    rates = success_rate(df, flag, by)
    p = F.col("p")
    prob = F.lit(float(math.comb(n - 1, r - 1))) * F.pow(p, F.lit(float(r))) * F.pow(F.lit(1.0) - p, F.lit(float(n - r)))
    return rates.withColumn("prob", prob)


def poisson_count_probability(df: DataFrame, count: str, ks: Sequence[int], by: Sequence[str]) -> DataFrame:
    """Per group and k: chance of exactly k events at the group's mean count. The input
    must include periods (or items) with no events as zero counts."""
    means = df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(F.col(count).cast("double")).alias("mu"))
    k = F.explode(F.array(*[F.lit(int(v)) for v in ks])).alias("k")
    return means.select(*by, "n", "mu", k).withColumn("prob", poisson_pmf(F.col("mu"), F.col("k")))


def poisson_expected_cost(df: DataFrame, count: str, base: float, rate: float, by: Sequence[str]) -> DataFrame:
    """Expected quadratic cost base + rate * E[X^2] = base + rate * (mu + mu^2)."""
    means = df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.avg(F.col(count).cast("double")).alias("mu"))
    mu = F.col("mu")
    return means.withColumn("expected_cost", F.lit(base) + F.lit(rate) * (mu + mu * mu))


def normal_moments(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """``by..., n, mu, sigma`` with the population deviation (divisor n)."""
    x = F.col(col).cast("double")
    return df.groupBy(*by).agg(
        F.count(x).cast("bigint").alias("n"), F.avg(x).alias("mu"), F.stddev_pop(x).alias("sigma")
    )


def normal_fit_curve(df: DataFrame, col: str, by: Sequence[str], steps: int = 60, span: float = 3.0) -> DataFrame:
    """The fitted normal density at ``steps + 1`` even points over mu +/- span sigma
    (groups with zero spread have no curve)."""
    m = normal_moments(df, col, by).where(F.col("sigma") > 0)
    k = F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k")
    x = F.col("mu") - F.lit(span) * F.col("sigma") + F.col("k").cast("double") * F.lit(2 * span / steps) * F.col("sigma")
    z = (F.col("x") - F.col("mu")) / F.col("sigma")
    return (
        m.select(*by, "mu", "sigma", k)
        .withColumn("x", x)
        .select(
            *by, F.col("k").cast("int"), "x",
            (F.exp(-(z * z) / F.lit(2.0)) / (F.col("sigma") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
        )
    )


def normal_range_probability(df: DataFrame, col: str, lo: float | None, hi: float | None, by: Sequence[str]) -> DataFrame:
    """Normal-model chances of a value below ``lo``, above ``hi`` and between them.
    With zero spread the chances are 0 or 1 by where the mean lies (a mean exactly on a
    bound counts as between)."""
    m = normal_moments(df, col, by)
    mu, sigma = F.col("mu"), F.col("sigma")
    flat = sigma == 0
    phi_lo = normal_cdf((F.lit(lo) - mu) / sigma) if lo is not None else F.lit(0.0)
    phi_hi = normal_cdf((F.lit(hi) - mu) / sigma) if hi is not None else F.lit(1.0)
    below_flat = F.when(mu < lo, 1.0).otherwise(0.0) if lo is not None else F.lit(0.0)
    above_flat = F.when(mu > hi, 1.0).otherwise(0.0) if hi is not None else F.lit(0.0)
    return m.select(
        *by, "mu", "sigma",
        F.when(flat, below_flat).otherwise(phi_lo).alias("below"),
        F.when(flat, above_flat).otherwise(F.lit(1.0) - phi_hi).alias("above"),
        F.when(flat, F.lit(1.0) - below_flat - above_flat).otherwise(phi_hi - phi_lo).alias("between"),
    )


def sum_limit_probability(df: DataFrame, col: str, n: int, limit: float, by: Sequence[str]) -> DataFrame:
    """Central-limit chance that the sum of ``n`` draws stays below ``limit``."""
    m = normal_moments(df, col, by)
    mu, sigma = F.col("mu"), F.col("sigma")
    z = (F.lit(limit) - F.lit(float(n)) * mu) / (sigma * F.lit(math.sqrt(n)))
    prob = F.when(sigma == 0, F.when(F.lit(float(n)) * mu < limit, 1.0).otherwise(0.0)).otherwise(normal_cdf(z))
    return m.select(*by, "mu", "sigma", prob.alias("prob"))


def mean_interval(df: DataFrame, col: str, by: Sequence[str], z: float = 1.96) -> DataFrame:
    """mu +/- z sigma / sqrt(n) with the population deviation and the group size n."""
    m = normal_moments(df, col, by)
    half = F.lit(z) * F.col("sigma") / F.sqrt(F.col("n").cast("double"))
    return m.select(
        *by, "n", F.col("mu").alias("mean"), "sigma",
        (F.col("mu") - half).alias("lower"), (F.col("mu") + half).alias("upper"),
    )
