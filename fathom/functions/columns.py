"""Column expressions shared by the operators.

Everything here builds a Catalyst expression: no Python runs per row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at or below U+0020 (the JVM's notion of trimmable white space).
CONTROL_OR_SPACE = "[\\x00-\\x20]"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: str | Column) -> Column:
    """Strip leading and trailing characters at or below U+0020 (tabs and control
    characters included, unlike Spark's ``trim`` which removes spaces only)."""
    return F.regexp_replace(col(c), f"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+$", "")


def trim_whitespace(c: str | Column) -> Column:
    """Strip leading and trailing white space (Java ``\\s`` plus no-break space)."""
    return F.regexp_replace(col(c), "^[\\s\\u00A0]+|[\\s\\u00A0]+$", "")


def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """A pseudo-random number in [0, 1) that depends only on ``seed`` and the values.

    Unlike ``rand()``, the value does not depend on partitioning or row order, so
    samples and splits are repeatable on any cluster layout.
    """
    h = F.xxhash64(F.lit(seed), *[col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") * F.lit(2.0**-53)


def hash_order(seed: int, *cols: str | Column) -> Column:
    """A 64-bit sort key that orders rows pseudo-randomly and repeatably for a seed."""
    return F.xxhash64(F.lit(seed), *[col(c) for c in cols])


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def dot(coefficients: Sequence[float], features: Sequence[str | Column], intercept: float = 0.0) -> Column:
    """``intercept + sum(coefficient * feature)`` as one arithmetic expression."""
    expr = F.lit(float(intercept))
    for b, x in zip(coefficients, features):
        expr = expr + F.lit(float(b)) * col(x).cast("double")
    return expr


def normal_pdf(z: Column) -> Column:
    return F.exp(-(z * z) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))


def normal_cdf(z: Column, terms: int = 120) -> Column:
    """Standard normal distribution function Phi(z).

    Spark has no ``erf``; this uses Marsaglia's series
    Phi(z) = 1/2 + phi(z) * (z + z^3/3 + z^5/(3*5) + ...), which converges for every z,
    summed with ``aggregate`` over ``terms`` terms. Beyond |z| = 8 the result is 0 or 1
    (the true tail is below 1e-15). Absolute error is below about 1e-14 on [-8, 8].
    """
    z2 = z * z
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.struct(z.alias("t"), z.alias("s")),
        lambda acc, k: F.struct(
            (acc["t"] * z2 / (F.lit(2.0) * k + F.lit(1.0))).alias("t"),
            (acc["s"] + acc["t"] * z2 / (F.lit(2.0) * k + F.lit(1.0))).alias("s"),
        ),
        lambda acc: acc["s"],
    )
    raw = F.lit(0.5) + normal_pdf(z) * series
    clamped = F.least(F.lit(1.0), F.greatest(F.lit(0.0), raw))
    return (
        F.when(z.isNull(), F.lit(None).cast("double"))
        .when(z > 8.0, F.lit(1.0))
        .when(z < -8.0, F.lit(0.0))
        .otherwise(clamped)
    )


def log_factorial(n: Column) -> Column:
    """ln(n!) for a non-negative integer column: exact table up to 20, Stirling beyond."""
    nd = n.cast("double")
    stirling = (
        nd * F.log(nd) - nd + F.lit(0.5) * F.log(F.lit(2.0 * math.pi) * nd)
        + F.lit(1.0) / (F.lit(12.0) * nd)
        - F.lit(1.0) / (F.lit(360.0) * F.pow(nd, 3))
        + F.lit(1.0) / (F.lit(1260.0) * F.pow(nd, 5))
    )
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")).cast("double"))).otherwise(stirling)


def poisson_pmf(mu: Column, k: Column) -> Column:
    """exp(-mu) * mu^k / k!; mu = 0 gives 1 at k = 0 and 0 elsewhere (0^0 = 1)."""
    return F.exp(-mu) * F.pow(mu, k.cast("double")) / F.exp(log_factorial(k))


def binomial_cdf_range(p: Column, n: int, lo: int, hi: int) -> Column:
    """P(lo <= X <= hi) for X ~ Binomial(n, p), summed term by term.

    ``pow(0, 0) = 1`` makes p = 0 and p = 1 give their exact limits.
    """
    lo, hi = max(lo, 0), min(hi, n)
    if lo > hi:
        return F.lit(0.0)
    total = None
    for k in range(lo, hi + 1):
        term = F.lit(float(math.comb(n, k))) * F.pow(p, F.lit(float(k))) * F.pow(
            F.lit(1.0) - p, F.lit(float(n - k))
        )
        total = term if total is None else total + term
    return total
