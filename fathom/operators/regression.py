"""Linear regression as Spark aggregates.

Every fit makes one pass over the data: a single ``agg`` of means and population
covariances (Spark's covariance aggregates are numerically stable, unlike raw sums of
squares). Only the d x d moment matrix reaches the driver, where the normal
equations are solved; the data never does. Gradient descent on a squared loss is
driven by the same moments, since they determine every step exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.columns import dot


@dataclass
class Moments:
    """Means and population (co)variances of features and target over ``n`` rows."""

    n: int
    features: list[str]
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray
    cov_xy: np.ndarray
    var_y: float


def moments(df: DataFrame, features: Sequence[str], y: str) -> Moments:
    """One aggregate over the rows where the target and every feature are present."""
    feats = list(features)
    complete = df.where(F.col(y).isNotNull())
    for f in feats:
        complete = complete.where(F.col(f).isNotNull())
    cast = {c: F.col(c).cast("double") for c in [*feats, y]}
    aggs: list[Column] = [F.count(F.lit(1)).alias("n"), F.avg(cast[y]).alias("my"), F.var_pop(cast[y]).alias("vy")]
    for i, a in enumerate(feats):
        aggs.append(F.avg(cast[a]).alias(f"m{i}"))
        aggs.append(F.covar_pop(cast[a], cast[y]).alias(f"cy{i}"))
        for j in range(i, len(feats)):
            aggs.append(F.covar_pop(cast[a], cast[feats[j]]).alias(f"c{i}_{j}"))
    row = complete.agg(*aggs).first()
    d = len(feats)
    n = int(row["n"])

    def val(v):
        return float("nan") if v is None else float(v)

    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = val(row[f"c{i}_{j}"])
    return Moments(
        n=n,
        features=feats,
        mean_x=np.array([val(row[f"m{i}"]) for i in range(d)]),
        mean_y=val(row["my"]),
        cov_xx=cov,
        cov_xy=np.array([val(row[f"cy{i}"]) for i in range(d)]),
        var_y=val(row["vy"]),
    )


@dataclass
class LinearModel:
    """``y = intercept + sum(coefficient * feature)``."""

    features: list[str]
    intercept: float | None
    coefficients: list[float | None]
    n: int
    extra: dict = field(default_factory=dict)

    def terms(self, intercept_name: str = "intercept") -> list[tuple[str, float | None]]:
        return [(intercept_name, self.intercept), *zip(self.features, self.coefficients)]

    def prediction(self) -> Column:
        if self.intercept is None or any(c is None for c in self.coefficients):
            return F.lit(None).cast("double")
        return dot(self.coefficients, self.features, self.intercept)

    def to_frame(self, spark: SparkSession, intercept_name: str = "intercept", term_col: str = "term") -> DataFrame:
        return spark.createDataFrame(
            [(t, None if c is None else float(c)) for t, c in self.terms(intercept_name)],
            f"{term_col} string, coefficient double",
        )


def solve_least_squares(m: Moments) -> LinearModel:
    """Least squares with an intercept from moments.

    The normal equations are solved on the correlation matrix, where features of very
    different sizes weigh the same, over the directions in which the features vary. If
    some feature is constant or depends on others, the minimiser is not unique and the one
    of least Euclidean norm over (intercept, coefficients) is returned.
    """
    d = len(m.features)
    if m.n == 0 or not np.all(np.isfinite(m.cov_xx)):
        return LinearModel(m.features, None, [None] * d, m.n)
    scale = np.sqrt(np.clip(np.diag(m.cov_xx), 0, None))
    scale[scale == 0] = 1.0  # a constant feature: its row and column are zero
    values, directions = np.linalg.eigh(m.cov_xx / np.outer(scale, scale))
    varies = values > 1e-10
    found, free = directions[:, varies], directions[:, ~varies]
    beta = found @ ((found.T @ (m.cov_xy / scale)) / values[varies]) / scale
    solution = np.concatenate([[m.mean_y - beta @ m.mean_x], beta])
    if free.size:
        # Moving along these directions changes no prediction.
        moves = free / scale[:, None]
        moves = np.vstack([-m.mean_x @ moves, moves])
        solution = solution - moves @ np.linalg.lstsq(moves, solution, rcond=None)[0]
    return LinearModel(m.features, float(solution[0]), [float(b) for b in solution[1:]], m.n)


def fit_least_squares(df: DataFrame, features: Sequence[str], y: str) -> LinearModel:
    """Multiple regression with an intercept over complete rows (one pass)."""
    return solve_least_squares(moments(df, features, y))


def fit_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """``m, slope, intercept, r2`` of the least-squares line of ``y`` on ``x``; NULL
    slope, intercept and R^2 with fewer than two rows or a constant ``x``."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    agg = both.agg(
        F.count(F.lit(1)).alias("m"),
        F.covar_pop(xd, yd).alias("cxy"),
        F.var_pop(xd).alias("vx"),
        F.var_pop(yd).alias("vy"),
        F.avg(xd).alias("mx"),
        F.avg(yd).alias("my"),
    )
    ok = (F.col("m") >= 2) & (F.col("vx") > 0)
    slope = F.try_divide(F.col("cxy"), F.col("vx"))
    return agg.select(
        F.col("m").cast("bigint").alias("m"),
        F.when(ok, slope).alias("slope"),
        F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, F.try_divide(F.col("cxy") * F.col("cxy"), F.col("vx") * F.col("vy"))).alias("r2"),
    )


def r2_score(y: str, prediction: Column) -> Column:
    """Aggregate: 1 - SSE / SST over the rows it runs on (negative on poor held-out fits)."""
    err = F.col(y).cast("double") - prediction
    return F.lit(1.0) - F.try_divide(F.avg(err * err), F.var_pop(F.col(y).cast("double")))


def squared_error_cost(theta0: float, theta1: float, mean_x: float, var_x: float, mean_y: float, var_y: float, cov_xy: float) -> float:
    """(1/2m) sum((theta0 + theta1 x - y)^2) from centred moments of one feature."""
    mean_r = theta0 + theta1 * mean_x - mean_y
    var_r = theta1 * theta1 * var_x - 2.0 * theta1 * cov_xy + var_y
    return 0.5 * (mean_r * mean_r + var_r)


def linear_gradient_descent(
    mean_x: float,
    var_x: float,
    mean_y: float,
    var_y: float,
    cov_xy: float,
    alpha: float,
    iterations: int,
    theta: tuple[float, float] = (0.0, 0.0),
) -> list[tuple[int, float, float, float]]:
    """Full-batch descent on (1/2m) sum((theta0 + theta1 x - y)^2) for one feature.

    Each iteration updates theta with the mean gradient, then records the cost. Before
    an iteration it stops when at least three costs are recorded and the last two are
    equal. Returns ``(iteration, theta0, theta1, cost)`` per performed iteration.
    """
    t0, t1 = theta
    history: list[tuple[int, float, float, float]] = []
    for it in range(1, iterations + 1):
        if len(history) >= 3 and history[-1][3] == history[-2][3]:
            break
        mean_r = t0 + t1 * mean_x - mean_y
        # mean(r * x) = mean_r * mean_x + cov(r, x), cov(r, x) = t1 var_x - cov_xy
        g0 = mean_r
        g1 = mean_r * mean_x + t1 * var_x - cov_xy
        t0, t1 = t0 - alpha * g0, t1 - alpha * g1
        history.append((it, t0, t1, squared_error_cost(t0, t1, mean_x, var_x, mean_y, var_y, cov_xy)))
    return history


def standardized(m: Moments) -> Moments | None:
    """The moments of the features after (x - mean) / sample stddev; None if one has no spread."""
    spread = np.diag(m.cov_xx) if m.n > 1 else np.zeros(1)
    if not (spread > 0).all():
        return None
    s = np.sqrt(spread * m.n / (m.n - 1))
    return replace(m, mean_x=np.zeros(len(s)), cov_xx=m.cov_xx / np.outer(s, s), cov_xy=m.cov_xy / s)


def mean_squared_cost(m: Moments, theta: np.ndarray) -> float:
    """(1/2n) sum((theta0 + theta . x - y)^2) for any number of features, from moments alone."""
    offset = theta[0] + theta[1:] @ m.mean_x - m.mean_y
    return float(0.5 * (offset**2 + theta[1:] @ m.cov_xx @ theta[1:] - 2 * theta[1:] @ m.cov_xy + m.var_y))


def descend(m: Moments, alpha: float, iterations: int, start: Sequence[float] | None = None) -> list[tuple[np.ndarray, float]]:
    """Full-batch gradient descent on :func:`mean_squared_cost`: theta and its cost after each iteration.

    The moments determine every gradient exactly, so the rows are read once, whatever the number of iterations.
    """
    theta = np.zeros(len(m.features) + 1) if start is None else np.array(start, dtype=float)
    history = []
    for _ in range(iterations):
        offset = theta[0] + theta[1:] @ m.mean_x - m.mean_y
        gradient = np.concatenate([[offset], offset * m.mean_x + m.cov_xx @ theta[1:] - m.cov_xy])
        theta = theta - alpha * gradient
        history.append((theta, mean_squared_cost(m, theta)))
    return history


@dataclass
class LineMoments:
    """Centred moments of one feature x and a target y over m rows."""

    m: int
    mean_x: float
    var_x: float
    mean_y: float
    var_y: float
    cov_xy: float


def line_moments(df: DataFrame, x: str, y: str, standardize: bool = False) -> LineMoments:
    """One aggregate over rows having both values. With ``standardize`` the feature is
    replaced by (x - mean) / s (s with divisor m - 1), whose moments follow exactly."""
    both = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    r = both.agg(
        F.count(F.lit(1)).alias("m"), F.avg(xd).alias("mx"), F.var_pop(xd).alias("vx"), F.stddev_samp(xd).alias("sx"),
        F.avg(yd).alias("my"), F.var_pop(yd).alias("vy"), F.covar_pop(xd, yd).alias("cxy"),
    ).first()
    m = int(r["m"])
    if not standardize:
        return LineMoments(m, float(r["mx"] or 0.0), float(r["vx"] or 0.0), float(r["my"] or 0.0), float(r["vy"] or 0.0), float(r["cxy"] or 0.0))
    s = r["sx"]
    if m < 2 or not s:
        raise ValueError(f"need at least two rows with a varying feature to standardise, got m={m}")
    return LineMoments(m, 0.0, (m - 1) / m, float(r["my"]), float(r["vy"]), float(r["cxy"]) / float(s))


def fit_mean_baseline(df: DataFrame, y: str, by: Sequence[str] = ()) -> DataFrame:
    """The constant model per group: ``m``, the mean as ``prediction`` and its cost
    sum((mean - y)^2) / 2m, which is half the population variance."""
    yd = F.col(y).cast("double")
    rows = df.where(F.col(y).isNotNull())
    aggs = [F.count(F.lit(1)).cast("bigint").alias("m"), F.avg(yd).alias("prediction"), (F.var_pop(yd) / F.lit(2.0)).alias("cost")]
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def learning_rate_curves(spark: SparkSession, mo: LineMoments, alphas: Sequence[float], iterations: int) -> DataFrame:
    """``alpha, iteration, cost``: descent histories for several step sizes, all driven by
    the same moments (the data is read once, however many rates)."""
    rows = []
    for a in alphas:
        for it, _, _, cost in linear_gradient_descent(mo.mean_x, mo.var_x, mo.mean_y, mo.var_y, mo.cov_xy, a, iterations):
            rows.append((float(a), it, cost))
    return spark.createDataFrame(rows, "alpha double, iteration int, cost double")


def cost_surface(
    spark: SparkSession, mo: LineMoments, theta0_range: tuple[float, float], theta1_range: tuple[float, float], steps: int = 100
) -> DataFrame:
    """``i, j, theta0, theta1, cost`` over an even ``steps`` x ``steps`` grid of parameters
    (ends included). The grid is generated by Spark and priced from the moments."""

    def axis(idx, lo, hi):
        return F.when(idx == steps - 1, F.lit(hi)).otherwise(F.lit(lo) + idx.cast("double") * F.lit((hi - lo) / (steps - 1)))

    grid = spark.range(steps * steps).select(
        (F.col("id") / steps).cast("int").alias("i"), (F.col("id") % steps).cast("int").alias("j")
    )
    g = grid.select("i", "j", axis(F.col("i"), *theta0_range).alias("theta0"), axis(F.col("j"), *theta1_range).alias("theta1"))
    mean_r = F.col("theta0") + F.col("theta1") * F.lit(mo.mean_x) - F.lit(mo.mean_y)
    var_r = F.col("theta1") * F.col("theta1") * F.lit(mo.var_x) - F.lit(2.0) * F.col("theta1") * F.lit(mo.cov_xy) + F.lit(mo.var_y)
    return g.select("i", "j", "theta0", "theta1", (F.lit(0.5) * (mean_r * mean_r + var_r)).alias("cost"))


def surface_grid(ranges: DataFrame, x: str, y: str, predicted: Column, steps: int = 50) -> DataFrame:
    """``i, j, <x>, <y>, predicted``: a fitted surface, an expression over both features, on an even
    ``steps`` x ``steps`` grid. ``ranges`` has one row with low_<x>, high_<x>, low_<y> and high_<y>."""

    def axis(step: str, name: str) -> Column:
        low, high = F.col(f"low_{name}"), F.col(f"high_{name}")
        between = low + F.col(step).cast("double") * (high - low) / F.lit(float(steps - 1))
        return F.when(F.col(step) == steps - 1, high).otherwise(between).alias(name)

    steps_of = F.sequence(F.lit(0), F.lit(steps - 1))
    grid = ranges.select("*", F.explode(steps_of).alias("i")).select("*", F.explode(steps_of).alias("j"))
    return grid.select("i", "j", axis("i", x), axis("j", y)).select("*", predicted.alias("predicted"))


def even_grid(lo: Column, hi: Column, steps: int, step_name: str = "step") -> tuple[Column, Column]:
    """(generator of step indexes, value at the step) for ``steps`` even points from lo to hi."""
    gen = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias(step_name)
    val = F.when(F.col(step_name) == steps - 1, hi).otherwise(
        lo + F.col(step_name).cast("double") * (hi - lo) / F.lit(float(max(steps - 1, 1)))
    )
    return gen, val


def prediction_grid(df: DataFrame, x: str, line: DataFrame, steps: int = 50) -> DataFrame:
    """``step, <x>, predicted``: a fitted line (one row with ``slope`` and ``intercept``)
    evaluated on ``steps`` even values over the observed range of ``x``."""
    rng = df.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    gen, val = even_grid(F.col("_lo"), F.col("_hi"), steps)
    return (
        rng.crossJoin(line.select("slope", "intercept"))
        .select("_lo", "_hi", "slope", "intercept", gen)
        .select(F.col("step").cast("int"), val.alias(x), (F.col("intercept") + F.col("slope") * val).alias("predicted"))
    )
