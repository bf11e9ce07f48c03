"""Logistic regression as Spark aggregates.

* :func:`loss_and_gradient` -- mean log loss and its gradient at given parameters, in
  one aggregate (the loss uses the stable form ``max(z, 0) - y z + log1p(exp(-|z|))``).
* :func:`gradient_descent` -- full-batch descent with a cost history and early
  stopping; one aggregate per iteration over persisted rows.
* :func:`fit_logistic_many` -- the exact optimum of ``0.5 |w|^2 + C sum(log loss)`` (intercept
  not penalised), or of the plain log-likelihood when ``c`` is None, by Newton's
  method: each pass sums the gradients and the (d+1)^2 Hessians, and only these
  small matrices reach the driver. It converges in a handful of passes.

Aggregate expressions are generated as SQL text: with many features, building them
node by node through the Column API costs more than running them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.sources.storage import checkpointed


def _q(name: str) -> str:
    return f"`{name}`"


def _linear_sql(theta: Sequence[float], features: Sequence[str]) -> str:
    terms = [repr(float(theta[0]))]
    for t, f in zip(theta[1:], features):
        terms.append(f"({float(t)!r}) * CAST({_q(f)} AS DOUBLE)")
    return " + ".join(terms)


def _loss_sql(z: str, y: str) -> str:
    return f"(greatest({z}, 0D) - CAST({_q(y)} AS DOUBLE) * ({z}) + log1p(exp(-abs({z}))))"


@dataclass
class LogisticModel:
    features: list[str]
    intercept: float | None
    coefficients: list[float | None]
    cost: float | None = None
    iterations: int = 0

    @property
    def theta(self) -> list[float | None]:
        return [self.intercept, *self.coefficients]

    def linear(self) -> Column:
        if self.intercept is None or any(c is None for c in self.coefficients):
            return F.lit(None).cast("double")
        return F.expr(_linear_sql(self.theta, self.features))

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.linear()))

    def predicted(self, threshold: float = 0.5) -> Column:
        """Class 1 when the probability is at least ``threshold`` (exactly 0.5 gives 1)."""
        return F.when(self.probability() >= F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def loss_and_gradient(df: DataFrame, features: Sequence[str], y: str, theta: Sequence[float]) -> tuple[int, float, list[float]]:
    """``(m, mean log loss, mean gradient)`` at ``theta = (intercept, coefficients...)``."""
    z = _linear_sql(theta, features)
    p = f"(1D / (1D + exp(-({z}))))"
    r = f"({p} - CAST({_q(y)} AS DOUBLE))"
    exprs = [F.expr("count(1)").alias("m"), F.expr(f"avg({_loss_sql(z, y)})").alias("cost"), F.expr(f"avg({r})").alias("g0")]
    for i, f in enumerate(features, start=1):
        exprs.append(F.expr(f"avg({r} * CAST({_q(f)} AS DOUBLE))").alias(f"g{i}"))
    row = df.agg(*exprs).first()
    m = int(row["m"])
    if m == 0:
        return 0, float("nan"), [float("nan")] * (len(features) + 1)
    return m, float(row["cost"]), [float(row[f"g{i}"]) for i in range(len(features) + 1)]


def gradient_descent(
    df: DataFrame,
    features: Sequence[str],
    y: str,
    theta: Sequence[float],
    alpha: float,
    iterations: int,
    epsilon: float,
) -> list[tuple[int, list[float], float]]:
    """Full-batch descent: theta <- theta - alpha * gradient, then the cost is recorded.
    Before each iteration it stops when at least three costs are recorded and the last
    two differ by at most ``epsilon``. Returns ``(iteration, theta, cost)`` rows."""
    rows = checkpointed(df.select(*features, y)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = [float(t) for t in theta]
        history: list[tuple[int, list[float], float]] = []
        _, _, grad = loss_and_gradient(rows, features, y, current)
        for it in range(1, iterations + 1):
            if len(history) >= 3 and abs(history[-1][2] - history[-2][2]) <= epsilon:
                break
            current = [t - alpha * g for t, g in zip(current, grad)]
            # The cost at the new theta and the gradient for the next step share one pass.
            _, cost, grad = loss_and_gradient(rows, features, y, current)
            history.append((it, list(current), cost))
        return history
    finally:
        rows.unpersist()


def fit_logistic(df: DataFrame, features: Sequence[str], y: str, c: float | None = None) -> LogisticModel:
    """One model of :func:`fit_logistic_many` on all ``features``."""
    return fit_logistic_many(df, features, y, [(features, c)])[0]


def separates(df: DataFrame, features: Sequence[str], y: str, direction: Sequence[float]) -> bool:
    """Whether ``direction`` (intercept first) has no row of either class on the wrong side, and some on the
    right one. Then the likelihood grows for ever along it. Rows on the border may belong to both classes."""
    side = f"(2D * CAST({_q(y)} AS DOUBLE) - 1D) * ({_linear_sql(direction, features)})"
    row = df.agg(F.expr(f"min({side})").alias("least"), F.expr(f"max({side})").alias("most")).first()
    return row["most"] is not None and row["most"] > 0 and row["least"] >= -1e-6 * row["most"]


def decision_boundary(df: DataFrame, model: LogisticModel, x1: str, x2: str, steps: int = 50) -> DataFrame:
    """``step, <x1>, <x2>``: the line theta0 + theta1 x1 + theta2 x2 = 0 of a two-feature
    model on ``steps`` even x1 values over the joint range of both features (x2 NULL
    when theta2 is 0)."""
    t0, t1, t2 = model.theta
    rng = df.agg(
        F.least(F.min(x1), F.min(x2)).alias("_lo"), F.greatest(F.max(x1), F.max(x2)).alias("_hi")
    )
    gen = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("step")
    v1 = F.when(F.col("step") == steps - 1, F.col("_hi")).otherwise(
        F.col("_lo") + F.col("step").cast("double") * (F.col("_hi") - F.col("_lo")) / F.lit(float(max(steps - 1, 1)))
    )
    v2 = F.when(F.lit(t2) != 0, -(F.lit(t0) + F.lit(t1) * F.col(x1)) / F.lit(t2)) if t2 is not None else F.lit(None).cast("double")
    return rng.select("_lo", "_hi", gen).select(F.col("step").cast("int"), v1.alias(x1)).select("step", x1, v2.alias(x2))


def accuracy(y: str, predicted: Column) -> Column:
    """Aggregate: share of rows whose prediction equals the label."""
    return F.avg((F.col(y) == predicted).cast("double"))


def score_cutoffs(df: DataFrame, score: Column, label: str, cutoffs: Sequence[int]) -> DataFrame:
    """``cutoff, hits, false_alarms, misses, precision, recall``: how well calling rows with at least
    ``cutoff`` positive agrees with ``label``.

    All cutoffs come from one count per distinct score and label. Shares without rows are NULL.
    """
    counts = df.groupBy(score.alias("score"), F.col(label).alias("truth")).agg(F.count(F.lit(1)).alias("n"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    rows = []
    for cutoff in cutoffs:
        called = F.col("score") >= cutoff
        rows.append(F.struct(
            F.lit(cutoff).alias("cutoff"), total(called & F.col("truth")).alias("hits"),
            total(called & ~F.col("truth")).alias("false_alarms"), total(~called & F.col("truth")).alias("misses"),
        ))
    hits = F.col("hits").cast("double")
    return counts.agg(F.array(*rows).alias("rows")).select(F.inline("rows")).withColumns({
        "precision": F.try_divide(hits, F.col("hits") + F.col("false_alarms")),
        "recall": F.try_divide(hits, F.col("hits") + F.col("misses")),
    })


def _multi_pass(df: DataFrame, features: Sequence[str], y: str, thetas: np.ndarray) -> list[tuple[float, float, np.ndarray, np.ndarray]]:
    """One pass over the rows for K parameter vectors at once (``thetas`` is K x d):
    per model the row count, summed log loss, gradient and Hessian of the summed loss.
    Each partition computes its NumPy partial sums; Spark adds them up by key."""
    import pandas as pd

    feats = list(features)
    d = len(feats) + 1
    k_models = thetas.shape[0]
    upper = np.triu_indices(d)
    per_model = 2 + d + len(upper[0])
    th = np.asarray(thetas, dtype=float)

    def partials(batches):
        acc = np.zeros((k_models, per_model))
        for b in batches:
            x = np.column_stack([np.ones(len(b))] + [b[f].to_numpy(dtype=float) for f in feats])
            yv = b[y].to_numpy(dtype=float)
            z = x @ th.T
            p = 1.0 / (1.0 + np.exp(-z))
            for k in range(k_models):
                zk, pk = z[:, k], p[:, k]
                acc[k, 0] += len(b)
                acc[k, 1] += float(np.sum(np.maximum(zk, 0.0) - yv * zk + np.log1p(np.exp(-np.abs(zk)))))
                acc[k, 2 : 2 + d] += x.T @ (pk - yv)
                acc[k, 2 + d :] += (x.T @ (x * (pk * (1.0 - pk))[:, None]))[upper]
        flat = acc.ravel()
        yield pd.DataFrame({"k": np.arange(len(flat), dtype=np.int32), "v": flat})

    sums = (
        df.select(*[F.col(c).cast("double") for c in [*feats, y]])
        .mapInPandas(partials, "k int, v double")
        .groupBy("k")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    flat = np.zeros(k_models * per_model)
    for r in sums:
        flat[r["k"]] = float(r["v"])
    out = []
    for k in range(k_models):
        row = flat[k * per_model : (k + 1) * per_model]
        hess = np.zeros((d, d))
        hess[upper] = row[2 + d :]
        hess = hess + np.triu(hess, 1).T
        out.append((row[0], row[1], row[2 : 2 + d].copy(), hess))
    return out


def fit_logistic_many(
    df: DataFrame,
    features: Sequence[str],
    y: str,
    specs: Sequence[tuple[Sequence[str], float | None]],
    max_passes: int = 200,
    tol: float = 1e-12,
) -> list[LogisticModel]:
    """Fit several logistic models over the same rows in lock-step.

    Each spec is ``(feature subset, c)``: the subset of ``features`` the model uses and its
    penalty c: the model minimises 0.5 |w|^2 + c * sum(log loss). None stands for maximum likelihood. Every pass
    over the data evaluates all models' current Newton candidates together, so a sweep of nine penalties or a
    comparison of four feature sets costs the passes of one fit.

    Coefficients are NULL without rows, and for maximum likelihood also where the classes can be separated, even
    if they touch: then no finite maximum exists. A fit that doesn't converge is an error.
    """
    feats = list(features)
    d = len(feats) + 1
    rows = checkpointed(df.select(*feats, y)).persist(StorageLevel.MEMORY_AND_DISK)
    n_models = len(specs)
    idx = [np.array([0] + [1 + feats.index(f) for f in subset]) for subset, _ in specs]
    cs = [c for _, c in specs]

    def objective(k, loss, theta):
        if cs[k] is None:
            return loss
        return 0.5 * float(theta[1:] @ theta[1:]) + cs[k] * loss

    def direction(k, theta, grad, hess):
        s = idx[k]
        g, h = grad[s].copy(), hess[np.ix_(s, s)].copy()
        if cs[k] is not None:
            pen = np.eye(len(s))
            pen[0, 0] = 0.0
            g = cs[k] * g + pen @ theta[s]
            h = cs[k] * h + pen
        step = np.zeros(d)
        try:
            step[s] = np.linalg.solve(h, g)
        except np.linalg.LinAlgError:
            step[s] = np.linalg.lstsq(h, g, rcond=None)[0]
        return step

    try:
        theta = np.zeros((n_models, d))
        first = _multi_pass(rows, feats, y, theta)
        obj = np.array([objective(k, first[k][1], theta[k]) for k in range(n_models)])
        grads = [r[2] for r in first]
        hessians = [r[3] for r in first]
        n_rows = first[0][0] if first else 0.0
        losses = np.array([r[1] for r in first])
        steps = [direction(k, theta[k], grads[k], hessians[k]) for k in range(n_models)]
        t = np.ones(n_models)
        done = np.full(n_models, n_rows == 0)
        taken = np.zeros(n_models, dtype=int)
        endless = done.copy()
        for _ in range(max_passes):
            if done.all():
                break
            cand = np.array([theta[k] if done[k] else theta[k] - t[k] * steps[k] for k in range(n_models)])
            res = _multi_pass(rows, feats, y, cand)
            for k in range(n_models):
                if done[k]:
                    continue
                new_obj = objective(k, res[k][1], cand[k])
                if new_obj <= obj[k] + 1e-12 * abs(obj[k]) or t[k] < 1e-8:
                    moved = np.max(np.abs(cand[k] - theta[k]))
                    improvement = obj[k] - new_obj
                    theta[k], obj[k], losses[k] = cand[k], new_obj, res[k][1]
                    grads[k], hessians[k] = res[k][2], res[k][3]
                    if moved <= tol * (1.0 + np.max(np.abs(theta[k]))) or 0 <= improvement <= 1e-15 * max(1.0, abs(obj[k])):
                        done[k] = True
                    taken[k] += 1
                    # Where a maximum exists, Newton's method is there within a few steps. Otherwise its steps soon
                    # point along the border between the classes.
                    if cs[k] is None and (done[k] or taken[k] > 10) and separates(rows, feats, y, -steps[k]):
                        done[k] = endless[k] = True
                    if not done[k]:
                        steps[k] = direction(k, theta[k], grads[k], hessians[k])
                        t[k] = 1.0
                else:
                    t[k] *= 0.5
        if not done.all():
            raise RuntimeError(f"no convergence after {max_passes} passes")
        models = []
        for k in range(n_models):
            subset = list(specs[k][0])
            if endless[k]:
                models.append(LogisticModel(subset, None, [None] * len(subset)))
                continue
            coef = [float(theta[k][1 + feats.index(f)]) for f in subset]
            models.append(LogisticModel(subset, float(theta[k][0]), coef, float(losses[k] / n_rows)))
        return models
    finally:
        rows.unpersist()
