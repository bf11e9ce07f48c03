"""Regression, logistic fits, k-means and k-NN against NumPy and brute force."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.operators import classification, cluster, knn, regression
from fathom.plans import admissions, crime, passengers, postings


def test_least_squares_matches_numpy(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    rows = crime.fitted_rows(spark, sf, year=None).select("population", "report_year", "violent_crimes").collect()
    x = np.array([[1.0, r[0], r[1]] for r in rows])
    y = np.array([r[2] for r in rows])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    got = crime.crime_two_feature_fit(spark, sf).collect()
    coef = {r["term"]: r["coefficient"] for r in got}
    assert [coef["intercept"], coef["population"], coef["report_year"]] == pytest.approx(list(want), rel=1e-7)
    assert got[0]["m"] == len(rows)


def test_rank_deficient_least_squares_is_least_norm(spark):
    # Made-up rows whose second feature is twice the first.
    pts = [(1.0, 2.0, 3.0), (2.0, 4.0, 5.5), (3.0, 6.0, 6.9), (4.0, 8.0, 9.2)]
    df = spark.createDataFrame(pts, "a double, b double, y double")
    model = regression.fit_least_squares(df, ["a", "b"], "y")
    x = np.array([[1.0, a, b] for a, b, _ in pts])
    want = np.linalg.pinv(x) @ np.array([p[2] for p in pts])
    assert [model.intercept, *model.coefficients] == pytest.approx(list(want), rel=1e-8, abs=1e-10)


def test_gradient_descent_matches_rowwise_numpy(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    rows = crime.fitted_rows(spark, sf).select("population", "violent_crimes").collect()
    pop = np.array([r[0] for r in rows])
    y = np.array([r[1] for r in rows])
    x = (pop - pop.mean()) / pop.std(ddof=1)
    m = len(y)
    theta = np.zeros(2)
    costs = []
    for _ in range(100):
        if len(costs) >= 3 and costs[-1] == costs[-2]:
            break
        r = theta[0] + theta[1] * x - y
        theta = theta - 0.1 / m * np.array([r.sum(), (r * x).sum()])
        costs.append(((theta[0] + theta[1] * x - y) ** 2).sum() / (2 * m))
    got = crime.crime_population_gd(spark, sf).orderBy("iteration").collect()
    assert len(got) == len(costs)
    assert [r["cost"] for r in got] == pytest.approx(costs, rel=1e-9)
    assert [got[-1]["theta0"], got[-1]["theta1"]] == pytest.approx(list(theta), rel=1e-9)


def _admission_arrays(spark, sf):
    rows = admissions.model_rows(spark, sf).select("exam_one", "exam_two", "is_admitted").collect()
    x = np.array([[1.0, r[0], r[1]] for r in rows])
    y = np.array([float(r[2]) for r in rows])
    return x, y


def test_logistic_mle_matches_numpy_newton(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    x, y = _admission_arrays(spark, sf)
    theta = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ theta))
        theta -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (p - y))
    got = {r["term"]: r["coefficient"] for r in admissions.admission_logistic_mle(spark, sf).collect()}
    assert [got["intercept"], got["exam_one"], got["exam_two"]] == pytest.approx(list(theta), rel=1e-7)


def test_separable_classes_give_null_coefficients(spark):
    # Made-up, perfectly separated rows.
    df = spark.createDataFrame([(float(v), 1 if v > 5 else 0) for v in range(11)], "x double, y int")
    model = classification.fit_logistic(df, ["x"], "y", c=None)
    assert model.intercept is None and model.coefficients == [None]


def test_classes_that_only_touch_give_null_coefficients(spark):
    # Made-up rows: both classes at 5, or on a slanted line in two dimensions, or one class only.
    touching = spark.createDataFrame([(float(v), float(v % 3), int(v > 5)) for v in range(11)] + [(5.0, 1.0, 1)], "x double, z double, y int")
    assert classification.fit_logistic(touching, ["x"], "y").coefficients == [None]
    slanted = [(a, b, int(a + 2 * b > 60)) for a in range(0, 61, 5) for b in range(0, 61, 5)] + [(20, 20, 1), (40, 10, 1), (0, 30, 1)]
    rows = spark.createDataFrame([(float(a), float(b), y) for a, b, y in slanted], "x double, z double, y int")
    assert classification.fit_logistic(rows, ["x", "z"], "y").theta == [None] * 3
    assert classification.fit_logistic(rows.where("y = 1"), ["x"], "y").theta == [None] * 2
    assert classification.fit_logistic(rows.limit(0), ["x"], "y").theta == [None] * 2
    # One row on the wrong side is enough for a maximum.
    wrong = spark.createDataFrame([(4.9, 0.0, 1)], rows.schema)
    model = classification.fit_logistic(touching.union(wrong), ["x"], "y")
    assert 1 < model.coefficients[0] < 1000 and model.cost > 0


def test_fits_that_do_not_converge_are_errors(spark):
    rows = spark.createDataFrame([(float(v), v % 2) for v in range(10)], "x double, y int")
    with pytest.raises(RuntimeError):
        classification.fit_logistic_many(rows, ["x"], "y", [(["x"], 1.0)], max_passes=1)


def test_logistic_gradient_descent_matches_numpy(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    x, y = _admission_arrays(spark, sf)
    theta = np.array([-24.0, 0.2, 0.2])
    costs, thetas = [], []
    for _ in range(500):
        if len(costs) >= 3 and abs(costs[-1] - costs[-2]) <= 1e-4:
            break
        p = 1 / (1 + np.exp(-x @ theta))
        theta = theta - 0.001 * x.T @ (p - y) / len(y)
        p = 1 / (1 + np.exp(-x @ theta))
        costs.append(float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))))
        thetas.append(theta.copy())
    got = admissions.admission_logistic_gd(spark, sf).orderBy("iteration").collect()
    assert [r["cost"] for r in got] == pytest.approx(costs, rel=1e-9)
    assert [got[-1]["theta0"], got[-1]["theta1"], got[-1]["theta2"]] == pytest.approx(list(thetas[-1]), rel=1e-9)
    assert admissions.admission_loss_at_theta(spark, sf).where("name = 'zero'").first()["cost"] == pytest.approx(math.log(2))


def test_l2_logistic_matches_numpy(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    feats = passengers.ENGINEERED_FEATURES
    rows = passengers.passenger_feature_frame(passengers.passengers(spark, sf)).where(F.col("survived").isNotNull())
    data = rows.select(*feats, "survived").collect()
    x = np.array([[1.0, *[float(r[f]) for f in feats]] for r in data])
    y = np.array([float(r["survived"]) for r in data])
    c = 1.0
    pen = np.eye(x.shape[1])
    pen[0, 0] = 0
    theta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ theta))
        g = c * x.T @ (p - y) + pen @ theta
        h = c * x.T @ (x * (p * (1 - p))[:, None]) + pen
        theta -= np.linalg.solve(h, g)
    model = classification.fit_logistic(rows, feats, "survived", c=c)
    assert model.theta == pytest.approx(list(theta), rel=1e-6, abs=1e-9)


def _brute_kmeans(points, centres, eta=20.0, max_iter=120):
    def nearest(p, cs):
        return min(range(len(cs)), key=lambda i: ((p[0] - cs[i][0]) ** 2 + (p[1] - cs[i][1]) ** 2, i))

    def trunc(s, n):
        return (abs(s) // n) * (1 if s >= 0 else -1)

    steps = 0
    cs = list(centres)
    while steps < max_iter:
        groups = {}
        for p in points:
            groups.setdefault(nearest(p, cs), []).append(p)
        new = []
        for i, c in enumerate(cs):
            g = groups.get(i)
            if not g:
                new.append(c)
            else:
                sx, sy = sum(p[0] for p in g), sum(p[1] for p in g)
                new.append((trunc(sx, len(g)), trunc(sy, len(g))))
        shift = sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(cs, new))
        cs = new
        steps += 1
        if shift < eta:
            break
    return cs, steps


def test_kmeans_fixtures(spark):
    at_rest = spark.createDataFrame([(1, 1), (-1, -1)], "x bigint, y bigint")
    r = cluster.kmeans(at_rest, [(1, 1), (-1, -1)])
    assert r.centres == [(1, 1), (-1, -1)] and r.steps == 1
    pts = spark.createDataFrame([(s * v, s * v) for v in (1, 2, 3) for s in (1, -1)], "x bigint, y bigint")
    step = cluster.update_centres(cluster.compact_points(pts), [(1, 1), (-1, -1)])
    assert step.new == [(2, 2), (-2, -2)] and step.shifts == [2, 2]


def test_kmeans_truncates_toward_zero(spark):
    pts = spark.createDataFrame([(0, -3), (0, -4)], "x bigint, y bigint")
    step = cluster.update_centres(cluster.compact_points(pts), [(0, 0)])
    assert step.new == [(0, -3)]


def test_kmeans_matches_brute_force(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    pts = [(r["x"], r["y"]) for r in postings.vectorize_questions(spark, sf).collect()]
    want_centres, want_steps = _brute_kmeans(pts, postings.initial_centres())
    got = postings.kmeans_fixed_seeds(spark, sf).orderBy("centre_index").collect()
    assert [(r["x"], r["y"]) for r in got] == want_centres
    assert {r["steps"] for r in got} == {want_steps}
    assert sum(r["points"] for r in got) == len(pts)


def test_knn_grid_matches_brute_force(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    train = admissions.applicants(spark, sf).where("exam_one IS NOT NULL AND exam_two IS NOT NULL")
    rows = train.select("applicant_id", "exam_one", "exam_two", "is_admitted").collect()
    got = {(r["k"], r["i"], r["j"]): r["predicted"] for r in admissions.admission_knn_grid(spark, sf).collect()}
    xs = knn.grid_axis(min(r[1] for r in rows), max(r[1] for r in rows), 50)
    ys = knn.grid_axis(min(r[2] for r in rows), max(r[2] for r in rows), 50)
    ids = np.array([r[0] for r in rows])
    px = np.array([r[1] for r in rows])
    py = np.array([r[2] for r in rows])
    lab = np.array([r[3] for r in rows])
    for i in range(0, 50, 3):
        for j in range(0, 50, 3):
            d = (px - xs[i]) ** 2 + (py - ys[j]) ** 2
            order = np.lexsort((ids, d))
            for k in (1, 3, 9):
                ones = int(lab[order[:k]].sum())
                assert got[(k, i, j)] == (1 if ones > k - ones else 0), (k, i, j)
    assert len(got) == 3 * 50 * 50


def test_knn_ties_break_by_smaller_id(spark):
    # Made-up rows: two rows at the same position with different labels.
    df = spark.createDataFrame([(2, 0.0, 0.0, 1), (1, 0.0, 0.0, 0), (3, 10.0, 10.0, 1)], "id bigint, a double, b double, lab int")
    out = {(r["i"], r["j"]): r["predicted"] for r in knn.knn_grid(df, "a", "b", "lab", "id", [1], steps=2).collect()}
    assert out[(0, 0)] == 0 and out[(1, 1)] == 1


def test_quadratic_surface_matches_numpy(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    rows = crime.fitted_rows(spark, sf, year=None).select("population", "report_year", "violent_crimes").collect()
    pop = np.array([r[0] for r in rows])
    yr = np.array([float(r[1]) for r in rows])
    y = np.array([r[2] for r in rows])
    p = (pop - pop.mean()) / pop.std(ddof=1)
    t = (yr - yr.mean()) / yr.std(ddof=1)
    x = np.column_stack([np.ones(len(p)), p, t, p * t, p * p, t * t])
    want = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in crime.crime_quadratic_surface(spark, sf).collect()}
    assert [got[k] for k in ("one", "p", "t", "pt", "p2", "t2")] == pytest.approx(list(want), rel=1e-7, abs=1e-6)


def _recent_crimes(spark, data_root):
    """Standardised population and year, and violent crimes, after 2000."""
    rows = crime.recent_rows(spark, os.path.join(data_root, "sf0.01")).select("population", "report_year", "violent_crimes").collect()
    raw = np.array([tuple(map(float, r)) for r in rows])
    z = (raw - raw.mean(axis=0)) / raw.std(axis=0, ddof=1)
    return z[:, 0], z[:, 1], raw[:, 2]


def test_two_feature_descent_matches_numpy(spark, data_root):
    p, t, y = _recent_crimes(spark, data_root)
    x, theta = np.column_stack([np.ones(len(p)), p, t]), np.zeros(3)
    got = crime.crime_two_feature_gd(spark, os.path.join(data_root, "sf0.01")).orderBy("iteration").collect()
    assert [r.iteration for r in got] == list(range(1, 101))
    for r in got:
        theta = theta - 0.1 * x.T @ (x @ theta - y) / len(y)
        assert [r.theta0, r.theta1, r.theta2] == pytest.approx(list(theta), rel=1e-9, abs=1e-9)
        assert r.cost == pytest.approx(((x @ theta - y) ** 2).sum() / (2 * len(y)), rel=1e-9)


def test_surface_grid_matches_numpy(spark, data_root):
    p, t, y = _recent_crimes(spark, data_root)

    def terms(p, t):
        return np.column_stack([np.ones(len(p)), p, t, p * t, p * p, t * t])

    weights = np.linalg.lstsq(terms(p, t), y, rcond=None)[0]
    got = crime.crime_surface_grid(spark, os.path.join(data_root, "sf0.01")).orderBy("i", "j").collect()
    ps, ts = np.repeat(np.linspace(p.min(), p.max(), 50), 50), np.tile(np.linspace(t.min(), t.max(), 50), 50)
    assert [(r.i, r.j) for r in got] == [(i, j) for i in range(50) for j in range(50)]
    assert [r.p for r in got] == pytest.approx(list(ps), rel=1e-9) and [r.t for r in got] == pytest.approx(list(ts), rel=1e-9)
    assert [r.predicted for r in got] == pytest.approx(list(terms(ps, ts) @ weights), rel=1e-6, abs=1e-6 * np.abs(y).max())


def test_no_surface_without_spread(spark, tmp_path):
    # Made-up reports of a single year.
    source = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "crime_reports.parquet"))
    source.where("report_year = 2005").write.parquet(str(tmp_path / "crime_reports.parquet"))
    assert crime.crime_surface_grid(spark, str(tmp_path)).count() == 0
    assert crime.crime_two_feature_gd(spark, str(tmp_path)).count() == 0


def test_kmeans_trace_ends_below_threshold(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    trace = postings.kmeans_trace(spark, sf).orderBy("step").collect()
    steps = postings.kmeans_fixed_seeds(spark, sf).first()["steps"]
    assert len(trace) == steps
    assert trace[-1]["shift"] < 20 and all(r["shift"] >= 20 for r in trace[:-1])


def _clustered(n, seed):
    """Half of the points in a tiny spot, a tenth spread wide, the rest on a line."""
    rng = np.random.default_rng(seed)
    spot = rng.normal(5, 1e-4, (n // 2, 2))
    wide = rng.uniform(-100, 100, (n // 10, 2))
    line = np.column_stack([rng.uniform(0, 50, n - len(spot) - len(wide)), np.zeros(n - len(spot) - len(wide))])
    return np.concatenate([spot, wide, line])


def test_candidates_stay_bounded_when_rows_grow():
    compared = []
    for n in (2_000, 20_000, 200_000):
        points = _clustered(n, 1)
        tree = knn.PlaneTree(points[:, 0], points[:, 1], np.arange(n))
        for x, y in _clustered(200, 2):
            tree.nearest(x, y, 9)
        compared.append(tree.compared / 200)
    assert max(compared) < 300 and compared[2] < 1.5 * compared[0] + 50


def test_knn_on_uneven_rows_matches_brute_force(spark):
    points = np.round(_clustered(3000, 3), 5)
    train = spark.createDataFrame([(i, float(x), float(y), i % 2) for i, (x, y) in enumerate(points)], "id long, a double, b double, lab int")
    asked = np.concatenate([np.round(_clustered(150, 4), 5), [[1e4, -1e4]], points[:20], points[:1], points[:1]])
    queries = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(asked)] + [(-1, None, 1.0)], "q long, a double, b double")
    got = {(r.q, r.k): r.predicted for r in knn.knn_classify(train, queries, "a", "b", "lab", "id", "q", [1, 5], region_rows=40).collect()}
    assert len(got) == 2 * len(asked)
    for q, (x, y) in enumerate(asked):
        order = np.lexsort((np.arange(3000), (points[:, 0] - x) ** 2 + (points[:, 1] - y) ** 2))
        assert [got[q, k] for k in (1, 5)] == [int(2 * (order[:k] % 2).sum() > k) for k in (1, 5)]


def test_knn_classify_matches_brute_force(spark, data_root):
    from fathom.operators import sampling

    sf = os.path.join(data_root, "sf0.01")
    rows = sampling.split_random(admissions.model_rows(spark, sf), ["applicant_id"], 0.3, 7)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    got = {(r["applicant_id"], r["k"]): r["predicted"] for r in knn.knn_classify(
        train, test, "exam_one", "exam_two", "is_admitted", "applicant_id", "applicant_id", [1, 3, 9], region_rows=20
    ).collect()}
    tr = train.select("applicant_id", "exam_one", "exam_two", "is_admitted").collect()
    ids = np.array([r[0] for r in tr])
    px = np.array([r[1] for r in tr])
    py = np.array([r[2] for r in tr])
    lab = np.array([r[3] for r in tr])
    queries = test.select("applicant_id", "exam_one", "exam_two").collect()
    assert len(got) == 3 * len(queries)
    for q in queries:
        d = (px - q[1]) ** 2 + (py - q[2]) ** 2
        order = np.lexsort((ids, d))
        for k in (1, 3, 9):
            ones = int(lab[order[:k]].sum())
            assert got[(q[0], k)] == (1 if ones > k - ones else 0)
