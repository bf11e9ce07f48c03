"""Jobs whose output has no single SQL statement: checked against brute force, exact
recomputation, or the error bounds they promise."""

from __future__ import annotations

import bisect
import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from fathom.operators import regression
from fathom.plans import admissions, articles, crime, houses, linkage, observations, passengers, postings, tallies
from fathom.plans.languages import LANGUAGES


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _nearest(p, centres):
    return min(range(len(centres)), key=lambda i: ((p[0] - centres[i][0]) ** 2 + (p[1] - centres[i][1]) ** 2, i))


def test_cluster_report_matches_brute_force(spark, sf):
    pts = [(r["x"], r["y"], r["lang_index"]) for r in postings.vectorize_questions(spark, sf).collect()]
    final = {r["centre_index"]: (r["x"], r["y"]) for r in postings.kmeans_fixed_seeds(spark, sf).collect()}
    centres = [final[i] for i in range(len(final))]
    members = defaultdict(list)
    for x, y, lang in pts:
        members[_nearest((x, y), centres)].append((y, lang))
    got = {r["centre_index"]: r for r in postings.cluster_report_fixed_seeds(spark, sf).collect()}
    assert set(got) == set(members)
    for c, rows in members.items():
        langs = Counter(lang for _, lang in rows)
        top = max(langs.values())
        dom = min(lang for lang, n in langs.items() if n == top)
        ys = sorted(y for y, _ in rows)
        n = len(ys)
        med = ys[n // 2] if n % 2 else int((ys[n // 2 - 1] + ys[n // 2]) / 2)
        r = got[c]
        assert (r["dominant_lang"], r["cluster_size"], r["median_score"]) == (LANGUAGES[dom], n, med)
        assert r["lang_percent"] == pytest.approx(100.0 * top / n)
    medians = [r["median_score"] for r in postings.cluster_report_fixed_seeds(spark, sf).collect()]
    assert medians == sorted(medians)


def test_cluster_threads_report_is_consistent(spark, sf):
    rep = postings.cluster_threads(spark, sf).collect()
    n_points = postings.vectorize_questions(spark, sf).count()
    assert sum(r["cluster_size"] for r in rep) == n_points
    assert all(0 < r["lang_percent"] <= 100 for r in rep)
    assert all(r["dominant_lang"] in LANGUAGES for r in rep)


def test_sample_per_language_sizes_and_values(spark, sf):
    points = {r["question_id"]: tuple(r) for r in postings.vectorize_questions(spark, sf).collect()}
    per_lang = Counter(p[1] for p in points.values())
    sample = postings.sample_per_language(spark, sf).collect()
    got = Counter(r["lang_index"] for r in sample)
    assert got == {lang: min(3, n) for lang, n in per_lang.items()}
    assert all(points[r["question_id"]] == tuple(r) for r in sample)
    again = sorted(r["question_id"] for r in postings.sample_per_language(spark, sf).collect())
    assert again == sorted(r["question_id"] for r in sample)


def test_sample_uniform_postings(spark, sf):
    sample = postings.sample_uniform_postings(spark, sf)
    rows = sample.collect()
    assert len(rows) == 1000 and len({r["id"] for r in rows}) == 1000
    distinct = {tuple(r) for r in postings.distinct_postings(spark, sf).collect()}
    assert all(tuple(r) in distinct for r in rows)


def test_approx_distinct_words_within_two_percent(spark, sf):
    got = articles.approx_distinct_words(spark, sf).first()
    exact = articles.word_count_dump(spark, sf).count()
    lines = spark.read.parquet(os.path.join(sf, "page_lines.parquet")).count()
    assert got["lines"] == lines
    assert abs(got["distinct_words"] - exact) <= 0.02 * exact


def test_approx_answered_per_day_within_five_percent(spark, sf):
    got = {r["day"]: (r["answers"], r["questions_answered"]) for r in postings.approx_answered_per_day(spark, sf).collect()}
    answers = postings.distinct_postings(spark, sf).where("posting_type = 2 AND parent_id IS NOT NULL")
    exact = defaultdict(lambda: [0, set()])
    for r in answers.select("posted_at", "parent_id").collect():
        day = r["posted_at"].date()
        exact[day][0] += 1
        exact[day][1].add(r["parent_id"])
    assert set(got) == set(exact)
    for day, (n, parents) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - len(parents)) <= 0.05 * len(parents)


def _rank_ok(values, v, q):
    """``v`` is an actual value whose position lies within 0.01 n of ceil(q n), ties in its favour."""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    lo, hi = bisect.bisect_left(s, v) + 1, bisect.bisect_right(s, v)
    return v in s and lo - 0.01 * n <= target <= hi + 0.01 * n


def test_approx_score_quartiles_rank_error(spark, sf):
    scores = defaultdict(list)
    for r in postings.language_questions(spark, sf).select("lang", "score").collect():
        scores[r["lang"]].append(r["score"])
    for r in postings.approx_score_quartiles(spark, sf).collect():
        vals = scores[r["lang"]]
        assert r["n"] == len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, r[col], q), (r["lang"], col)


def test_approx_linkage_medians_rank_error(spark, sf):
    pairs = linkage.record_pairs(spark, sf).collect()
    for r in linkage.approx_linkage_medians(spark, sf).collect():
        vals = [float(p[r["field"]]) for p in pairs if p["is_match"] == r["is_match"] and p[r["field"]] is not None]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["median"], 0.5)


def test_house_price_model_laws(spark, data_root):
    sf01 = os.path.join(data_root, "sf0.1")
    parts = {r["part"]: r for r in houses.house_price_model(spark, sf01).collect()}
    total = parts["train"]["rows"] + parts["test"]["rows"]
    assert abs(parts["test"]["rows"] / total - 0.3) <= 0.02
    assert 0.0 <= parts["train"]["r2"] <= 1.0


def test_least_squares_on_dependent_features(spark):
    """One feature is the sum of two others, one is constant, and sizes differ by six orders."""
    rng = np.random.default_rng(9)
    x = np.column_stack([rng.normal(2e3, 900, 500), rng.normal(300, 90, 500), rng.normal(0, 1e-3, 500), np.full(500, 7.0)])
    x = np.column_stack([x, x[:, 0] + x[:, 1]])
    y = x[:, 0] * 3 - x[:, 1] + x[:, 2] * 4e5 + rng.normal(0, 50, 500)
    names = list("abcde")
    df = spark.createDataFrame([(*map(float, row), float(v)) for row, v in zip(x, y)], [*names, "y"])
    model = regression.fit_least_squares(df, names, "y")
    design = np.column_stack([np.ones(500), x])
    centred = x[:, :3] - x[:, :3].mean(axis=0)
    best = y.mean() + centred @ np.linalg.lstsq(centred, y - y.mean(), rcond=None)[0]
    found = np.array([model.intercept, *model.coefficients])
    assert np.allclose(design @ found, best, rtol=1e-8, atol=1e-5)
    free = np.linalg.svd(design / np.abs(design).max(axis=0))[2][4:] / np.abs(design).max(axis=0)
    assert np.allclose(free @ found / np.linalg.norm(free, axis=1) / np.linalg.norm(found), 0, atol=1e-8)  # least norm


def test_linkage_ranking_writes_its_tables(spark, sf, tmp_path, monkeypatch):
    run = f"{tmp_path}/run"
    monkeypatch.setattr(linkage, "new_run_dir", lambda spark, job: run)
    linkage.linkage_feature_ranking(spark, sf).collect()
    pairs = spark.read.parquet(f"{sf}/record_pairs.parquet")
    counts = {r["is_match"]: r["count"] for r in spark.read.parquet(f"{run}/class_counts").collect()}
    assert counts == {r["is_match"]: r["count"] for r in pairs.groupBy("is_match").count().collect()}
    matches = {r["field"]: r for r in spark.read.parquet(f"{run}/match_summary").collect()}
    mean = pairs.where("is_match").selectExpr("avg(cmp_plz)").first()[0]
    assert matches["cmp_plz"]["mean"] == pytest.approx(mean)


def test_survival_models_laws(spark, sf):
    split = passengers.survival_split(spark, sf).collect()
    by_class = Counter(r["survived"] for r in split)
    tests = Counter(r["survived"] for r in split if r["split"] == "test")
    assert tests == {c: math.ceil(0.25 * n) for c, n in by_class.items()}
    for r in passengers.survival_engineered_model(spark, sf).collect():
        assert 0.0 <= r["accuracy"] <= 1.0
    sweep = passengers.survival_regularization_sweep(spark, sf).collect()
    assert sorted(r["c"] for r in sweep) == sorted(passengers.SWEEP_C)
    coef = {r["feature"] for r in passengers.survival_coefficients(spark, sf).collect()}
    assert coef == {"intercept", *passengers.ENGINEERED_FEATURES}


def test_cluster_threads_with_close_bands_seeds_uniformly(spark, sf):
    rep = postings.cluster_threads(spark, sf, k=10, spread=100).collect()
    assert 0 < len(rep) <= 10
    assert sum(r["cluster_size"] for r in rep) == postings.vectorize_questions(spark, sf).count()
    with pytest.raises(ValueError):
        postings.cluster_threads(spark, sf, k=10)


def test_cluster_report_integer_share(spark):
    # Made-up compact points: one cluster, languages 0 and 1 with 2 and 1 points.
    compact = spark.createDataFrame([(0, 5, 0, 2), (0, 7, 1, 1)], "x bigint, y bigint, lang_index int, weight bigint")
    real = postings.cluster_report(compact, [(0, 0)]).first()
    whole = postings.cluster_report(compact, [(0, 0)], integer_share=True).first()
    assert real["lang_percent"] == pytest.approx(200 / 3) and whole["lang_percent"] == 66.0
    assert real["median_score"] == 5 and real["cluster_size"] == 3


def test_cluster_spread_matches_brute_force(spark, sf):
    points = postings.vectorize_questions(spark, sf).collect()
    final = {r.centre_index: (r.x, r.y) for r in postings.kmeans_fixed_seeds(spark, sf).collect()}
    scores = defaultdict(set)
    for r in points:
        scores[_nearest((r.x, r.y), [final[i] for i in range(len(final))])].add(r.y)
    got = {r.centre_index: (r.distinct_scores, r.score_range) for r in postings.kmeans_cluster_spread(spark, sf).collect()}
    assert got == {c: (len(ys), max(ys) - min(ys)) for c, ys in scores.items()}


def _phi(z):
    return 0.5 * math.erfc(-z / math.sqrt(2))


def test_tally_probabilities_match_the_normal_distribution(spark, sf):
    values = defaultdict(list)
    for r in tallies.tallies(spark, sf).collect():
        values[r.series].append(r.value)
    ranges = {r.series: r for r in tallies.tally_range_probability(spark, sf).collect()}
    sums = {r.series: r for r in tallies.tally_sum_limit_probability(spark, sf).collect()}
    assert ranges.keys() == sums.keys() == values.keys()
    for series, own in values.items():
        mu, sigma = np.mean(own), np.std(own)
        r, s = ranges[series], sums[series]
        assert (r.mu, r.sigma, s.mu, s.sigma) == pytest.approx((mu, sigma, mu, sigma))
        if sigma:
            low, high = _phi((20 - mu) / sigma), _phi((60 - mu) / sigma)
            assert (r.below, r.above, r.between) == pytest.approx((low, 1 - high, high - low), abs=1e-12)
            assert s.prob == pytest.approx(_phi((3000 - 100 * mu) / (sigma * 10)), abs=1e-12)
        else:
            assert (r.below, r.above, s.prob) == (mu < 20, mu > 60, 100 * mu < 3000)


def test_descent_accuracy_and_boundary(spark, sf):
    theta = list(admissions.admission_logistic_gd(spark, sf).orderBy("iteration").collect()[-1])[1:4]
    rows = [(r.exam_one, r.exam_two, r.is_admitted) for r in admissions.model_rows(spark, sf).collect()]
    right = [(theta[0] + theta[1] * a + theta[2] * b >= 0) == bool(y) for a, b, y in rows]
    assert tuple(admissions.admission_accuracy(spark, sf).first()) == (len(rows), pytest.approx(np.mean(right)))
    edges = [v for a, b, _ in rows for v in (a, b)]
    line = admissions.admission_decision_boundary(spark, sf).orderBy("step").collect()
    x = np.linspace(min(edges), max(edges), 50)
    assert [r.step for r in line] == list(range(50))
    assert [r.exam_one for r in line] == pytest.approx(list(x))
    assert [r.exam_two for r in line] == pytest.approx(list(-(theta[0] + theta[1] * x) / theta[2]))


def test_learning_rate_curves_match_numpy(spark, sf):
    """Descent row by row. How long rounding lets the last costs differ may change by a few steps."""
    raw = np.array([(r.population, r.violent_crimes) for r in crime.fitted_rows(spark, sf).collect()])
    x, y = (raw[:, 0] - raw[:, 0].mean()) / raw[:, 0].std(ddof=1), raw[:, 1]
    found = defaultdict(list)
    for r in crime.crime_learning_rates(spark, sf).orderBy("alpha", "iteration").collect():
        found[r.alpha].append(r.cost)
    assert found.keys() == {0.01, 0.1, 1.0} and len(found[0.01]) == len(found[0.1]) == 100 and 3 <= len(found[1.0]) < 20
    for alpha, costs in found.items():
        a = b = 0.0
        for cost in costs:
            error = a + b * x - y
            a, b = a - alpha * error.mean(), b - alpha * (error * x).mean()
            assert cost == pytest.approx(((a + b * x - y) ** 2).mean() / 2, rel=1e-9)


def test_predicted_lines_match_numpy(spark, sf):
    rows = observations.sample_lines_ingest(spark, sf).collect()
    known = [r for r in rows if r.label is not None]
    x = np.array([[1, *r.features] for r in known])
    weights = np.linalg.lstsq(x, np.array([r.label for r in known]), rcond=None)[0]
    got = {r.line_no: r for r in observations.sample_lines_predict(spark, sf).collect()}
    asked = {r.line_no: r.features for r in rows if r.label is None}
    assert got.keys() == asked.keys()
    for line, values in asked.items():
        assert [got[line].f1, got[line].f2, got[line].f3] == values
        assert got[line].predicted == pytest.approx(weights @ [1, *values], rel=1e-8)


def _fitted(x, y, c=1.0):
    """Newton's method on 0.5 |w|^2 + c * log loss, the intercept free."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.lstsq(c * x.T @ (x * (p * (1 - p))[:, None]) + penalty, c * x.T @ (p - y) + penalty @ w, rcond=None)[0]
    return w


def test_survival_predictions_match_numpy(spark, sf, tmp_path, monkeypatch):
    monkeypatch.setattr(passengers, "new_run_dir", lambda spark, job: f"{tmp_path}/{job}")
    got = {r.passenger_id: (r.probability, r.predicted) for r in passengers.predict_survival(spark, sf).collect()}
    people = spark.read.parquet(f"{tmp_path}/predict_survival/features").toPandas()
    assert (people[["class_1", "class_2", "class_3"]].sum(axis=1) == 1).all()
    known, unknown = people[people.survived.notna()], people[people.survived.isna()]
    names = passengers.CLASS_FEATURES
    w = _fitted(known[names].to_numpy(float), known.survived.to_numpy(float))
    p = 1 / (1 + np.exp(-(w[0] + unknown[names].to_numpy(float) @ w[1:])))
    assert got.keys() == set(unknown.passenger_id)
    for i, chance in zip(unknown.passenger_id, p, strict=True):
        assert got[i] == (pytest.approx(chance, abs=1e-8), int(chance >= 0.5))
    assert spark.read.parquet(f"{tmp_path}/predict_survival/accuracy").count() == 2
    assert spark.read.parquet(f"{tmp_path}/predict_survival/coefficients").count() == 1 + len(names)


def test_feature_sets_and_baseline_match_numpy(spark, sf):
    """Accuracy of each model, fitted row by row on the same split."""
    rows = passengers._baseline_frame(spark, sf)
    split = passengers.sampling.split_stratified(rows, "survived", ["passenger_id"], 0.25, passengers.SPLIT_SEED).toPandas()
    train = split[split.split == "train"]
    want = {}
    for name, columns in (("numeric", passengers.NUMERIC_SET), ("sex", passengers.SEX_SET)):
        w = _fitted(train[columns].to_numpy(float), train.survived.to_numpy(float))
        right = (w[0] + split[columns].to_numpy(float) @ w[1:] >= 0) == (split.survived == 1)
        want |= {(name, part): (int(n), a) for part, n, a in right.groupby(split.split).agg(["count", "mean"]).itertuples()}
    compared = {(r.feature_set, r.part): (r.rows, r.accuracy) for r in passengers.compare_feature_sets(spark, sf).collect()}
    assert len(compared) == 8
    for key, (n, accuracy) in want.items():
        assert compared[key] == (n, pytest.approx(accuracy))
    baseline = {("sex", r.part): (r.rows, pytest.approx(r.accuracy)) for r in passengers.survival_baseline_model(spark, sf).collect()}
    assert baseline == {key: value for key, value in want.items() if key[0] == "sex"}
