"""Descriptive statistics and probability models on small literal inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.functions.columns import binomial_cdf_range, normal_cdf, poisson_pmf
from fathom.operators import stats


def _values(spark, values, weights=None, group="g"):
    if weights is None:
        rows = [(group, float(v)) for v in values]
        return spark.createDataFrame(rows, "g string, v double")
    rows = [(group, float(v), w) for v, w in zip(values, weights)]
    return spark.createDataFrame(rows, "g string, v double, w bigint")


def test_central_tendency(spark):
    vals = [64630, 11735, 14216, 99233, 14470, 4978, 14470, 38120, 51135, 67060]
    r = stats.exact_summary(_values(spark, vals), ["g"], "v", median=True, mode=True, mean=True).first()
    assert r["mean"] == pytest.approx(38004.7)
    assert r["median"] == pytest.approx(26295.0)
    assert r["mode"] == 14470


def test_median_of_halves_quartiles(spark):
    r = stats.exact_summary(_values(spark, [6, 12, 8, 10, 20, 16]), ["g"], "v", median=False, quartiles=True).first()
    assert (r["q1"], r["q2"], r["q3"]) == (8.0, 11.0, 16.0)


def test_quartiles_single_value_has_no_outer_quartiles(spark):
    r = stats.exact_summary(_values(spark, [5]), ["g"], "v", median=False, quartiles=True).first()
    assert r["q1"] is None and r["q2"] == 5.0 and r["q3"] is None


def test_frequency_iqr_and_weighted_mean(spark):
    df = _values(spark, [6, 12, 8, 10, 20, 16], [5, 4, 3, 2, 1, 5])
    r = stats.exact_summary(df, ["g"], "v", weight="w", median=False, quartiles=True).first()
    assert r["q3"] - r["q1"] == pytest.approx(9.0)
    wm = df.agg(stats.weighted_mean("v", "w")).first()[0]
    assert round(wm, 1) == 11.1


def test_frequency_iqr_odd_halves(spark):
    df = _values(spark, [6, 12, 8, 10, 20, 16, 7], [5, 4, 3, 2, 1, 5, 10])
    r = stats.exact_summary(df, ["g"], "v", weight="w", median=False, quartiles=True).first()
    assert r["q3"] - r["q1"] == pytest.approx(5.0)


def test_weighted_quartiles_equal_expanded_rows(spark):
    vals, weights = [3, 1, 4, 1, 5, 9, 2, 6], [2, 3, 1, 4, 1, 2, 5, 3]
    expanded = [v for v, w in zip(vals, weights) for _ in range(w)]
    a = stats.exact_summary(_values(spark, vals, weights), ["g"], "v", weight="w", quartiles=True).first()
    b = stats.exact_summary(_values(spark, expanded).repartition(5), ["g"], "v", quartiles=True).first()
    assert (a["q1"], a["q2"], a["q3"]) == (b["q1"], b["q2"], b["q3"])


def test_population_deviation(spark):
    df = _values(spark, [10, 40, 30, 50, 20])
    assert round(df.agg(F.stddev_pop("v")).first()[0], 1) == 14.1


def test_interpolated_quantiles_match_linear_rule(spark):
    vals = [7, 1, 3, 3, 9, 4]
    r = stats.exact_summary(_values(spark, vals), ["g"], "v", median=False, quantiles=[0.25, 0.5, 0.75]).first()
    s = sorted(vals)

    def q(p):
        pos = p * (len(s) - 1)
        lo = math.floor(pos)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (pos - lo) * (s[hi] - s[lo])

    assert (r["p25"], r["p50"], r["p75"]) == (pytest.approx(q(0.25)), pytest.approx(q(0.5)), pytest.approx(q(0.75)))


def test_pearson_and_spearman_with_highest_position_ties(spark):
    x = [10, 9.8, 8, 7.8, 7.7, 7, 6, 5, 4, 2]
    y = [200, 44, 32, 24, 22, 17, 15, 12, 8, 4]
    df = spark.createDataFrame([("a", float(a), float(b)) for a, b in zip(x, y)], "g string, x double, y double")
    assert round(df.agg(stats.pearson("x", "y")).first()[0], 3) == 0.612
    assert stats.spearman_max_ties(df, ["g"], "x", "y").first()["spearman"] == pytest.approx(1.0)


def test_rank_max_ties_take_highest_position(spark):
    df = spark.createDataFrame([("z", 5.0), ("z", 3.0), ("z", 5.0), ("z", 1.0), ("w", 2.0)], "g string, v double")
    ranks = sorted((r["g"], r["v"], r["rank"]) for r in stats.rank_max(df, ["g"], "v").collect())
    assert ranks == [("w", 2.0, 1), ("z", 1.0, 1), ("z", 3.0, 2), ("z", 5.0, 4), ("z", 5.0, 4)]


def test_binomial_tails(spark):
    row = spark.range(1).select(
        binomial_cdf_range(F.lit(0.12), 10, 0, 2).alias("le2"), binomial_cdf_range(F.lit(0.12), 10, 2, 10).alias("ge2"),
        binomial_cdf_range(F.lit(0.0), 10, 0, 2).alias("p0"), binomial_cdf_range(F.lit(1.0), 10, 2, 10).alias("p1"),
    ).first()
    assert round(row["le2"], 3) == 0.891 and round(row["ge2"], 3) == 0.342
    assert row["p0"] == 1.0 and row["p1"] == 1.0


def test_binomial_from_odds(spark):
    p = 1.09 / 2.09
    assert round(spark.range(1).select(binomial_cdf_range(F.lit(p), 6, 3, 6)).first()[0], 3) == 0.696


def test_normal_cdf_matches_erf(spark):
    zs = [i / 8 for i in range(-72, 73)] + [-9.0, 9.0, 0.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    for r in df.select("z", normal_cdf(F.col("z")).alias("p")).collect():
        want = 0.5 * math.erfc(-r["z"] / math.sqrt(2))
        assert abs(r["p"] - want) < 1e-13, r["z"]


def test_normal_fixtures(spark):
    row = spark.range(1).select(
        (F.lit(1.0) - normal_cdf(F.lit((2.2 - 2.0) / 0.099))).alias("tail"),
        normal_cdf(F.lit((9800 - 49 * 205) / (15 * 7.0))).alias("sum1"),
        normal_cdf(F.lit((250 - 100 * 2.4) / (2 * 10.0))).alias("sum2"),
    ).first()
    assert round(row["tail"], 4) == 0.0217
    assert round(row["sum1"], 4) == 0.0098
    assert round(row["sum2"], 4) == 0.6915


def test_poisson_zero_mean(spark):
    rows = spark.range(4).select(poisson_pmf(F.lit(0.0), F.col("id")).alias("p")).collect()
    assert [r["p"] for r in rows] == [1.0, 0.0, 0.0, 0.0]
    p = spark.range(1).select(poisson_pmf(F.lit(2.5), F.lit(3))).first()[0]
    assert p == pytest.approx(math.exp(-2.5) * 2.5**3 / 6)


def test_order_statistics_of_many_distinct_values(spark):
    rows = [("a" if i % 3 else None, float((i * 7919) % 10007) / 4, 1 + i % 4) for i in range(9000)]
    df = spark.createDataFrame(rows, "g string, v double, w bigint")
    found = {r["g"]: r for r in stats.exact_summary(df, ["g"], "v", weight="w", quartiles=True, quantiles=[0.1, 0.9]).collect()}
    for group in ("a", None):
        values = np.sort(np.repeat(*zip(*[(v, w) for g, v, w in rows if g == group])))
        half = len(values) // 2
        row = found[group]
        assert row["n"] == len(values)
        assert (row["q1"], row["q2"], row["q3"]) == tuple(map(np.median, (values[:half], values, values[-half:])))
        assert (row["p10"], row["p90"]) == pytest.approx(tuple(np.quantile(values, [0.1, 0.9])))
    whole = stats.exact_summary(df, [], "v").first()
    assert (whole["n"], whole["median"]) == (9000, np.median([v for _, v, _ in rows]))
    ranks = stats.rank_max(df, ["g"], "v").collect()
    by_group = {g: np.sort([v for h, v, _ in rows if h == g]) for g in ("a", None)}
    assert all(r["rank"] == np.searchsorted(by_group[r["g"]], r["v"], side="right") for r in ranks)

