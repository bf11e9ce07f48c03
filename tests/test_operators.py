"""Generic operators on small rows built here: sources, relational steps, features,
summary reshaping and per-group probability models."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from fathom.operators import features, probability, profile, relational
from fathom.sources import delimited


def test_read_delimited_with_null_token_and_schema(spark, tmp_path):
    # Made-up record pairs for the test.
    (tmp_path / "a.csv").write_text("id_1,id_2,cmp_bd,is_match\n1,2,?,TRUE\n3,4,1,FALSE\n")
    (tmp_path / "b.csv").write_text("id_1,id_2,cmp_bd,is_match\n5,6,0,FALSE\n")
    df = delimited.read_delimited(
        spark, str(tmp_path / "*.csv"), null_token="?", schema="id_1 bigint, id_2 bigint, cmp_bd int, is_match boolean"
    )
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(1, 2, None, True), (3, 4, 1, False), (5, 6, 0, False)]
    inferred = delimited.read_delimited(spark, str(tmp_path / "*.csv"), null_token="?")
    assert dict(inferred.dtypes)["cmp_bd"] == "int"


def test_read_lines_and_query_views(spark, tmp_path):
    (tmp_path / "t.txt").write_text("first line\nsecond line\n")
    lines = delimited.read_lines(spark, str(tmp_path / "t.txt"), line_numbers=True)
    assert sorted(r["line"] for r in lines.collect()) == ["first line", "second line"]
    assert lines.select("line_no").distinct().count() == 2
    out = delimited.query_views(spark, "SELECT count(*) AS n FROM texts WHERE line LIKE 'first%'", texts=lines)
    assert out.first()["n"] == 1


def test_relational_steps(spark):
    df = spark.createDataFrame(
        [(1, 3.0, None, 1, 0), (2, 5.0, "x", 0, 2), (3, 5.0, "y", 1, 1), (4, 1.0, "z", 0, 0)],
        "id bigint, v double, s string, sibsp int, parch int",
    )
    assert relational.project_columns(df, drop=["s"]).columns == ["id", "v", "sibsp", "parch"]
    assert relational.filter_rows(df, "v > 2").count() == 3
    assert relational.complete_cases(df, ["s"]).count() == 3
    fam = relational.derive_columns(df, {"family": F.col("sibsp") + F.col("parch") + 1}, drop_inputs=["sibsp", "parch"])
    assert sorted(r["family"] for r in fam.collect()) == [1, 2, 3, 3]
    top = [(r["position"], r["id"]) for r in relational.rank_extremes(df, "v", 3.0, key=["id"]).collect()]
    assert sorted(top) == [(1, 2), (2, 3), (3, 1)]
    head = [(r["position"], r["id"]) for r in relational.first_rows(df, 2, [F.col("v").asc(), F.col("id").asc()]).collect()]
    assert sorted(head) == [(1, 4), (2, 1)]


def test_feature_preparation(spark):
    df = spark.createDataFrame(
        [(1, "Smith, Mr. John", 30.0, None), (2, "Doe, Mlle. Ann", None, "C"), (3, "Roe, Miss. Eve", 20.0, "Q"),
         (4, "Poe, Dr. Al", None, "S"), (5, "No title here", None, None)],
        "id bigint, name string, age double, port string",
    )
    t = df.withColumn("title", features.recode_categories(features.extract_category("name", "([A-Za-z]+)\\."), {"Mlle": "Miss"}, ["Dr"]))
    assert {r["id"]: r["title"] for r in t.collect()} == {1: "Mr", 2: "Miss", 3: "Miss", 4: "Rare", 5: None}
    filled = {r["id"]: r["age"] for r in features.impute_group_mean(t, "age", ["title"]).collect()}
    assert filled == {1: 30.0, 2: 20.0, 3: 20.0, 4: None, 5: None}
    mean_filled = {r["id"]: r["age"] for r in features.impute_mean(df, ["age"]).collect()}
    assert mean_filled[2] == 25.0 and mean_filled[1] == 30.0
    assert features.impute_constant(df, {"port": "S"}).where("port IS NULL").count() == 0
    enc = df.select("id", *features.one_hot("port", ["C", "Q", "S"], "port_"), *features.threshold_flags("age", 25.0, "young", "old"))
    rows = {r["id"]: tuple(r)[1:] for r in enc.collect()}
    assert rows[2] == (1.0, 0.0, 0.0, 0.0, 0.0) and rows[1] == (0.0, 0.0, 0.0, 0.0, 1.0) and rows[3] == (0.0, 1.0, 0.0, 1.0, 0.0)
    bands = sorted(r[0] for r in df.select(features.bin_fixed_width("age", 10.0)).collect() if r[0] is not None)
    assert bands == [20.0, 30.0]
    z = features.standardize(df, ["age"]).where("age IS NOT NULL").select("z_age").collect()
    assert sorted(r[0] for r in z) == pytest.approx([-1 / math.sqrt(2), 1 / math.sqrt(2)])
    terms = spark.createDataFrame([(2.0, 3.0)], "a double, b double").select(*features.design_terms("a", "b")).first()
    assert tuple(terms) == (1.0, 2.0, 3.0, 6.0, 4.0, 9.0)


def test_summary_melt_and_pivot_round_trip(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, None), (5.0, 6.0)], "a double, b double")
    wide = profile.describe_columns(df, ["a", "b"])
    long = profile.melt_summary(wide)
    back = {r["field"]: r for r in profile.pivot_summary(long).collect()}
    assert back["a"]["count"] == 3.0 and back["a"]["mean"] == 3.0 and back["b"]["max"] == 6.0
    assert back["b"]["stddev"] == pytest.approx(math.sqrt(8.0))


def test_group_profiles(spark):
    df = spark.createDataFrame([("m", 1, 1), ("m", 1, 0), ("f", 2, 1), ("f", 2, 1), ("f", 3, None)], "sex string, cls int, y int")
    rates = {(r["sex"], r["cls"]): (r["n"], r["rate"]) for r in profile.interaction_rates(df.where("y IS NOT NULL"), "sex", "cls", "y").collect()}
    assert rates == {("m", 1): (2, 0.5), ("f", 2): (2, 1.0)}
    counts = {(r["sex"], r["cls"]): r["count"] for r in profile.contingency_counts(df, "sex", "cls").collect()}
    assert counts == {("m", 1): 2, ("f", 2): 2, ("f", 3): 1}
    share = df.agg(profile.conditional_share(F.col("sex") == "f", F.col("y") == 1)).first()[0]
    assert share == pytest.approx(200.0 / 3)
    left = df.select("sex", "cls")
    right = df.select("sex", "y")
    cmp = {r["column"]: (r["in_left"], r["in_right"], r["left_non_null"], r["right_non_null"]) for r in profile.compare_columns(left, right).collect()}
    assert cmp == {"sex": (True, True, 5, 5), "cls": (True, False, 5, None), "y": (False, True, None, 4)}


def test_probability_models_per_group(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("a", 0), ("b", 1)], "g string, hit int")
    flag = F.col("hit") == 1
    risk = {r["g"]: r["prob"] for r in probability.binomial_batch_risk(df, flag, 3, 0, 1, ["g"]).collect()}
    p = 1 / 3
    assert risk["a"] == pytest.approx((1 - p) ** 3 + 3 * p * (1 - p) ** 2) and risk["b"] == 0.0
    geo = {r["g"]: (r["on_trial"], r["within"]) for r in probability.first_success_probability(df, flag, 2, ["g"]).collect()}
    assert geo["a"] == pytest.approx(((1 - p) * p, 1 - (1 - p) ** 2))
    counts = spark.createDataFrame([("x", 0), ("x", 2), ("x", 1)], "g string, n int")
    cost = probability.poisson_expected_cost(counts, "n", 160.0, 40.0, ["g"]).first()
    assert cost["expected_cost"] == pytest.approx(160 + 40 * (1 + 1))
    interval = probability.mean_interval(spark.createDataFrame([("g", float(v)) for v in (10, 20, 30)], "g string, v double"), "v", ["g"]).first()
    half = 1.96 * math.sqrt(200 / 3) / math.sqrt(3)
    assert (interval["lower"], interval["upper"]) == pytest.approx((20 - half, 20 + half))
