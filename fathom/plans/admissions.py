"""Admission decisions from two exam scores: logistic regression by gradient descent
and by maximum likelihood, losses, predictions, the decision line, k-nearest
neighbours on a grid, and class summaries.

Rows equal in ``applicant_id`` are copies and count once; rows without the second
exam score are left out of the models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import classification, knn, profile, sampling
from fathom.sources.tables import read_table

FEATURES = ["exam_one", "exam_two"]
LABEL = "is_admitted"
START_THETA = (-24.0, 0.2, 0.2)
GD_ALPHA = 0.001
GD_EPSILON = 0.0001
GD_ITERATIONS = 500


def applicants(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Distinct applicants (rows equal in ``applicant_id`` are copies), optionally only
    those meeting ``where``, filtered before the de-duplication."""
    rows = read_table(spark, data_dir, "admissions")
    if where is not None:
        rows = rows.where(where)
    return rows.dropDuplicates(["applicant_id"])


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct applicants with both exam scores."""
    return applicants(spark, data_dir, where=F.col("exam_one").isNotNull() & F.col("exam_two").isNotNull())


def _descent(spark: SparkSession, data_dir: str) -> list[tuple[int, list[float], float]]:
    return classification.gradient_descent(
        model_rows(spark, data_dir), FEATURES, LABEL, START_THETA, GD_ALPHA, GD_ITERATIONS, GD_EPSILON
    )


def admission_logistic_gd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-batch logistic gradient descent from (-24, 0.2, 0.2) with its cost history."""
    hist = _descent(spark, data_dir)
    return spark.createDataFrame(
        [(it, th[0], th[1], th[2], cost) for it, th, cost in hist],
        "iteration int, theta0 double, theta1 double, theta2 double, cost double",
    )


def _final_gd_model(spark: SparkSession, data_dir: str) -> classification.LogisticModel:
    hist = _descent(spark, data_dir)
    theta = hist[-1][1] if hist else list(START_THETA)
    return classification.LogisticModel(FEATURES, theta[0], theta[1:])


def admission_logistic_mle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised maximum-likelihood fit (NULL coefficients when the classes separate)."""
    model = classification.fit_logistic(model_rows(spark, data_dir), FEATURES, LABEL, c=None)
    rows = [(t, v, model.cost) for t, v in zip(["intercept", *FEATURES], model.theta)]
    return spark.createDataFrame(rows, "term string, coefficient double, cost double")


def admission_loss_at_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean log loss and gradient at theta = 0 ('zero') and at the start point ('start')."""
    rows = model_rows(spark, data_dir)
    out = []
    for name, theta in (("zero", (0.0, 0.0, 0.0)), ("start", START_THETA)):
        m, cost, grad = classification.loss_and_gradient(rows, FEATURES, LABEL, theta)
        out.append((name, m, cost, *grad))
    return spark.createDataFrame(out, "name string, m bigint, cost double, grad0 double, grad1 double, grad2 double")


def admission_predict(spark: SparkSession, data_dir: str, theta=START_THETA, threshold: float = 0.5) -> DataFrame:
    """Admission probability and predicted class for every applicant under given parameters."""
    model = classification.LogisticModel(FEATURES, theta[0], list(theta[1:]))
    return model_rows(spark, data_dir).select(
        "applicant_id", model.probability().alias("probability"), model.predicted(threshold).cast("int").alias("predicted")
    )


def admission_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy of the gradient-descent model."""
    model = _final_gd_model(spark, data_dir)
    return model_rows(spark, data_dir).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), classification.accuracy(LABEL, model.predicted()).alias("accuracy")
    )


def admission_decision_boundary(spark: SparkSession, data_dir: str, steps: int = 50) -> DataFrame:
    """The descent model's decision line exam_two = -(theta0 + theta1 exam_one) / theta2
    on an even grid over the joint range of both scores."""
    model = _final_gd_model(spark, data_dir)
    return classification.decision_boundary(model_rows(spark, data_dir), model, "exam_one", "exam_two", steps)


def admission_knn_grid(spark: SparkSession, data_dir: str, ks=(1, 3, 9), steps: int = 50) -> DataFrame:
    """k-NN admission decisions on a 50 x 50 grid over the training range, k = 1, 3, 9."""
    train = model_rows(spark, data_dir)
    return knn.knn_grid(train, "exam_one", "exam_two", LABEL, "applicant_id", ks, steps)


def admission_knn_holdout(spark: SparkSession, data_dir: str, ks=(1, 3, 9), test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    """Held-out accuracy of k-nearest-neighbour admission decisions: a seeded random
    ~30% of applicants are classified from the rest, for k = 1, 3 and 9."""
    rows = sampling.split_random(model_rows(spark, data_dir), ["applicant_id"], test_fraction, seed)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    pred = knn.knn_classify(train, test, "exam_one", "exam_two", LABEL, "applicant_id", "applicant_id", ks)
    scored = pred.join(test.select("applicant_id", LABEL), "applicant_id")
    return scored.groupBy("k").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), classification.accuracy(LABEL, F.col("predicted")).alias("accuracy")
    )


def admission_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of each exam score per admission class."""
    d = profile.describe_columns(applicants(spark, data_dir), FEATURES, by=[LABEL])
    return d.select(LABEL, "field", F.col("count").cast("bigint"), "mean", "stddev", "min", "max")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the jobs above.
# ---------------------------------------------------------------------------

_ROWS_SQL = """
WITH a AS (SELECT DISTINCT ON (applicant_id) * FROM admissions),
r AS (SELECT * FROM a WHERE exam_two IS NOT NULL)
"""

ADMISSION_LOSS_AT_THETA_SQL = _ROWS_SQL + """,
t(name, t0, t1, t2) AS (VALUES ('zero', 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE), ('start', -24.0::DOUBLE, 0.2::DOUBLE, 0.2::DOUBLE)),
z AS (SELECT name, t0 + t1 * exam_one + t2 * exam_two AS z, CAST(is_admitted AS DOUBLE) AS y, exam_one, exam_two FROM r, t)
SELECT name, CAST(count(*) AS BIGINT) AS m,
  avg(greatest(z, 0) - y * z + ln(1 + exp(-abs(z)))) AS cost,
  avg(1 / (1 + exp(-z)) - y) AS grad0,
  avg((1 / (1 + exp(-z)) - y) * exam_one) AS grad1,
  avg((1 / (1 + exp(-z)) - y) * exam_two) AS grad2
FROM z GROUP BY name
"""

ADMISSION_PREDICT_SQL = _ROWS_SQL + """
SELECT applicant_id, 1 / (1 + exp(-(-24 + 0.2 * exam_one + 0.2 * exam_two))) AS probability,
       CAST(CASE WHEN 1 / (1 + exp(-(-24 + 0.2 * exam_one + 0.2 * exam_two))) >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM r
"""

ADMISSION_CLASS_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT ON (applicant_id) * FROM admissions)
SELECT is_admitted, 'exam_one' AS field, CAST(count(exam_one) AS BIGINT) AS count, avg(exam_one) AS mean,
       stddev_samp(exam_one) AS stddev, min(exam_one) AS min, max(exam_one) AS max FROM a GROUP BY is_admitted
UNION ALL
SELECT is_admitted, 'exam_two', CAST(count(exam_two) AS BIGINT), avg(exam_two), stddev_samp(exam_two),
       min(exam_two), max(exam_two) FROM a GROUP BY is_admitted
"""

# Brute force over every grid node and training row: fine for a test, never for scale.
ADMISSION_KNN_GRID_SQL = """
WITH t AS (SELECT DISTINCT ON (applicant_id) * FROM admissions WHERE exam_one IS NOT NULL AND exam_two IS NOT NULL),
r AS (SELECT min(exam_one) AS lo1, max(exam_one) AS hi1, min(exam_two) AS lo2, max(exam_two) AS hi2 FROM t),
g AS (SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
             CASE WHEN i = 49 THEN hi1 ELSE lo1 + i * ((hi1 - lo1) / 49) END AS g1,
             CASE WHEN j = 49 THEN hi2 ELSE lo2 + j * ((hi2 - lo2) / 49) END AS g2
      FROM r, range(50) a(i), range(50) b(j)),
d AS (SELECT g.i, g.j, g.g1, g.g2, t.is_admitted,
             row_number() OVER (PARTITION BY g.i, g.j
                                ORDER BY (t.exam_one - g.g1) * (t.exam_one - g.g1) + (t.exam_two - g.g2) * (t.exam_two - g.g2),
                                         t.applicant_id) AS rn
      FROM g, t),
top AS (SELECT * FROM d WHERE rn <= 9),
v AS (SELECT ks.k, top.i, top.j, any_value(top.g1) AS g1, any_value(top.g2) AS g2,
             sum(top.is_admitted) AS ones, count(*) AS n
      FROM top, (VALUES (1), (3), (9)) ks(k) WHERE top.rn <= ks.k GROUP BY ks.k, top.i, top.j)
SELECT CAST(k AS INTEGER) AS k, i, j, g1 AS exam_one, g2 AS exam_two,
       CAST(CASE WHEN ones > n - ones THEN 1 ELSE 0 END AS INTEGER) AS predicted
FROM v
"""
