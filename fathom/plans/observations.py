"""Observation lines (``sample_lines``): parse with a quarantine, fit a multiple
regression of the label on three features, and predict the unlabelled lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import regression
from fathom.sources import observations as obs
from fathom.sources.storage import new_run_dir, write_with_quarantine
from fathom.sources.tables import read_table

N_FEATURES = 3
FEATURE_NAMES = ["f1", "f2", "f3"]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_lines")


def sample_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as ``line_no, features, label``; invalid lines written to a quarantine."""
    run = new_run_dir(spark, "sample_lines_ingest")
    clean, _ = write_with_quarantine(obs.checked_observations(_lines(spark, data_dir), N_FEATURES), f"{run}/observations")
    return clean.select("line_no", "features", "label")


def _flat(valid: DataFrame) -> DataFrame:
    return valid.select(
        "line_no", *[F.col("features")[i].alias(name) for i, name in enumerate(FEATURE_NAMES)], "label"
    )


def _fit(flat: DataFrame) -> regression.LinearModel:
    return regression.fit_least_squares(flat.where(F.col("label").isNotNull()), FEATURE_NAMES, "label")


def sample_lines_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of the label on the three features (labelled lines)."""
    flat = _flat(obs.valid_observations(_lines(spark, data_dir), N_FEATURES))
    model = _fit(flat)
    return model.to_frame(spark).select("term", "coefficient", F.lit(model.n).cast("bigint").alias("rows"))


def sample_lines_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the labelled lines and predict every valid unlabelled line; invalid lines
    go to a quarantine."""
    run = new_run_dir(spark, "sample_lines_predict")
    clean, _ = write_with_quarantine(obs.checked_observations(_lines(spark, data_dir), N_FEATURES), f"{run}/observations")
    # The fit and the predictions read the written, parsed table, not the raw lines.
    flat = _flat(clean)
    model = _fit(flat)
    return flat.where(F.col("label").isNull()).select(*["line_no", *FEATURE_NAMES], model.prediction().alias("predicted"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the jobs above.
# ---------------------------------------------------------------------------

_PARSE_SQL = r"""
WITH t AS (SELECT line_no, regexp_extract_all(coalesce(line, ''), '(\S+)', 1) AS toks FROM sample_lines),
v AS (SELECT * FROM t WHERE len(toks) IN (3, 4)
        AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))) = 0)
"""

SAMPLE_LINES_INGEST_SQL = _PARSE_SQL + r"""
SELECT line_no, [CAST(toks[1] AS DOUBLE), CAST(toks[2] AS DOUBLE), CAST(toks[3] AS DOUBLE)] AS features,
       CASE WHEN len(toks) = 4 THEN CAST(toks[4] AS DOUBLE) END AS label
FROM v
"""


def _det3(m: list[list[str]]) -> str:
    """SQL text of the determinant of a 3 x 3 matrix of SQL expressions."""
    return (
        f"(({m[0][0]}) * (({m[1][1]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][1]}))"
        f" - ({m[0][1]}) * (({m[1][0]}) * ({m[2][2]}) - ({m[1][2]}) * ({m[2][0]}))"
        f" + ({m[0][2]}) * (({m[1][0]}) * ({m[2][1]}) - ({m[1][1]}) * ({m[2][0]})))"
    )


def _cramer_sql() -> str:
    cov = [[f"c{min(i, j)}{max(i, j)}" for j in range(3)] for i in range(3)]
    rhs = ["cy0", "cy1", "cy2"]
    det = _det3(cov)
    coefs = []
    for k in range(3):
        replaced = [[rhs[i] if j == k else cov[i][j] for j in range(3)] for i in range(3)]
        coefs.append(f"{_det3(replaced)} / {det}")
    return ", ".join(f"{c} AS b{k}" for k, c in enumerate(coefs))


# Three features: the centred normal equations solved by Cramer's rule.
SAMPLE_LINES_COEFFICIENTS_SQL = _PARSE_SQL + f""",
p AS (SELECT CAST(toks[1] AS DOUBLE) AS f1, CAST(toks[2] AS DOUBLE) AS f2, CAST(toks[3] AS DOUBLE) AS f3,
             CAST(toks[4] AS DOUBLE) AS y FROM v WHERE len(toks) = 4),
m AS (SELECT count(*) AS n, avg(f1) AS m0, avg(f2) AS m1, avg(f3) AS m2, avg(y) AS my,
             var_pop(f1) AS c00, covar_pop(f1, f2) AS c01, covar_pop(f1, f3) AS c02, var_pop(f2) AS c11,
             covar_pop(f2, f3) AS c12, var_pop(f3) AS c22,
             covar_pop(f1, y) AS cy0, covar_pop(f2, y) AS cy1, covar_pop(f3, y) AS cy2 FROM p),
b AS (SELECT n, m0, m1, m2, my, {_cramer_sql()} FROM m)
SELECT 'intercept' AS term, my - b0 * m0 - b1 * m1 - b2 * m2 AS coefficient, CAST(n AS BIGINT) AS rows FROM b
UNION ALL SELECT 'f1', b0, CAST(n AS BIGINT) FROM b
UNION ALL SELECT 'f2', b1, CAST(n AS BIGINT) FROM b
UNION ALL SELECT 'f3', b2, CAST(n AS BIGINT) FROM b
"""
