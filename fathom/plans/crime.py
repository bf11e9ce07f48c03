"""Violent crime against population: gradient descent, closed-form and quadratic
least squares, cost surfaces and per-year rate models over ``crime_reports``.

Rows repeating a (report_year, agency_code) pair are copies and count once; the
national total rows are not agencies and are left out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.columns import trim_whitespace
from fathom.operators import features, probability, profile, regression
from fathom.sources.tables import read_table

NATIONAL = "NATIONAL"
FIT_YEAR = 2000


def agency_reports(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """One row per agency and year, national totals removed, optionally only rows
    meeting ``where``. Rows equal in (report_year, agency_code) are copies, so the
    filter is applied before the de-duplication and reaches the scan."""
    rows = read_table(spark, data_dir, "crime_reports").where(F.col("agency_code") != NATIONAL)
    if where is not None:
        rows = rows.where(where)
    return rows.dropDuplicates(["report_year", "agency_code"])


def fitted_rows(spark: SparkSession, data_dir: str, year: int | None = FIT_YEAR) -> DataFrame:
    """Agency rows of ``year`` (all years if None) with population and violent crimes."""
    cond = F.col("population").isNotNull() & F.col("violent_crimes").isNotNull()
    if year is not None:
        cond = cond & (F.col("report_year") == year)
    return agency_reports(spark, data_dir, where=cond)


def _standardised_moments(spark: SparkSession, data_dir: str) -> regression.LineMoments:
    """Moments of x = (population - mean) / s (s with divisor m - 1) and y = violent crimes."""
    return regression.line_moments(fitted_rows(spark, data_dir), "population", "violent_crimes", standardize=True)


def crime_population_gd(spark: SparkSession, data_dir: str, alpha: float = 0.1, iterations: int = 100) -> DataFrame:
    """Full-batch gradient descent of violent crimes on standardised population (2000)."""
    mo = _standardised_moments(spark, data_dir)
    hist = regression.linear_gradient_descent(mo.mean_x, mo.var_x, mo.mean_y, mo.var_y, mo.cov_xy, alpha, iterations)
    return spark.createDataFrame(hist, "iteration int, theta0 double, theta1 double, cost double")


def crime_learning_rates(spark: SparkSession, data_dir: str, alphas=(0.01, 0.1, 1.0), iterations: int = 100) -> DataFrame:
    """Cost histories of the year-2000 descent for several step sizes, from one aggregate."""
    return regression.learning_rate_curves(spark, _standardised_moments(spark, data_dir), alphas, iterations)


def crime_cost_surface(
    spark: SparkSession, data_dir: str, theta0_range=(-10.0, 10.0), theta1_range=(-1.0, 4.0), steps: int = 100
) -> DataFrame:
    """Squared-error cost of the year-2000 line over a grid of intercepts and slopes; the
    data is read once, however fine the grid."""
    return regression.cost_surface(spark, _standardised_moments(spark, data_dir), theta0_range, theta1_range, steps)


def crime_population_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form least-squares line of violent crimes on raw population (2000) and R^2."""
    return regression.fit_line(fitted_rows(spark, data_dir), "population", "violent_crimes")


def crime_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The constant model: mean of year-2000 violent crimes and its cost (half the variance)."""
    return regression.fit_mean_baseline(fitted_rows(spark, data_dir), "violent_crimes")


def crime_prediction_grid(spark: SparkSession, data_dir: str, steps: int = 50) -> DataFrame:
    """The year-2000 line on ``steps`` even populations from the minimum to the maximum."""
    rows = fitted_rows(spark, data_dir)
    line = regression.fit_line(rows, "population", "violent_crimes")
    return regression.prediction_grid(rows, "population", line, steps)


def crime_two_feature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares of violent crimes on population and report year over all years."""
    rows = fitted_rows(spark, data_dir, year=None)
    model = regression.fit_least_squares(rows, ["population", "report_year"], "violent_crimes")
    return model.to_frame(spark).select("term", "coefficient", F.lit(model.n).cast("bigint").alias("m"))


def recent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency rows after ``FIT_YEAR`` with population and violent crimes."""
    return fitted_rows(spark, data_dir, year=None).where(F.col("report_year") > FIT_YEAR)


def crime_two_feature_gd(spark: SparkSession, data_dir: str, alpha: float = 0.1, iterations: int = 100) -> DataFrame:
    """Gradient descent of violent crimes after 2000 on standardised population and year, with its cost history."""
    rows = recent_rows(spark, data_dir)
    m = regression.standardized(regression.moments(rows, ["population", "report_year"], "violent_crimes"))
    history = regression.descend(m, alpha, iterations) if m else []
    steps = [(step, *map(float, theta), cost) for step, (theta, cost) in enumerate(history, start=1)]
    return spark.createDataFrame(steps, "iteration int, theta0 double, theta1 double, theta2 double, cost double")


SURFACE_TERMS = ("one", "p", "t", "pt", "p2", "t2")


def _surface_design(rows: DataFrame) -> DataFrame:
    """The quadratic terms of standardised population p and year t, with violent crimes as y."""
    z = features.standardize(rows.select("population", "report_year", "violent_crimes"), ["population", "report_year"])
    terms = features.design_terms("z_population", "z_report_year", names=SURFACE_TERMS)
    return z.select(*terms, F.col("violent_crimes").alias("y"))


def crime_quadratic_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares quadratic surface over standardised population p and year t:
    terms one, p, t, pt, p2, t2."""
    design = _surface_design(fitted_rows(spark, data_dir, year=None))
    model = regression.fit_least_squares(design, SURFACE_TERMS[1:], "y")
    return model.to_frame(spark, intercept_name="one")


def crime_surface_grid(spark: SparkSession, data_dir: str, steps: int = 50) -> DataFrame:
    """The quadratic surface of violent crimes after 2000 on an even grid over the fitted population and year.

    Without spread in population or year there is no surface and no row."""
    design = _surface_design(recent_rows(spark, data_dir)).where("p IS NOT NULL AND t IS NOT NULL")
    model = regression.fit_least_squares(design, SURFACE_TERMS[1:], "y")
    edges = [f(c).alias(f"{name}_{c}") for c in ("p", "t") for name, f in (("low", F.min), ("high", F.max))]
    ranges = design.agg(*edges).where("low_p IS NOT NULL")
    terms = {"pt": F.col("p") * F.col("t"), "p2": F.col("p") * F.col("p"), "t2": F.col("t") * F.col("t")}
    predicted = F.lit(model.intercept)
    for name, weight in zip(model.features, model.coefficients, strict=True):
        predicted = predicted + F.lit(weight) * terms.get(name, F.col(name))
    return regression.surface_grid(ranges, "p", "t", predicted.cast("double"), steps)


def crime_anomalies(spark: SparkSession, data_dir: str, limit: float = 18.47) -> DataFrame:
    """How far each report's mix of crime rates lies from the centre of all, in squared units of their spread.

    The rates are those of homicides, rapes, assaults and robberies. One in a thousand normally distributed reports
    lies beyond ``limit``. Distances are NULL where the rates' covariance matrix has no inverse. One aggregate gives
    the centre and the matrix.
    """
    crimes = ["homicides", "rapes", "assaults", "robberies"]
    complete = F.col("population") > 0
    for name in crimes:
        complete = complete & F.col(name).isNotNull()
    rates = agency_reports(spark, data_dir, where=complete).select(
        "report_year", "agency_code", *[(F.col(name) / F.col("population")).alias(name) for name in crimes]
    )
    pairs = [F.covar_pop(a, b) for a in crimes for b in crimes]
    found = rates.agg(*[F.avg(name) for name in crimes], *pairs).first()
    distance = F.lit(None).cast("double")
    if found[0] is not None:
        centre, spread = found[:4], np.array(found[4:]).reshape(4, 4)
        scale = np.sqrt(np.diag(spread))
        # Judged by correlations, so that the unit of the rates doesn't matter.
        related = spread / np.outer(scale, scale) if scale.all() else np.zeros((4, 4))
        if np.linalg.matrix_rank(related, tol=1e-10, hermitian=True) == 4:
            inverse = np.linalg.inv(related)
            off = [(F.col(name) - c) / s for name, c, s in zip(crimes, centre, scale.tolist(), strict=True)]
            distance = sum(off[i] * off[j] * float(inverse[i, j]) for i in range(4) for j in range(4))
    return rates.select("report_year", "agency_code", distance.alias("distance")).withColumn("is_anomaly", F.col("distance") > limit)


def violent_totals_by_jurisdiction(spark: SparkSession, data_dir: str, year: int = FIT_YEAR) -> DataFrame:
    """Total violent crimes per trimmed jurisdiction name for one year."""
    rows = agency_reports(spark, data_dir, where=F.col("report_year") == year)
    return profile.group_totals(rows, trim_whitespace("agency_jurisdiction").alias("jurisdiction"), "violent_crimes", rows="reports")


def homicide_poisson_by_year(spark: SparkSession, data_dir: str, max_k: int = 3) -> DataFrame:
    """Per year, the Poisson chance that an agency reports exactly k homicides."""
    rows = agency_reports(spark, data_dir, where=F.col("homicides").isNotNull())
    pois = probability.poisson_count_probability(rows, "homicides", range(max_k + 1), ["report_year"])
    return pois.select("report_year", F.col("k").cast("int"), "mu", "prob")


def violent_rate_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the population-weighted mean of violent crimes per 1000 residents."""
    rows = agency_reports(spark, data_dir, where=(F.col("population") > 0) & F.col("violent_crimes").isNotNull())
    x = F.lit(1000.0) * F.col("violent_crimes") / F.col("population")
    return rows.groupBy("report_year").agg(
        F.count(F.lit(1)).cast("bigint").alias("agencies"),
        (F.sum(x * F.col("population")) / F.sum("population")).alias("weighted_rate"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the jobs above.
# ---------------------------------------------------------------------------

_AGENCIES_SQL = """
WITH r AS (SELECT DISTINCT ON (report_year, agency_code) * FROM crime_reports WHERE agency_code <> 'NATIONAL'),
f AS (SELECT * FROM r WHERE report_year = 2000 AND population IS NOT NULL AND violent_crimes IS NOT NULL)
"""

CRIME_POPULATION_LINE_SQL = _AGENCIES_SQL + """
SELECT CAST(count(*) AS BIGINT) AS m,
       CASE WHEN count(*) >= 2 AND var_pop(population) > 0 THEN regr_slope(violent_crimes, population) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(population) > 0 THEN regr_intercept(violent_crimes, population) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(population) > 0
            THEN pow(covar_pop(population, violent_crimes), 2) / (var_pop(population) * var_pop(violent_crimes)) END AS r2
FROM f
"""

CRIME_MEAN_BASELINE_SQL = _AGENCIES_SQL + """
SELECT CAST(count(*) AS BIGINT) AS m, avg(violent_crimes) AS prediction,
       sum(pow(violent_crimes - (SELECT avg(violent_crimes) FROM f), 2)) / (2 * count(*)) AS cost
FROM f
"""

CRIME_COST_SURFACE_SQL = _AGENCIES_SQL + """,
x AS (SELECT (population - avg(population) OVER ()) / stddev_samp(population) OVER () AS x, violent_crimes AS y FROM f),
g AS (SELECT CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j,
             CASE WHEN i = 99 THEN 10.0 ELSE -10 + i * 20.0 / 99 END AS theta0,
             CASE WHEN j = 99 THEN 4.0 ELSE -1 + j * 5.0 / 99 END AS theta1
      FROM range(100) a(i), range(100) b(j))
SELECT i, j, theta0, theta1, sum(pow(theta0 + theta1 * x - y, 2)) / (2 * count(*)) AS cost
FROM g, x GROUP BY i, j, theta0, theta1
"""

CRIME_PREDICTION_GRID_SQL = _AGENCIES_SQL + """,
l AS (SELECT regr_slope(violent_crimes, population) AS slope, regr_intercept(violent_crimes, population) AS intercept,
             min(population) AS lo, max(population) AS hi FROM f)
SELECT CAST(k AS INTEGER) AS step, CASE WHEN k = 49 THEN hi ELSE lo + k * (hi - lo) / 49 END AS population,
       intercept + slope * CASE WHEN k = 49 THEN hi ELSE lo + k * (hi - lo) / 49 END AS predicted
FROM l, range(50) t(k)
"""

VIOLENT_TOTALS_BY_JURISDICTION_SQL = """
WITH r AS (SELECT DISTINCT ON (report_year, agency_code) * FROM crime_reports WHERE agency_code <> 'NATIONAL')
SELECT regexp_replace(agency_jurisdiction, '^[\\s\\x{00A0}]+|[\\s\\x{00A0}]+$', '', 'g') AS jurisdiction,
       CAST(count(*) AS BIGINT) AS reports, sum(violent_crimes) AS violent_crimes
FROM r WHERE report_year = 2000 GROUP BY 1
"""

HOMICIDE_POISSON_BY_YEAR_SQL = """
WITH r AS (SELECT DISTINCT ON (report_year, agency_code) * FROM crime_reports WHERE agency_code <> 'NATIONAL'),
mu AS (SELECT report_year, avg(homicides) AS mu FROM r WHERE homicides IS NOT NULL GROUP BY report_year)
SELECT report_year, CAST(k AS INTEGER) AS k, mu, exp(-mu) * pow(mu, k) / factorial(CAST(k AS INTEGER)) AS prob
FROM mu, range(4) t(k)
"""

VIOLENT_RATE_WEIGHTED_SQL = """
WITH r AS (SELECT DISTINCT ON (report_year, agency_code) * FROM crime_reports WHERE agency_code <> 'NATIONAL')
SELECT report_year, CAST(count(*) AS BIGINT) AS agencies,
       sum(1000 * violent_crimes / population * population) / sum(population) AS weighted_rate
FROM r WHERE population > 0 AND violent_crimes IS NOT NULL GROUP BY report_year
"""

# Two features: the centred normal equations solved by Cramer's rule.
CRIME_TWO_FEATURE_FIT_SQL = """
WITH r AS (SELECT DISTINCT ON (report_year, agency_code) * FROM crime_reports
           WHERE agency_code <> 'NATIONAL' AND population IS NOT NULL AND violent_crimes IS NOT NULL),
m AS (SELECT count(*) AS m, avg(population) AS mp, avg(report_year) AS mt, avg(violent_crimes) AS my,
             var_pop(population) AS cpp, var_pop(report_year) AS ctt, covar_pop(population, report_year) AS cpt,
             covar_pop(population, violent_crimes) AS cpy, covar_pop(report_year, violent_crimes) AS cty FROM r),
b AS (SELECT m, mp, mt, my, (cpy * ctt - cty * cpt) / (cpp * ctt - cpt * cpt) AS b1,
             (cty * cpp - cpy * cpt) / (cpp * ctt - cpt * cpt) AS b2 FROM m)
SELECT 'intercept' AS term, my - b1 * mp - b2 * mt AS coefficient, CAST(m AS BIGINT) AS m FROM b
UNION ALL SELECT 'population', b1, CAST(m AS BIGINT) FROM b
UNION ALL SELECT 'report_year', b2, CAST(m AS BIGINT) FROM b
"""
