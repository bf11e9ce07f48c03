"""House-sale jobs: price model with a random split, histograms, densities,
quartile summaries, correlations, ranks and feature transforms.

Exact repeated rows count once (rows equal in (id, date) are copies); resales of a
house (same id, another date) are separate sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import features, profile, regression, relational, sampling, stats
from fathom.sources.storage import new_run_dir, write_table
from fathom.sources.tables import read_table

SEED = 42
SALE_KEY = ["id", "date"]
# The twelve features of the price model.
PRICE_FEATURES = [
    "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "view", "condition", "grade",
    "waterfront", "sqft_above", "sqft_basement", "yr_built", "yr_renovated",
]
SUMMARY_FIELDS = ["bedrooms", "bathrooms", "sqft_living", "sqft_lot", "view", "condition", "grade"]


def sales(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Distinct sales, optionally only those meeting ``where``.

    Rows equal in (id, date) are copies, so filtering before the de-duplication gives
    the same sales while the filter reaches the Parquet scan and only matching rows are
    shuffled."""
    rows = read_table(spark, data_dir, "house_sales")
    if where is not None:
        rows = rows.where(where)
    return rows.dropDuplicates(SALE_KEY)


def house_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.3, seed: int = SEED) -> DataFrame:
    """Each sale labelled train or test at random (test with probability 0.3), decided
    by the seed and the sale's (id, date) only."""
    return sampling.split_random(sales(spark, data_dir), SALE_KEY, test_fraction, seed).select("id", "date", "split")


def house_price_model(spark: SparkSession, data_dir: str, test_fraction: float = 0.3, seed: int = SEED) -> DataFrame:
    """Fit price on twelve features on the training part of a random split, write the
    coefficient table, and report R^2 on each part against its own prices."""
    complete = F.lit(True)
    for c in ["price", *PRICE_FEATURES]:
        complete = complete & F.col(c).isNotNull()
    rows = sales(spark, data_dir, where=complete)
    split = sampling.split_random(rows, SALE_KEY, test_fraction, seed).select("split", "price", *PRICE_FEATURES).cache()
    try:
        model = regression.fit_least_squares(split.where(F.col("split") == "train"), PRICE_FEATURES, "price")
        run = new_run_dir(spark, "house_price_model")
        write_table(model.to_frame(spark), f"{run}/coefficients")
        out = split.groupBy(F.col("split").alias("part")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"), regression.r2_score("price", model.prediction()).alias("r2")
        ).collect()
    finally:
        split.unpersist()
    return spark.createDataFrame([tuple(r) for r in out], "part string, rows bigint, r2 double")


def house_price_histogram(spark: SparkSession, data_dir: str, bins: int = 25) -> DataFrame:
    """Sale counts in equal-width price bins between the lowest and highest price."""
    return profile.histogram(sales(spark, data_dir), "price", bins, count_name="sales")


def house_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min, interpolated quartiles and max of the main features."""
    s = sales(spark, data_dir)
    long = s.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value")) for c in SUMMARY_FIELDS]))
    )
    basic = long.where(F.col("value").isNotNull()).groupBy("field").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    q = stats.exact_summary(long, ["field"], "value", median=False, quantiles=[0.25, 0.5, 0.75])
    return q.join(basic, "field").select(
        "field", F.col("n").alias("count"), "mean", "stddev", "min",
        F.col("p25").alias("q25"), F.col("p50").alias("q50"), F.col("p75").alias("q75"), "max",
    )


def old_house_renovation_share(spark: SparkSession, data_dir: str, built_before: int = 1950) -> DataFrame:
    """Share of old houses' sales that were ever renovated, with their price summary."""
    old, renovated = F.col("yr_built") < built_before, F.col("yr_renovated") > 0
    s = sales(spark, data_dir, where=old)
    return s.agg(
        F.count_if(old).cast("bigint").alias("old_sales"),
        F.count_if(old & renovated).cast("bigint").alias("renovated"),
        profile.conditional_share(old, renovated).alias("percent"),
        F.avg(F.when(old, F.col("price"))).alias("mean_price"),
        F.max(F.when(old, F.col("price"))).alias("max_price"),
    )


def renovated_price_trend(spark: SparkSession, data_dir: str, built_before: int = 1950) -> DataFrame:
    """Least-squares line of price on renovation year for renovated old houses."""
    rows = sales(spark, data_dir, where=(F.col("yr_built") < built_before) & (F.col("yr_renovated") > 0))
    line = regression.fit_line(rows, "yr_renovated", "price")
    return line.select(F.col("m").alias("rows"), "slope", "intercept", "r2")


def most_expensive_sales(spark: SparkSession, data_dir: str, threshold: float = 2_000_000.0) -> DataFrame:
    """Sales at or above ``threshold``, most expensive first."""
    s = sales(spark, data_dir, where=F.col("price") >= threshold).select("id", "date", "price", "zipcode")
    return relational.rank_extremes(s, "price", threshold, key=["id", "date"])


def latest_sales_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most recent sales (date descending, then id)."""
    s = sales(spark, data_dir).select("id", "date", "price", "bedrooms", "zipcode")
    return relational.first_rows(s, n, [F.col("date").desc(), F.col("id").asc()])


def price_density_curve(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of sale prices on an even grid, Scott's bandwidth."""
    return profile.density_curve(sales(spark, data_dir), "price", points)


def area_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zipcode: Pearson and Spearman (highest-position ties) of living area and price."""
    s = sales(spark, data_dir).select("zipcode", F.col("sqft_living").cast("double").alias("x"), F.col("price").alias("y"))
    p = s.groupBy("zipcode").agg(
        F.count(F.lit(1)).alias("n"),
        stats.pearson("x", "y").alias("pearson"),
        (F.stddev_pop("x") * F.stddev_pop("y")).alias("_sd"),
    )
    sp = stats.spearman_max_ties(s, ["zipcode"], "x", "y").select("zipcode", "spearman")
    ok = (F.col("n") >= 2) & (F.col("_sd") > 0)
    return p.join(sp, "zipcode").select(
        "zipcode", F.col("n").cast("bigint"),
        F.when(ok, F.col("pearson")).alias("pearson"),
        F.when(ok, F.col("spearman")).alias("spearman"),
    )


def price_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each sale's price within its zipcode: the number of sales priced at or below it."""
    s = sales(spark, data_dir).select("id", "date", "zipcode", "price")
    return stats.rank_max(s, ["zipcode"], "price").select("id", "date", "zipcode", "price", F.col("rank").cast("bigint"))


def house_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of living area and price by mean and sample stddev over all sales."""
    s = sales(spark, data_dir).select("id", "date", "sqft_living", "price")
    return features.standardize(s, ["sqft_living", "price"]).select("id", "date", "z_sqft_living", "z_price")


def house_quadratic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-two design terms 1, x, y, xy, x^2, y^2 of living area x and grade y."""
    return sales(spark, data_dir).select("id", "date", *features.design_terms("sqft_living", "grade"))


def house_price_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the given linear price model to every sale, with the residual."""
    s = sales(spark, data_dir)
    pred = (
        F.lit(50000.0) + F.lit(250.0) * F.col("sqft_living") + F.lit(20000.0) * F.col("grade")
        - F.lit(300.0) * (F.col("yr_built") - F.lit(1970))
    )
    return s.select("id", "date", "price", pred.alias("predicted")).select(
        "id", "date", "price", "predicted", (F.col("price") - F.col("predicted")).alias("residual")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the jobs above.
# ---------------------------------------------------------------------------

_SALES_SQL = "WITH s AS (SELECT DISTINCT ON (id, date) * FROM house_sales)\n"

HOUSE_PRICE_HISTOGRAM_SQL = _SALES_SQL + """,
r AS (SELECT min(price) AS lo, max(price) AS hi, (max(price) - min(price)) / 25 AS w FROM s),
e AS (SELECT CAST(b AS INTEGER) AS bin, CASE WHEN b >= 25 THEN hi ELSE lo + b * w END AS lo_e,
             CASE WHEN b + 1 >= 25 THEN hi ELSE lo + (b + 1) * w END AS hi_e FROM r, range(25) t(b)),
c AS (SELECT e.bin, count(s.price) AS n FROM e LEFT JOIN s
        ON (s.price >= e.lo_e AND (s.price < e.hi_e OR (e.bin = 24 AND s.price <= e.hi_e)))
        OR ((SELECT w FROM r) = 0 AND e.bin = 0)
      GROUP BY e.bin)
SELECT e.bin, e.lo_e AS lo, e.hi_e AS hi, CAST(c.n AS BIGINT) AS sales FROM e JOIN c ON c.bin = e.bin
"""

HOUSE_FEATURE_SUMMARY_SQL = _SALES_SQL + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
  CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
  quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM s"""
    for c in SUMMARY_FIELDS
)

OLD_HOUSE_RENOVATION_SHARE_SQL = _SALES_SQL + """
SELECT CAST(count(*) AS BIGINT) AS old_sales, CAST(count(*) FILTER (WHERE yr_renovated > 0) AS BIGINT) AS renovated,
       100.0 * count(*) FILTER (WHERE yr_renovated > 0) / nullif(count(*), 0) AS percent,
       avg(price) AS mean_price, max(price) AS max_price
FROM s WHERE yr_built < 1950
"""

RENOVATED_PRICE_TREND_SQL = _SALES_SQL + """
SELECT CAST(count(*) AS BIGINT) AS rows,
  CASE WHEN count(*) >= 2 AND var_pop(yr_renovated) > 0 THEN regr_slope(price, yr_renovated) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(yr_renovated) > 0 THEN regr_intercept(price, yr_renovated) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(yr_renovated) > 0
       THEN pow(covar_pop(yr_renovated, price), 2) / (var_pop(yr_renovated) * var_pop(price)) END AS r2
FROM s WHERE yr_built < 1950 AND yr_renovated > 0
"""

MOST_EXPENSIVE_SALES_SQL = _SALES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY price DESC, id, date) AS BIGINT) AS position, id, date, price, zipcode
FROM s WHERE price >= 2000000
"""

LATEST_SALES_HEAD_SQL = _SALES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY date DESC, id) AS INTEGER) AS position, id, date, price, bedrooms, zipcode
FROM s ORDER BY date DESC, id LIMIT 10
"""

PRICE_DENSITY_CURVE_SQL = _SALES_SQL + """,
st AS (SELECT count(*) AS n, stddev_samp(price) * pow(count(*), -0.2) AS h, min(price) AS lo, max(price) AS hi FROM s),
g AS (SELECT CAST(k AS INTEGER) AS step, CASE WHEN k = 199 THEN hi ELSE lo + k * (hi - lo) / 199 END AS g, n, h
      FROM st, range(200) t(k))
SELECT step, g AS price, sum(exp(-pow((g - price) / h, 2) / 2)) / (any_value(n) * any_value(h) * sqrt(2 * pi())) AS density
FROM g, s GROUP BY step, g
"""

AREA_PRICE_CORRELATION_SQL = _SALES_SQL + """,
r AS (SELECT zipcode, sqft_living AS x, price AS y,
             count(*) OVER (PARTITION BY zipcode ORDER BY sqft_living RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rx,
             count(*) OVER (PARTITION BY zipcode ORDER BY price RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ry
      FROM s)
SELECT zipcode, CAST(count(*) AS BIGINT) AS n,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
       THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS pearson,
  CASE WHEN count(*) >= 2 AND stddev_pop(x) > 0 AND stddev_pop(y) > 0
       THEN 1 - 6 * sum(pow(rx - ry, 2)) / (count(*) * (pow(count(*), 2) - 1)) END AS spearman
FROM r GROUP BY zipcode
"""

PRICE_RANKS_SQL = _SALES_SQL + """
SELECT id, date, zipcode, price,
  CAST(count(*) OVER (PARTITION BY zipcode ORDER BY price RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rank
FROM s
"""

HOUSE_STANDARDIZE_SQL = _SALES_SQL + """
SELECT id, date,
  CASE WHEN stddev_samp(sqft_living) OVER () > 0
       THEN (sqft_living - avg(sqft_living) OVER ()) / stddev_samp(sqft_living) OVER () END AS z_sqft_living,
  CASE WHEN stddev_samp(price) OVER () > 0 THEN (price - avg(price) OVER ()) / stddev_samp(price) OVER () END AS z_price
FROM s
"""

HOUSE_QUADRATIC_TERMS_SQL = _SALES_SQL + """
SELECT id, date, CAST(1 AS DOUBLE) AS one, CAST(sqft_living AS DOUBLE) AS x, CAST(grade AS DOUBLE) AS y,
       CAST(sqft_living AS DOUBLE) * grade AS xy, CAST(sqft_living AS DOUBLE) * sqft_living AS x2,
       CAST(grade AS DOUBLE) * grade AS y2
FROM s
"""

HOUSE_PRICE_PREDICT_SQL = _SALES_SQL + """
SELECT id, date, price, predicted, price - predicted AS residual FROM (
  SELECT *, CAST(50000 AS DOUBLE) + 250 * CAST(sqft_living AS DOUBLE) + 20000 * CAST(grade AS DOUBLE)
            - 300 * CAST(yr_built - 1970 AS DOUBLE) AS predicted
  FROM s)
"""
