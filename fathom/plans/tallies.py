"""Per-series statistics of tallied values (``tallies``): weighted means, frequency
quartiles, central tendency and normal-model probabilities.

Frequencies are summed per distinct value and never expanded into rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import probability, stats
from fathom.sources.tables import read_table


def tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tallies")


def tally_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows with a frequency, total frequency and frequency-weighted mean."""
    t = tallies(spark, data_dir).where(F.col("freq").isNotNull())
    return t.groupBy("series").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("freq").cast("bigint").alias("total_freq"),
        stats.weighted_mean("value", "freq").alias("weighted_mean"),
    )


def tally_frequency_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series with at least two copies: median-of-halves quartiles of the values
    repeated by their frequencies, and the interquartile range."""
    s = stats.exact_summary(tallies(spark, data_dir), ["series"], "value", weight="freq", median=False, quartiles=True)
    return s.where(F.col("n") >= 2).select(
        "series", "n", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr")
    )


def tally_central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, each row once: mean, exact median and smallest mode of the values."""
    s = stats.exact_summary(tallies(spark, data_dir), ["series"], "value", median=True, mode=True, mean=True)
    return s.select("series", "n", "mean", "median", F.col("mode").cast("bigint"))


def tally_normal_curve(spark: SparkSession, data_dir: str, steps: int = 60) -> DataFrame:
    """Per series with spread: the fitted normal density at mu - 3 sigma + k sigma / 10."""
    return probability.normal_fit_curve(tallies(spark, data_dir), "value", ["series"], steps=steps, span=3.0)


def tally_range_probability(spark: SparkSession, data_dir: str, lo: float = 20.0, hi: float = 60.0) -> DataFrame:
    """Per series: normal-model chances of a value below ``lo``, above ``hi`` and between."""
    return probability.normal_range_probability(tallies(spark, data_dir), "value", lo, hi, ["series"])


def tally_sum_limit_probability(spark: SparkSession, data_dir: str, n: int = 100, limit: float = 3000.0) -> DataFrame:
    """Per series: central-limit chance that the sum of ``n`` draws stays below ``limit``."""
    return probability.sum_limit_probability(tallies(spark, data_dir), "value", n, limit, ["series"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the jobs above.
# ---------------------------------------------------------------------------

TALLY_WEIGHTED_MEAN_SQL = """
SELECT series, CAST(count(*) AS BIGINT) AS rows, CAST(sum(freq) AS BIGINT) AS total_freq,
       sum(CAST(value AS DOUBLE) * freq) / nullif(sum(freq), 0) AS weighted_mean
FROM tallies WHERE freq IS NOT NULL GROUP BY series
"""

TALLY_FREQUENCY_IQR_SQL = """
WITH d AS (SELECT series, value, sum(freq) AS w FROM tallies WHERE freq > 0 GROUP BY series, value),
c AS (SELECT series, value, sum(w) OVER (PARTITION BY series ORDER BY value) AS cum,
             sum(w) OVER (PARTITION BY series) AS n FROM d),
r AS (SELECT series, any_value(n) AS n, any_value(n) // 2 AS h FROM c GROUP BY series),
t AS (SELECT r.series, r.n, r.h,
        (SELECT min(value) FROM c WHERE c.series = r.series AND cum >= (r.h + 1) // 2) AS a1,
        (SELECT min(value) FROM c WHERE c.series = r.series AND cum >= r.h // 2 + 1) AS b1,
        (SELECT min(value) FROM c WHERE c.series = r.series AND cum >= r.n - r.h + (r.h + 1) // 2) AS a3,
        (SELECT min(value) FROM c WHERE c.series = r.series AND cum >= r.n - r.h + r.h // 2 + 1) AS b3
      FROM r WHERE r.n >= 2)
SELECT series, CAST(n AS BIGINT) AS n, (a1 + b1) / 2.0 AS q1, (a3 + b3) / 2.0 AS q3,
       (a3 + b3) / 2.0 - (a1 + b1) / 2.0 AS iqr
FROM t
"""

TALLY_CENTRAL_TENDENCY_SQL = """
WITH f AS (SELECT series, value, count(*) AS c FROM tallies GROUP BY series, value),
m AS (SELECT series, arg_min(value, (-c, value)) AS mode FROM f GROUP BY series)
SELECT t.series, CAST(count(*) AS BIGINT) AS n, avg(value) AS mean,
       CAST(quantile_cont(value, 0.5) AS DOUBLE) AS median, CAST(any_value(m.mode) AS BIGINT) AS mode
FROM tallies t JOIN m ON m.series = t.series GROUP BY t.series
"""

TALLY_NORMAL_CURVE_SQL = """
WITH m AS (SELECT series, avg(value) AS mu, stddev_pop(value) AS sigma FROM tallies GROUP BY series)
SELECT series, CAST(k AS INTEGER) AS k, mu - 3 * sigma + k * sigma / 10 AS x,
       exp(-pow((mu - 3 * sigma + k * sigma / 10 - mu) / sigma, 2) / 2) / (sigma * sqrt(2 * pi())) AS density
FROM m, range(61) t(k) WHERE sigma > 0
"""
