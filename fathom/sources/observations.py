"""Parse space-separated observation lines: three features and an optional label.

A line's tokens are its maximal runs of non-white-space characters. A valid line has
3 or 4 tokens, each a decimal number; the fourth, when present, is the label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def tokens(line: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(line, F.lit("")), F.lit(r"(\S+)"), 1)


def observation_reason(toks: Column, n_features: int) -> Column:
    """NULL for a valid token list, otherwise why the line is rejected."""
    n = F.size(toks)
    return (
        F.when(n == 0, F.lit("empty line"))
        .when((n < n_features) | (n > n_features + 1), F.concat(F.lit("wrong number of fields: "), n.cast("string")))
        .when(~F.forall(toks, lambda t: t.rlike(NUMBER)), F.lit("non-numeric field"))
    )


def parse_observations(lines: DataFrame, n_features: int = 3, line_col: str = "line", key: str = "line_no") -> DataFrame:
    """Every line with ``features`` (array of doubles), ``label`` (NULL if absent) and
    ``reject_reason`` (NULL when valid)."""
    parsed = lines.select(F.col(key), tokens(F.col(line_col)).alias("_t"), F.col(line_col).alias("line"))
    reason = observation_reason(F.col("_t"), n_features)
    valid = reason.isNull()
    return parsed.select(
        key,
        "line",
        F.when(valid, F.transform(F.slice("_t", 1, n_features), lambda t: t.cast("double"))).alias("features"),
        F.when(valid & (F.size("_t") == n_features + 1), F.element_at("_t", n_features + 1).cast("double")).alias("label"),
        reason.alias("reject_reason"),
    )


def checked_observations(lines: DataFrame, n_features: int = 3) -> DataFrame:
    """``line_no, features, label, line, reject_reason``: parsed values of valid lines and
    the raw text of rejected ones, for writing both in one job."""
    p = parse_observations(lines, n_features)
    return p.select(
        "line_no", "features", "label",
        F.when(F.col("reject_reason").isNotNull(), F.col("line")).alias("line"), "reject_reason",
    )


def valid_observations(lines: DataFrame, n_features: int = 3) -> DataFrame:
    p = parse_observations(lines, n_features)
    return p.where(F.col("reject_reason").isNull()).select("line_no", "features", "label")


def rejected_observations(lines: DataFrame, n_features: int = 3) -> DataFrame:
    p = parse_observations(lines, n_features)
    return p.where(F.col("reject_reason").isNotNull()).select("line_no", "line", "reject_reason")
