"""Cleaning and feature preparation: imputation, category extraction and recoding,
indicators, bands, standardisation and polynomial design terms.

Fitted quantities (means, deviations) are computed by one aggregate and joined back:
a single row broadcast for whole-table statistics, an equi-join on the group key for
group statistics -- never a window over a group, which would put a hot group in one task.
``fit_on`` lets the statistics come from another table (say, the training part)
so that held-out rows do not leak into them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.sources.storage import new_run_dir, write_table


def impute_mean(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of each column with its mean over ``fit_on`` (default: ``df``)."""
    source = fit_on if fit_on is not None else df
    means = source.agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    joined = df.crossJoin(F.broadcast(means))
    out = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_mean_{c}")) for c in cols})
    return out.drop(*[f"_mean_{c}" for c in cols])


def impute_group_mean(df: DataFrame, col: str, by: Sequence[str], fit_on: DataFrame | None = None, name: str | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with the mean of its group; a NULL key or an all-NULL group
    stays NULL. The result goes to ``name`` (default: ``col`` itself).

    The means are stored first. Spark then knows how large they are: few groups are broadcast and the rows stay
    where they are, many are joined by a shuffle."""
    source = fit_on if fit_on is not None else df
    keyed = source
    for b in by:
        keyed = keyed.where(F.col(b).isNotNull())
    means = keyed.groupBy(*by).agg(F.avg(col).alias("_group_mean"))
    means = write_table(means, new_run_dir(df.sparkSession, "group_means"))
    out = df.join(means, list(by), "left")
    return out.withColumn(name or col, F.coalesce(F.col(col), F.col("_group_mean"))).drop("_group_mean")


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill NULLs with given constants per column."""
    return df.fillna(dict(values))


def extract_category(col: str | Column, pattern: str, group: int = 1) -> Column:
    """The first regex capture, NULL when the pattern does not match."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, pattern, group), F.lit(""))


def recode_categories(col: str | Column, mapping: Mapping[str, str], rare: Sequence[str] = (), rare_label: str = "Rare") -> Column:
    """Merge synonyms (``mapping``) and fold the ``rare`` values into ``rare_label``;
    other values pass through."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    if rare:
        expr = F.when(c.isin(*rare), F.lit(rare_label))
    for src, dst in mapping.items():
        expr = F.when(c == src, F.lit(dst)) if expr is None else expr.when(c == src, F.lit(dst))
    return c if expr is None else expr.otherwise(c)


def indicator(cond: Column) -> Column:
    """1.0 when the condition holds, 0.0 otherwise -- NULL counts as false."""
    return F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))


def one_hot(col: str | Column, levels: Sequence[str], prefix: str) -> list[Column]:
    """One 0.0/1.0 column per level (named ``prefix + level.lower()``), none dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return [indicator(c == F.lit(level)).alias(f"{prefix}{level.lower()}") for level in levels]


def threshold_flags(col: str | Column, cut: float, below: str, at_or_above: str) -> list[Column]:
    """Two indicators: below the cut, and at or above it (both 0.0 for NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return [indicator(c < F.lit(cut)).alias(below), indicator(c >= F.lit(cut)).alias(at_or_above)]


def bin_fixed_width(col: str | Column, width: float) -> Column:
    """``floor(value / width) * width`` as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast("double")


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "z_", fit_on: DataFrame | None = None) -> DataFrame:
    """Add ``prefix + col`` = (x - mean) / sample stddev; NULL when the deviation is 0."""
    source = fit_on if fit_on is not None else df
    stats = source.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_s_{c}") for c in cols],
    )
    joined = df.crossJoin(F.broadcast(stats))
    z = {
        f"{prefix}{c}": F.when(F.col(f"_s_{c}") > 0, (F.col(c).cast("double") - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        for c in cols
    }
    return joined.withColumns(z).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def design_terms(x: str | Column, y: str | Column, names: Sequence[str] = ("one", "x", "y", "xy", "x2", "y2")) -> list[Column]:
    """Degree-two design terms 1, x, y, xy, x^2, y^2 (in that order) as doubles."""
    cx = (F.col(x) if isinstance(x, str) else x).cast("double")
    cy = (F.col(y) if isinstance(y, str) else y).cast("double")
    exprs = [F.lit(1.0), cx, cy, cx * cy, cx * cx, cy * cy]
    return [e.alias(n) for e, n in zip(exprs, names)]
