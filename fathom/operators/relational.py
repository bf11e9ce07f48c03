"""Projections, filters, complete cases, derived columns, thresholded rankings and
ordered heads -- the relational steps the studies repeat, with their conventions
(NULL handling, tie order) fixed in one place."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.operators.numbering import number_rows


def project_columns(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Keep the listed columns (all by default) and drop others; Parquet scans then
    read only the surviving columns."""
    out = df.select(*keep) if keep is not None else df
    return out.drop(*drop) if drop else out


def filter_rows(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows where the predicate (a SQL string or a Column) is true; pushed to the scan."""
    return df.where(predicate)


def complete_cases(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows in which every listed column is present."""
    return df.dropna(subset=list(cols))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column], drop_inputs: Sequence[str] = ()) -> DataFrame:
    """Add computed columns (for example family size = siblings + parents + 1)."""
    out = df.withColumns(dict(exprs))
    return out.drop(*drop_inputs) if drop_inputs else out


def rank_extremes(
    df: DataFrame, col: str, threshold: float, key: Sequence[str] = (), inclusive: bool = True, position: str = "position"
) -> DataFrame:
    """Rows at or beyond ``threshold``, largest first (ties by ``key``), numbered from 1.

    The filter runs before the numbering, so only the qualifying rows are ordered, and
    they are numbered range by range.
    """
    cond = F.col(col) >= threshold if inclusive else F.col(col) > threshold
    order = [F.col(col).desc(), *[F.col(k).asc() for k in key]]
    numbered = number_rows(df.where(cond), order, "_position")
    return numbered.select((F.col("_position") + 1).alias(position), *[F.col(f"`{c}`") for c in df.columns])


def first_rows(df: DataFrame, n: int, order_by: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``n`` rows in an explicit order, numbered from 1 (a top-n, never a full sort)."""
    top = df.orderBy(*order_by).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias(position), "*")
