"""Readers for raw inputs -- headed CSV files and plain text lines -- and SQL over
named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_delimited(
    spark: SparkSession,
    path: str,
    null_token: str | None = None,
    schema: StructType | str | None = None,
    header: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Read one or many headed CSV files (a glob) as one table.

    Pass ``schema`` on large inputs: inference costs an extra pass over the data.
    ``null_token`` (for example ``?``) is read as NULL.
    """
    reader = spark.read.option("header", header).option("sep", sep)
    if null_token is not None:
        reader = reader.option("nullValue", null_token)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_lines(spark: SparkSession, path: str, line_numbers: bool = False) -> DataFrame:
    """One row per line of text (column ``line``), optionally with a ``line_no``
    unique per line (increasing, not consecutive across files)."""
    from pyspark.sql import functions as F

    df = spark.read.text(path).withColumnRenamed("value", "line")
    if line_numbers:
        df = df.select(F.monotonically_increasing_id().alias("line_no"), "line")
    return df


def query_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
