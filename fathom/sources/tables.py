"""Schemas of the project tables and a checked reader.

Every job reads its input through :func:`read_table`, which pins the expected
schema so that a file with a drifted schema fails at planning time rather than
producing silently wrong numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_S = T.StringType()
_B = T.BooleanType()
_TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "postings": _schema(
        ("posting_type", _I), ("id", _L), ("accepted_answer", _L), ("parent_id", _L),
        ("score", _I), ("tags", _S), ("posted_at", _TS),
    ),
    "page_lines": _schema(("line_no", _L), ("line", _S)),
    "record_pairs": _schema(
        ("id_1", _L), ("id_2", _L), ("cmp_fname_c1", _D), ("cmp_fname_c2", _D),
        ("cmp_lname_c1", _D), ("cmp_lname_c2", _D), ("cmp_sex", _I), ("cmp_bd", _I),
        ("cmp_bm", _I), ("cmp_by", _I), ("cmp_plz", _I), ("is_match", _B),
    ),
    "crime_reports": _schema(
        ("report_year", _I), ("agency_code", _S), ("agency_jurisdiction", _S),
        ("population", _D), ("violent_crimes", _D), ("homicides", _D), ("rapes", _D),
        ("assaults", _D), ("robberies", _D), ("months_reported", _D),
    ),
    "house_sales": _schema(
        ("id", _L), ("date", _TS), ("price", _D), ("bedrooms", _I), ("bathrooms", _D),
        ("sqft_living", _I), ("sqft_lot", _I), ("floors", _D), ("waterfront", _I),
        ("view", _I), ("condition", _I), ("grade", _I), ("sqft_above", _I),
        ("sqft_basement", _I), ("yr_built", _I), ("yr_renovated", _I), ("zipcode", _S),
    ),
    "passengers": _schema(
        ("passenger_id", _L), ("survived", _I), ("pclass", _I), ("name", _S), ("sex", _S),
        ("age", _D), ("sibsp", _I), ("parch", _I), ("ticket", _S), ("fare", _D),
        ("cabin", _S), ("embarked", _S),
    ),
    "admissions": _schema(
        ("applicant_id", _L), ("exam_one", _D), ("exam_two", _D), ("is_admitted", _I),
    ),
    "tallies": _schema(("tally_id", _L), ("series", _S), ("value", _L), ("freq", _L)),
    "sample_lines": _schema(("line_no", _L), ("line", _S)),
}


class SchemaMismatch(ValueError):
    """Raised when a table on disk does not carry the expected columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> None:
    """Every expected column must be present with the expected type (nullability is ignored)."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table, check its schema and keep only the known columns.

    The projection to the known columns lets Catalyst prune everything else at the
    Parquet scan; later ``select`` calls prune further.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    expected = SCHEMAS.get(name)
    if expected is None:
        return df
    check_schema(df, expected, name)
    return df.select(*[f.name for f in expected.fields])


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan yields fewer partitions.

    A table stored as one large file with one row group is read by one task; heavy
    per-row work (tokenising long texts) then runs on one core. On a table that
    already has at least as many partitions as cores this is a no-op, so the extra
    shuffle never happens at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
