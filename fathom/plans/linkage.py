"""Record-linkage profiling over candidate record pairs.

All jobs count every row as given (repeated pairs included). Profiles are single
scans with conditional aggregates -- one pass yields the match and non-match
summaries together -- reshaped into one row per field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators import classification, profile
from fathom.operators.components import connected_components
from fathom.sources.storage import new_run_dir, write_table
from fathom.sources.tables import read_table

# The comparison fields of a record pair (ids and the label excluded).
COMPARISON_FIELDS = [
    "cmp_fname_c1", "cmp_fname_c2", "cmp_lname_c1", "cmp_lname_c2", "cmp_sex",
    "cmp_bd", "cmp_bm", "cmp_by", "cmp_plz",
]
NUMERIC_FIELDS = ["id_1", "id_2", *COMPARISON_FIELDS]
LABEL = "is_match"


def record_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_pairs")


def linkage_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching and non-matching pairs and their ratio."""
    return profile.class_balance(record_pairs(spark, data_dir), LABEL)


def linkage_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each label value, most common first (false before true)."""
    vc = profile.value_counts(record_pairs(spark, data_dir), LABEL, order=[F.col(LABEL).asc_nulls_last()])
    return vc.select("position", LABEL, "count", "share")


def linkage_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table typed summary: count, mean, sample stddev, min and max per numeric column."""
    d = profile.describe_columns(record_pairs(spark, data_dir), NUMERIC_FIELDS)
    return d.select("field", F.col("count").cast("bigint"), "mean", "stddev", "min", "max")


def linkage_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, the summary of every numeric column (all values as doubles)."""
    d = profile.describe_columns(record_pairs(spark, data_dir), NUMERIC_FIELDS, by=[LABEL])
    return d.select(LABEL, "field", F.col("count").cast("double"), "min", "max", "mean", "stddev")


def linkage_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and NULLs per column of the record pairs, fewest missing first."""
    return profile.null_profile(record_pairs(spark, data_dir))


def class_summaries(pairs: DataFrame, fields: list[str] = COMPARISON_FIELDS) -> DataFrame:
    """One scan: per field, count, mean and sample stddev for matches (``m_``) and
    non-matches (``n_``)."""
    aggs = []
    for f in fields:
        x = F.col(f).cast("double")
        for prefix, cond in (("m", F.col(LABEL) == F.lit(True)), ("n", F.col(LABEL) == F.lit(False))):
            v = F.when(cond, x)
            aggs += [
                F.count(v).alias(f"{f}__{prefix}_count"),
                F.avg(v).alias(f"{f}__{prefix}_mean"),
                F.stddev_samp(v).alias(f"{f}__{prefix}_stddev"),
            ]
    wide = pairs.agg(*aggs)
    metrics = [f"{p}_{m}" for p in ("m", "n") for m in ("count", "mean", "stddev")]
    return profile.long_form(wide, fields, metrics)


def linkage_class_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comparison field, the match and non-match count, mean and sample stddev side by
    side (the per-class summaries behind the feature ranking), from one scan."""
    s = class_summaries(record_pairs(spark, data_dir))
    return s.select(
        "field",
        F.col("m_count").cast("bigint").alias("match_count"), F.col("m_mean").alias("match_mean"),
        F.col("m_stddev").alias("match_stddev"),
        F.col("n_count").cast("bigint").alias("non_match_count"), F.col("n_mean").alias("non_match_mean"),
        F.col("n_stddev").alias("non_match_stddev"),
    )


def rank_feature_separation(summaries: DataFrame) -> DataFrame:
    """Fields ranked by match mean minus non-match mean (descending), then by the
    stddev difference (ascending), NULLs last, then by name."""
    ranked = summaries.select(
        "field",
        (F.col("m_count") + F.col("n_count")).cast("bigint").alias("total"),
        (F.col("m_mean") - F.col("n_mean")).alias("delta_mean"),
        (F.col("m_stddev") - F.col("n_stddev")).alias("delta_stddev"),
    )
    w = Window.orderBy(
        F.col("delta_mean").desc_nulls_last(), F.col("delta_stddev").asc_nulls_last(), F.col("field").asc()
    )
    return ranked.select(F.row_number().over(w).cast("int").alias("position"), "field", "total", "delta_mean", "delta_stddev")


def linkage_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile matches and non-matches and rank the comparison fields by how far their
    class means differ.

    Besides the ranking, which is returned, the run's folder gets the pairs per class
    (``class_counts``) and a summary of each class, one row per field (``match_summary`` and
    ``non_match_summary``).
    """
    pairs, folder = record_pairs(spark, data_dir), new_run_dir(spark, "linkage_feature_ranking")
    write_table(pairs.groupBy(LABEL).count(), f"{folder}/class_counts")
    summaries = write_table(class_summaries(pairs), f"{folder}/summaries")
    for prefix, name in (("m", "match_summary"), ("n", "non_match_summary")):
        columns = [F.col(f"{prefix}_{c}").alias(c) for c in ("count", "mean", "stddev")]
        write_table(summaries.select("field", *columns), f"{folder}/{name}")
    return rank_feature_separation(summaries)


def linkage_summary_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric of every numeric column for matches and non-matches, one value a row, always 110 rows.

    The run's folder gets the same values pivoted: one row per class and column, one column per metric.
    """
    pairs, folder = record_pairs(spark, data_dir), new_run_dir(spark, "linkage_summary_long")
    known = profile.melt_summary(profile.describe_columns(pairs, NUMERIC_FIELDS, by=[LABEL]), by=[LABEL])
    names = [F.array(*map(F.lit, values)) for values in ((True, False), profile.SUMMARY_METRICS, NUMERIC_FIELDS)]
    wanted = spark.range(1).select(F.explode(names[0]).alias(LABEL)).select("*", F.explode(names[1]).alias("metric"))
    wanted = wanted.select("*", F.explode(names[2]).alias("field"))
    value = F.when(F.col("metric") == "count", F.coalesce("value", F.lit(0.0))).otherwise(F.col("value"))
    long = wanted.join(known, [LABEL, "metric", "field"], "left").select(LABEL, "metric", "field", value.alias("value"))
    long = write_table(long, f"{folder}/long")
    write_table(profile.pivot_summary(long, by=[LABEL]), f"{folder}/pivoted")
    return long


def linkage_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the number of agreements in postcode, birth year and birth day tells matches, at cutoffs 1 to 3."""
    agreements = [F.coalesce(F.col(c), F.lit(0)) for c in ("cmp_plz", "cmp_by", "cmp_bd")]
    return classification.score_cutoffs(record_pairs(spark, data_dir), agreements[0] + agreements[1] + agreements[2], LABEL, (1, 2, 3))


def resolve_entities(pairs: DataFrame, a: str, b: str, same: str) -> DataFrame:
    """``record_id, entity_id, entity_size``: every record of ``pairs`` and the entity that it belongs to.

    Rows where ``same`` is true link their two records, over chains of any length. An entity is named by its
    smallest record; a record without a link is an entity of its own. NULL ids are no records.
    """
    records = pairs.select(F.explode(F.array(a, b)).alias("record_id")).where("record_id IS NOT NULL").distinct()
    linked = connected_components(pairs.where(F.col(same)).select(a, b), a, b)
    named = records.join(linked.withColumnRenamed("node", "record_id"), "record_id", "left")
    entities = named.select("record_id", F.coalesce("component", "record_id").alias("entity_id"))
    sizes = entities.groupBy("entity_id").agg(F.count(F.lit(1)).alias("entity_size"))
    return entities.join(sizes, "entity_id").select("record_id", "entity_id", "entity_size")


def deduplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entity of every record in the candidate pairs; the run's folder gets the deduplicated list, one
    record per entity."""
    folder = new_run_dir(spark, "deduplicate_records")
    found = write_table(resolve_entities(record_pairs(spark, data_dir), "id_1", "id_2", LABEL), f"{folder}/records")
    write_table(found.where("record_id = entity_id").select("record_id", "entity_size"), f"{folder}/entities")
    return found


def approx_linkage_medians(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median per class and comparison field (rank error <= n / accuracy)."""
    pairs = record_pairs(spark, data_dir)
    aggs = []
    for f in COMPARISON_FIELDS:
        aggs += [
            F.count(F.col(f)).alias(f"{f}__n"),
            F.percentile_approx(F.col(f).cast("double"), 0.5, accuracy).alias(f"{f}__median"),
        ]
    wide = pairs.groupBy(LABEL).agg(*aggs)
    long = profile.long_form(wide, COMPARISON_FIELDS, ["n", "median"])
    return long.where(F.col("n") > 0).select(LABEL, "field", F.col("n").cast("bigint"), "median")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the jobs above.
# ---------------------------------------------------------------------------

LINKAGE_CLASS_BALANCE_SQL = """
SELECT CAST(count(*) FILTER (WHERE is_match) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE NOT is_match) AS BIGINT) AS non_matches,
       CAST(count(*) FILTER (WHERE is_match) AS DOUBLE) / nullif(count(*) FILTER (WHERE NOT is_match), 0) AS ratio
FROM record_pairs
"""

LINKAGE_MATCH_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, is_match NULLS LAST) AS INTEGER) AS position, is_match,
       CAST(count(*) AS BIGINT) AS count, count(*) / sum(count(*)) OVER () AS share
FROM record_pairs GROUP BY is_match
"""


def _describe_sql(by: str | None) -> str:
    parts = []
    for f in NUMERIC_FIELDS:
        parts.append(
            f"SELECT {by + ', ' if by else ''}'{f}' AS field, count({f}) AS count, avg({f}) AS mean, "
            f"stddev_samp({f}) AS stddev, CAST(min({f}) AS DOUBLE) AS min, CAST(max({f}) AS DOUBLE) AS max "
            f"FROM record_pairs{' GROUP BY ' + by if by else ''}"
        )
    return "\nUNION ALL\n".join(parts)


LINKAGE_DESCRIBE_SQL = f"""
SELECT field, CAST(count AS BIGINT) AS count, mean, stddev, min, max FROM ({_describe_sql(None)})
"""

LINKAGE_CLASS_SUMMARY_SQL = f"""
SELECT is_match, field, CAST(count AS DOUBLE) AS count, min, max, mean, stddev FROM ({_describe_sql('is_match')})
"""

_ALL_COLUMNS = [*NUMERIC_FIELDS, "is_match"]

LINKAGE_NULL_PROFILE_SQL = (
    "WITH u AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS field, count(*) AS rows, count(*) - count({c}) AS missing FROM record_pairs" for c in _ALL_COLUMNS
    )
    + """)
SELECT CAST(row_number() OVER (ORDER BY missing, field) AS INTEGER) AS position, field,
       CAST(rows AS BIGINT) AS rows, CAST(missing AS BIGINT) AS missing FROM u
"""
)

LINKAGE_FEATURE_RANKING_SQL = (
    "WITH s AS ("
    + "\nUNION ALL\n".join(
        f"""SELECT '{f}' AS field,
  count({f}) FILTER (WHERE is_match) + count({f}) FILTER (WHERE NOT is_match) AS total,
  avg({f}) FILTER (WHERE is_match) - avg({f}) FILTER (WHERE NOT is_match) AS delta_mean,
  stddev_samp({f}) FILTER (WHERE is_match) - stddev_samp({f}) FILTER (WHERE NOT is_match) AS delta_stddev
FROM record_pairs"""
        for f in COMPARISON_FIELDS
    )
    + """)
SELECT CAST(row_number() OVER (ORDER BY delta_mean DESC NULLS LAST, delta_stddev ASC NULLS LAST, field) AS INTEGER)
       AS position, field, CAST(total AS BIGINT) AS total, delta_mean, delta_stddev FROM s
"""
)

LINKAGE_CLASS_PROFILES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS field,
  CAST(count({f}) FILTER (WHERE is_match) AS BIGINT) AS match_count, avg({f}) FILTER (WHERE is_match) AS match_mean,
  stddev_samp({f}) FILTER (WHERE is_match) AS match_stddev,
  CAST(count({f}) FILTER (WHERE NOT is_match) AS BIGINT) AS non_match_count,
  avg({f}) FILTER (WHERE NOT is_match) AS non_match_mean, stddev_samp({f}) FILTER (WHERE NOT is_match) AS non_match_stddev
FROM record_pairs"""
    for f in COMPARISON_FIELDS
)

LINKAGE_SUMMARY_LONG_SQL = (
    "WITH c(is_match) AS (VALUES (true), (false))\n"
    + "\nUNION ALL\n".join(
        f"SELECT c.is_match, '{metric}' AS metric, '{f}' AS field, CAST({sql.format(f)} AS DOUBLE) AS value "
        f"FROM c LEFT JOIN record_pairs r ON r.is_match = c.is_match GROUP BY c.is_match"
        for f in NUMERIC_FIELDS
        for metric, sql in (
            ("count", "count({})"), ("mean", "avg({})"), ("stddev", "stddev_samp({})"), ("min", "min({})"), ("max", "max({})"),
        )
    )
)

LINKAGE_SCORE_CUTOFFS_SQL = """
WITH s AS (SELECT coalesce(cmp_plz, 0) + coalesce(cmp_by, 0) + coalesce(cmp_bd, 0) AS score, is_match FROM record_pairs),
h AS (SELECT c, count(*) FILTER (WHERE score >= c AND is_match) AS hits,
             count(*) FILTER (WHERE score >= c AND NOT is_match) AS false_alarms,
             count(*) FILTER (WHERE score < c AND is_match) AS misses
      FROM s, (VALUES (1), (2), (3)) t(c) GROUP BY c)
SELECT CAST(c AS INTEGER) AS cutoff, hits, false_alarms, misses,
       hits / nullif(hits + false_alarms, 0) AS precision, hits / nullif(hits + misses, 0) AS recall FROM h
"""

# Labels spread along links until none changes: fine for a test, never for scale.
DEDUPLICATE_RECORDS_SQL = """
WITH RECURSIVE links AS (
    SELECT id_1 AS a, id_2 AS b FROM record_pairs WHERE is_match UNION SELECT id_2, id_1 FROM record_pairs WHERE is_match),
records AS (SELECT id_1 AS id FROM record_pairs UNION SELECT id_2 FROM record_pairs),
reach(id, other) AS (SELECT id, id FROM records UNION SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other)
SELECT id AS record_id, min(other) AS entity_id, count(*) AS entity_size FROM reach GROUP BY id
"""
