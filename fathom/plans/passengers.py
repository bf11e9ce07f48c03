"""Passenger survival: cleaning and encoding, stratified splits, L2 logistic models,
and the group rates, counts and profiles behind the exploratory views.

Labelled passengers are the rows with ``survived`` present; the rest are the rows
to predict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import classification, features, profile, relational, sampling
from fathom.sources.storage import new_run_dir, write_table
from fathom.sources.tables import read_table

SPLIT_SEED = 0
TEST_FRACTION = 0.25
TITLE_PATTERN = "([A-Za-z]+)\\."
# Title synonyms merged into one spelling.
TITLE_SYNONYMS = {"Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs"}
# Rare titles folded into 'Rare'.
RARE_TITLES = ["Dr", "Rev", "Col", "Major", "Countess", "Don", "Jonkheer", "Capt", "Lady", "Sir"]
TITLE_LEVELS = ["Mr", "Mrs", "Miss", "Master", "Rare"]
PORTS = ["C", "Q", "S"]
DEFAULT_PORT = "S"
ADULT_AGE = 18.0
# The nine penalty strengths of the regularisation sweep.
SWEEP_C = [0.001, 0.003, 0.006, 0.1, 0.3, 0.6, 1.0, 3.0, 6.0]

ENGINEERED_FEATURES = [
    "pclass", "family_size", "is_male", "is_female", "is_mr", "is_mrs", "is_miss", "is_master", "is_rare",
    "embarked_c", "embarked_q", "embarked_s", "is_child", "is_adult",
]


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return passengers(spark, data_dir).where(F.col("survived").isNotNull())


def raw_title(name: Column) -> Column:
    """The first run of ASCII letters directly followed by '.', NULL when there is none."""
    return features.extract_category(name, TITLE_PATTERN)


def recode_title(title: Column) -> Column:
    return features.recode_categories(title, TITLE_SYNONYMS, RARE_TITLES, "Rare")


def passenger_feature_frame(people: DataFrame) -> DataFrame:
    """Clean and encode passengers: recoded title, age filled with its title's mean age,
    port filled with 'S', family size and 0/1 indicators.

    The per-title mean age is a small aggregate joined back on the title, never a
    window over a title, so a title holding a third of the rows is not one task.
    """
    titled = people.withColumn("title", recode_title(raw_title(F.col("name"))))
    filled = features.impute_group_mean(titled, "age", ["title"], name="age_filled")
    f = relational.derive_columns(
        filled,
        {
            "embarked_filled": F.coalesce(F.col("embarked"), F.lit(DEFAULT_PORT)),
            "family_size": (F.col("sibsp") + F.col("parch") + F.lit(1)).cast("int"),
        },
    )
    cols = [
        "passenger_id", "survived", "pclass", "title", "age_filled", "embarked_filled", "family_size",
        features.indicator(F.col("sex") == "male").alias("is_male"),
        features.indicator(F.col("sex") == "female").alias("is_female"),
        *features.one_hot("title", TITLE_LEVELS, "is_"),
        *features.one_hot("embarked_filled", PORTS, "embarked_"),
        *features.threshold_flags("age_filled", ADULT_AGE, "is_child", "is_adult"),
    ]
    return f.select(*cols, "age", "sibsp", "parch", "fare", "sex")


FEATURE_COLUMNS = [
    "passenger_id", "survived", "pclass", "title", "age_filled", "embarked_filled", "family_size",
    "is_male", "is_female", "is_mr", "is_mrs", "is_miss", "is_master", "is_rare",
    "embarked_c", "embarked_q", "embarked_s", "is_child", "is_adult",
]


def passenger_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The encoded feature table for every passenger, written below a run folder."""
    run = new_run_dir(spark, "passenger_features")
    table = passenger_feature_frame(passengers(spark, data_dir)).select(*FEATURE_COLUMNS)
    return write_table(table, f"{run}/features")


def survival_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Stratified split of labelled passengers: ceil(0.25 n_c) of each class are test."""
    s = sampling.split_stratified(labelled(spark, data_dir), "survived", ["passenger_id"], TEST_FRACTION, seed)
    return s.select("passenger_id", "survived", "split")


def _accuracy_by_part(split: DataFrame, model: classification.LogisticModel) -> DataFrame:
    """``part, rows, accuracy`` per split part, computed now (two rows) so that the
    persisted split can be released by the caller."""
    rows = split.groupBy(F.col("split").alias("part")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        classification.accuracy("survived", model.predicted()).alias("accuracy"),
    ).collect()
    return split.sparkSession.createDataFrame([tuple(r) for r in rows], "part string, rows bigint, accuracy double")


def _baseline_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with a fare; age filled with the mean age of those rows."""
    rows = features.impute_mean(labelled(spark, data_dir).where(F.col("fare").isNotNull()), ["age"])
    return rows.select(
        "passenger_id", "survived", "pclass", "age", "sibsp", "parch", "fare",
        features.indicator(F.col("sex") == "male").alias("is_male"),
        features.indicator(F.col("sex") == "female").alias("is_female"),
    )


NUMERIC_SET = ["pclass", "age", "sibsp", "parch", "fare"]
SEX_SET = [*NUMERIC_SET, "is_male", "is_female"]
ENGINEERED_SET = [
    "pclass", "family_size", "is_male", "is_female", "is_mr", "is_mrs", "is_miss", "is_master", "is_rare",
    "embarked_c", "embarked_q", "embarked_s", "age_filled",
]
AGE_BAND_SET = [f for f in ENGINEERED_SET if f != "age_filled"] + ["is_child", "is_adult"]


def survival_baseline_model(spark: SparkSession, data_dir: str, c: float = 1.0, seed: int = SPLIT_SEED) -> DataFrame:
    """Numeric features plus sex indicators, stratified split, L2 logistic regression."""
    rows = _baseline_frame(spark, data_dir)
    split = sampling.split_stratified(rows, "survived", ["passenger_id"], TEST_FRACTION, seed).cache()
    try:
        model = classification.fit_logistic(split.where(F.col("split") == "train"), SEX_SET, "survived", c=c)
        return _accuracy_by_part(split, model)
    finally:
        split.unpersist()


def _engineered_split(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    feats = passenger_feature_frame(passengers(spark, data_dir)).where(F.col("survived").isNotNull())
    return sampling.split_stratified(feats, "survived", ["passenger_id"], TEST_FRACTION, seed).cache()


def survival_engineered_model(spark: SparkSession, data_dir: str, c: float = 1.0, seed: int = SPLIT_SEED) -> DataFrame:
    """The engineered-feature survival model: write its coefficient table and report
    train and test accuracy."""
    split = _engineered_split(spark, data_dir, seed)
    try:
        model = classification.fit_logistic(split.where(F.col("split") == "train"), ENGINEERED_FEATURES, "survived", c=c)
        run = new_run_dir(spark, "survival_engineered_model")
        coefficients = spark.createDataFrame(
            [("intercept", model.intercept), *zip(ENGINEERED_FEATURES, model.coefficients)], "feature string, coefficient double"
        )
        write_table(coefficients, f"{run}/coefficients")
        return _accuracy_by_part(split, model)
    finally:
        split.unpersist()


CLASS_FEATURES = ["class_1", "class_2", "class_3", *ENGINEERED_FEATURES[1:]]


def predict_survival(spark: SparkSession, data_dir: str, c: float = 1.0, seed: int = SPLIT_SEED) -> DataFrame:
    """Survival of every unlabelled passenger, learned from all labelled ones: ``passenger_id, probability, predicted``.

    Each passenger class has an indicator of its own. The run's folder gets the coefficients and the accuracy on a
    stratified split with a quarter held out. If the labels are all alike, there is nothing to learn and probability
    and predicted are NULL.
    """
    folder = new_run_dir(spark, "predict_survival")
    classes = {f"class_{n}": features.indicator(F.col("pclass") == n) for n in (1, 2, 3)}
    people = write_table(passenger_feature_frame(passengers(spark, data_dir)).withColumns(classes), f"{folder}/features")
    known, unknown = people.where("survived IS NOT NULL"), people.where("survived IS NULL")
    if known.select("survived").distinct().count() < 2:
        return unknown.selectExpr("passenger_id", "CAST(NULL AS DOUBLE) AS probability", "CAST(NULL AS INT) AS predicted")
    split = write_table(sampling.split_stratified(known, "survived", ["passenger_id"], TEST_FRACTION, seed), f"{folder}/split")
    trial = classification.fit_logistic(split.where("split = 'train'"), CLASS_FEATURES, "survived", c)
    write_table(_accuracy_by_part(split, trial), f"{folder}/accuracy")
    model = classification.fit_logistic(known, CLASS_FEATURES, "survived", c)
    terms = [("intercept", model.intercept), *zip(CLASS_FEATURES, model.coefficients, strict=True)]
    write_table(spark.createDataFrame(terms, "feature string, coefficient double"), f"{folder}/coefficients")
    return unknown.select("passenger_id", model.probability().alias("probability"), model.predicted().cast("int").alias("predicted"))


def survival_coefficients(spark: SparkSession, data_dir: str, c: float = 1.0, seed: int = SPLIT_SEED) -> DataFrame:
    """Signed coefficient of each engineered feature, plus the intercept."""
    split = _engineered_split(spark, data_dir, seed)
    try:
        model = classification.fit_logistic(split.where(F.col("split") == "train"), ENGINEERED_FEATURES, "survived", c=c)
    finally:
        split.unpersist()
    return spark.createDataFrame(
        [("intercept", model.intercept), *zip(ENGINEERED_FEATURES, model.coefficients)], "feature string, coefficient double"
    )


def survival_regularization_sweep(spark: SparkSession, data_dir: str, cs=tuple(SWEEP_C), seed: int = SPLIT_SEED) -> DataFrame:
    """Train and test accuracy of the engineered model for each penalty strength, on one split."""
    split = _engineered_split(spark, data_dir, seed)
    try:
        return _sweep(spark, split, cs)
    finally:
        split.unpersist()


def _sweep(spark: SparkSession, split: DataFrame, cs) -> DataFrame:
    train = split.where(F.col("split") == "train")
    models = classification.fit_logistic_many(
        train, ENGINEERED_FEATURES, "survived", [(ENGINEERED_FEATURES, float(c)) for c in cs]
    )
    # All accuracies in one pass over the split.
    aggs = []
    for i, model in enumerate(models):
        hit = (F.col("survived") == model.predicted()).cast("double")
        aggs.append(F.avg(F.when(F.col("split") == "train", hit)).alias(f"train_{i}"))
        aggs.append(F.avg(F.when(F.col("split") == "test", hit)).alias(f"test_{i}"))
    acc = split.agg(*aggs).first()
    rows = [(float(c), acc[f"train_{i}"], acc[f"test_{i}"]) for i, c in enumerate(cs)]
    return spark.createDataFrame(rows, "c double, train_accuracy double, test_accuracy double")


def compare_feature_sets(spark: SparkSession, data_dir: str, c: float = 1.0, seed: int = SPLIT_SEED) -> DataFrame:
    """Train and test accuracy of successive feature sets on one stratified split."""
    people = passengers(spark, data_dir)
    base = labelled(spark, data_dir).where(F.col("fare").isNotNull())
    mean_age = base.agg(F.avg("age").alias("_mean_age"))
    feats = passenger_feature_frame(people).where(F.col("survived").isNotNull() & F.col("fare").isNotNull())
    rows = feats.crossJoin(F.broadcast(mean_age)).select(
        *[F.col(c_) for c_ in FEATURE_COLUMNS if c_ != "age_filled"],
        F.coalesce(F.col("age_filled"), F.col("_mean_age")).alias("age_filled"),
        F.coalesce(F.col("age"), F.col("_mean_age")).alias("age"),
        "sibsp", "parch", "fare",
    )
    split = sampling.split_stratified(rows, "survived", ["passenger_id"], TEST_FRACTION, seed).cache()
    sets = [("numeric", NUMERIC_SET), ("sex", SEX_SET), ("engineered", ENGINEERED_SET), ("age_bands", AGE_BAND_SET)]
    try:
        train = split.where(F.col("split") == "train")
        union = list(dict.fromkeys(f for _, cols in sets for f in cols))
        models = classification.fit_logistic_many(train, union, "survived", [(cols, c) for _, cols in sets])
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, model in enumerate(models):
            aggs.append(classification.accuracy("survived", model.predicted()).alias(f"acc_{i}"))
        per_part = split.groupBy(F.col("split").alias("part")).agg(*aggs).collect()
    finally:
        split.unpersist()
    out = [
        (name, r["part"], int(r["rows"]), r[f"acc_{i}"])
        for i, (name, _) in enumerate(sets)
        for r in per_part
    ]
    return spark.createDataFrame(out, "feature_set string, part string, rows bigint, accuracy double")


def survival_rate_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group size and survival rate per recoded title (NULL title is its own group)."""
    t = labelled(spark, data_dir).withColumn("title", recode_title(raw_title(F.col("name"))))
    means = profile.group_means(t, ["title"], ["survived"], size="passengers")
    return means.select("title", "passengers", F.col("mean_survived").alias("survival_rate"))


def survival_interaction_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate and its standard error for each pair of sex (as written) and class."""
    return profile.interaction_rates(labelled(spark, data_dir), "sex", "pclass", "survived")


def age_band_survival(spark: SparkSession, data_dir: str, width: float = 10.0) -> DataFrame:
    """Survival rate per ten-year age band (band = floor(age / 10) * 10)."""
    rows = labelled(spark, data_dir).where(F.col("age").isNotNull())
    banded = rows.withColumn("band", features.bin_fixed_width("age", width))
    means = profile.group_means(banded, ["band"], ["survived"], size="passengers")
    return means.select("band", "passengers", F.col("mean_survived").alias("survival_rate"))


def passenger_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger counts per class and port of embarkation (NULL port is its own group)."""
    return profile.contingency_counts(passengers(spark, data_dir), "pclass", "embarked", name="passengers")


def title_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and share of each raw title, most common first (ties by title, NULL last)."""
    t = passengers(spark, data_dir).select(raw_title(F.col("name")).alias("title"))
    vc = profile.value_counts(t, "title")
    return vc.select("position", "title", F.col("count").alias("passengers"), "share")


def title_age_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recoded title (NULL title its own group): passengers, known ages and the mean
    age that fills the missing ages in the feature table."""
    t = passengers(spark, data_dir).withColumn("title", recode_title(raw_title(F.col("name"))))
    return t.groupBy("title").agg(
        F.count(F.lit(1)).cast("bigint").alias("passengers"),
        F.count("age").cast("bigint").alias("known_ages"),
        F.avg("age").alias("mean_age"),
    )


def passenger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per passenger column, fewest first."""
    return profile.null_profile(passengers(spark, data_dir))


def oldest_passengers(spark: SparkSession, data_dir: str, min_age: float = 70.0) -> DataFrame:
    """Passengers aged ``min_age`` or more, oldest first."""
    rows = passengers(spark, data_dir).select("passenger_id", "name", "age", "survived")
    return relational.rank_extremes(rows, "age", min_age, key=["passenger_id"])


def compare_labelled_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column presence, row and non-null counts of the labelled and unlabelled sets."""
    people = passengers(spark, data_dir)
    left = people.where(F.col("survived").isNotNull())
    right = people.where(F.col("survived").isNull()).drop("survived")
    return profile.compare_columns(left, right)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the jobs above.
# ---------------------------------------------------------------------------

_TITLE_SQL = "nullif(regexp_extract(name, '([A-Za-z]+)\\.', 1), '')"
_RECODE_SQL = f"""CASE WHEN {_TITLE_SQL} IN ('Dr', 'Rev', 'Col', 'Major', 'Countess', 'Don', 'Jonkheer', 'Capt', 'Lady', 'Sir') THEN 'Rare'
  WHEN {_TITLE_SQL} IN ('Mlle', 'Ms') THEN 'Miss' WHEN {_TITLE_SQL} = 'Mme' THEN 'Mrs' ELSE {_TITLE_SQL} END"""

PASSENGER_FEATURES_SQL = f"""
WITH t AS (SELECT *, {_RECODE_SQL} AS title FROM passengers),
m AS (SELECT title, avg(age) AS ma FROM t WHERE title IS NOT NULL GROUP BY title),
f AS (SELECT t.*, coalesce(t.age, m.ma) AS age_filled, coalesce(embarked, 'S') AS embarked_filled
      FROM t LEFT JOIN m ON m.title = t.title)
SELECT passenger_id, survived, pclass, title, age_filled, embarked_filled, CAST(sibsp + parch + 1 AS INTEGER) AS family_size,
  CASE WHEN sex = 'male' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_male, CASE WHEN sex = 'female' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_female,
  CASE WHEN title = 'Mr' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_mr, CASE WHEN title = 'Mrs' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_mrs,
  CASE WHEN title = 'Miss' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_miss, CASE WHEN title = 'Master' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_master,
  CASE WHEN title = 'Rare' THEN 1.0 ELSE 0.0 END::DOUBLE AS is_rare,
  CASE WHEN embarked_filled = 'C' THEN 1.0 ELSE 0.0 END::DOUBLE AS embarked_c,
  CASE WHEN embarked_filled = 'Q' THEN 1.0 ELSE 0.0 END::DOUBLE AS embarked_q,
  CASE WHEN embarked_filled = 'S' THEN 1.0 ELSE 0.0 END::DOUBLE AS embarked_s,
  CASE WHEN age_filled < 18 THEN 1.0 ELSE 0.0 END::DOUBLE AS is_child, CASE WHEN age_filled >= 18 THEN 1.0 ELSE 0.0 END::DOUBLE AS is_adult
FROM f
"""

SURVIVAL_RATE_BY_TITLE_SQL = f"""
SELECT {_RECODE_SQL} AS title, CAST(count(*) AS BIGINT) AS passengers, avg(survived) AS survival_rate
FROM passengers WHERE survived IS NOT NULL GROUP BY 1
"""

SURVIVAL_INTERACTION_RATES_SQL = """
SELECT sex, pclass, CAST(count(*) AS BIGINT) AS n, avg(survived) AS rate, stddev_samp(survived) AS stddev,
       stddev_samp(survived) / sqrt(count(*)) AS std_error
FROM passengers WHERE survived IS NOT NULL GROUP BY sex, pclass
"""

AGE_BAND_SURVIVAL_SQL = """
SELECT CAST(floor(age / 10) * 10 AS DOUBLE) AS band, CAST(count(*) AS BIGINT) AS passengers, avg(survived) AS survival_rate
FROM passengers WHERE survived IS NOT NULL AND age IS NOT NULL GROUP BY 1
"""

PASSENGER_CONTINGENCY_SQL = """
SELECT pclass, embarked, CAST(count(*) AS BIGINT) AS passengers FROM passengers GROUP BY pclass, embarked
"""

TITLE_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {_TITLE_SQL} NULLS LAST) AS INTEGER) AS position,
       {_TITLE_SQL} AS title, CAST(count(*) AS BIGINT) AS passengers, count(*) / sum(count(*)) OVER () AS share
FROM passengers GROUP BY 2
"""

_PASSENGER_COLUMNS = ["passenger_id", "survived", "pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]

PASSENGER_NULL_PROFILE_SQL = (
    "WITH u AS ("
    + "\nUNION ALL\n".join(f"SELECT '{c}' AS field, count(*) AS rows, count(*) - count({c}) AS missing FROM passengers" for c in _PASSENGER_COLUMNS)
    + """)
SELECT CAST(row_number() OVER (ORDER BY missing, field) AS INTEGER) AS position, field,
       CAST(rows AS BIGINT) AS rows, CAST(missing AS BIGINT) AS missing FROM u
"""
)

OLDEST_PASSENGERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age DESC, passenger_id) AS BIGINT) AS position, passenger_id, name, age, survived
FROM passengers WHERE age >= 70
"""

COMPARE_LABELLED_UNLABELLED_SQL = (
    "WITH l AS (SELECT * FROM passengers WHERE survived IS NOT NULL), r AS (SELECT * FROM passengers WHERE survived IS NULL)\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{c}' AS "column", true AS in_left, {str(c != 'survived').lower()} AS in_right,
  (SELECT CAST(count(*) AS BIGINT) FROM l) AS left_rows, (SELECT CAST(count(*) AS BIGINT) FROM r) AS right_rows,
  (SELECT CAST(count({c}) AS BIGINT) FROM l) AS left_non_null,
  {'NULL::BIGINT' if c == 'survived' else f'(SELECT CAST(count({c}) AS BIGINT) FROM r)'} AS right_non_null"""
        for c in _PASSENGER_COLUMNS
    )
)

TITLE_AGE_MEANS_SQL = f"""
SELECT {_RECODE_SQL} AS title, CAST(count(*) AS BIGINT) AS passengers, CAST(count(age) AS BIGINT) AS known_ages,
       avg(age) AS mean_age
FROM passengers GROUP BY 1
"""
