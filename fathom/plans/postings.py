"""Jobs over the Q&A postings: ingest and profiling, threads and best answers,
integer k-means over (language, best score) points, per-language probability
models and score statistics.

Conventions shared by every job here:

* exact repeated rows count once (rows equal in ``id`` are copies, so one shuffle
  on ``id`` de-duplicates);
* a question is ``posting_type`` 1 without parent, an answer ``posting_type`` 2
  with a parent; other rows are ignored;
* a question's language is its tag when exactly equal to one of the 15 names.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.columns import binomial_cdf_range
from fathom.operators import cluster, probability, profile, relational, sampling, stats, threads
from fathom.plans.languages import LANGUAGE_SPREAD, LANGUAGES, languages_sql_values
from fathom.sources import postings as src
from fathom.sources.storage import new_run_dir, write_with_quarantine
from fathom.sources.tables import read_table

SEED = 42
K_PER_LANGUAGE = 3
# Starting centre y values for each language band: centre 3i + j sits at
# x = 50000 i and y = 0, 10, 100 for j = 0, 1, 2.
INITIAL_CENTRE_Y = [0, 10, 100]
KMEANS_ETA = 20.0
KMEANS_MAX_ITER = 120


def initial_centres() -> list[tuple[int, int]]:
    return [(LANGUAGE_SPREAD * i, y) for i in range(len(LANGUAGES)) for y in INITIAL_CENTRE_Y]


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "postings")


def distinct_postings(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    """Distinct postings, optionally only those meeting ``where``.

    Rows equal in ``id`` are copies, so filtering before the de-duplication selects the
    same rows while the filter reaches the scan and only matching rows are shuffled."""
    raw = raw_postings(spark, data_dir)
    if where is not None:
        raw = raw.where(where)
    return src.distinct_postings(raw)


def valid_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct questions and answers (invalid rows dropped before the shuffle)."""
    return distinct_postings(spark, data_dir, where=src.is_question() | src.is_answer())


def _lang_name(idx: Column) -> Column:
    return threads.language_name(idx, LANGUAGES)


def language_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct questions with a known language: ``id, lang_index, lang, score, accepted_answer``."""
    q = distinct_postings(spark, data_dir, where=src.is_question())
    idx = threads.language_index("tags", LANGUAGES)
    return (
        q.select("id", "score", "accepted_answer", idx.alias("lang_index"))
        .where(F.col("lang_index").isNotNull())
        .withColumn("lang", _lang_name(F.col("lang_index")))
    )


# ---------------------------------------------------------------------------
# Ingest and profiling
# ---------------------------------------------------------------------------


def ingest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw postings and write, in one job, the clean table (distinct valid rows,
    columns unchanged, ``status=clean``) and the rejected rows with their reason
    (``status=quarantine``). Each run writes a new folder, and Spark's commit protocol
    makes the write all-or-nothing, so a re-run after a stop yields the same table."""
    run = new_run_dir(spark, "ingest_postings")
    clean, _ = write_with_quarantine(src.checked_postings(raw_postings(spark, data_dir)), f"{run}/postings")
    return clean


def postings_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of rows, repeats, questions, answers, invalid rows, orphan answers,
    questions with unknown tags and accepted answers that match no answer."""
    raw = raw_postings(spark, data_dir)
    d = src.distinct_postings(raw)
    q = src.questions(d)
    a = src.answers(d)
    lang = threads.language_index("tags", LANGUAGES)
    totals = raw.agg(F.count(F.lit(1)).alias("rows"))
    kinds = d.agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(src.is_question()).alias("questions"),
        F.count_if(src.is_answer()).alias("answers"),
        F.count_if(~(src.is_question() | src.is_answer())).alias("invalid"),
        F.count_if(src.is_question() & lang.isNull()).alias("unknown_tag_questions"),
    )
    isq, isa = src.is_question(), src.is_answer()
    per_thread = d.where(isq | isa).groupBy(threads.thread_key()).agg(
        F.count_if(isq).alias("q"), F.count_if(isa).alias("n")
    )
    orphans = per_thread.agg(F.coalesce(F.sum(F.when(F.col("q") == 0, F.col("n"))), F.lit(0)).alias("orphan_answers"))
    dangling = (
        q.where(F.col("accepted_answer").isNotNull())
        .select(F.col("accepted_answer").alias("aid"))
        .join(a.select(F.col("id").alias("aid")), "aid", "left_anti")
        .agg(F.count(F.lit(1)).alias("dangling_accepted"))
    )
    row = totals.crossJoin(kinds).crossJoin(orphans).crossJoin(dangling)
    metrics = [
        "rows", "distinct_rows", "repeated_rows", "questions", "answers", "invalid",
        "orphan_answers", "unknown_tag_questions", "dangling_accepted",
    ]
    row = row.withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("bigint").alias("value")) for m in metrics])
    return row.select(F.inline(pairs))


def postings_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and NULLs per postings column, fewest missing first."""
    return profile.null_profile(raw_postings(spark, data_dir))


# ---------------------------------------------------------------------------
# Threads, scores and points
# ---------------------------------------------------------------------------


def group_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answered question with its answer count and ascending answer ids."""
    return threads.group_threads(valid_distinct_postings(spark, data_dir))


def thread_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the threads: one ``question_id, answer_id`` row per answer of a question.

    Unlike :func:`group_threads` it never gathers a question's answers into one list, so
    a question with a tenth of all answers is spread over many tasks."""
    return threads.thread_pairs(valid_distinct_postings(spark, data_dir))


def best_answer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answered question with the highest score among its answers."""
    return threads.best_answer_score(valid_distinct_postings(spark, data_dir))


def vectorize_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered questions with a known language as points (50000 * lang_index, best score)."""
    scored = threads.best_answer_score(valid_distinct_postings(spark, data_dir))
    return threads.vectorize_questions(scored, LANGUAGES, LANGUAGE_SPREAD)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question point with its nearest starting centre and squared distance."""
    return cluster.assign_clusters(vectorize_questions(spark, data_dir), initial_centres())


def kmeans_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Lloyd step from the 45 starting centres: old and new centres, sizes, shifts."""
    compact = cluster.compact_points(vectorize_questions(spark, data_dir))
    step = cluster.update_centres(compact, initial_centres())
    rows = [
        (i, o[0], o[1], n[0], n[1], c, s)
        for i, (o, n, c, s) in enumerate(zip(step.old, step.new, step.points, step.shifts))
    ]
    return spark.createDataFrame(
        rows,
        "centre_index int, old_x bigint, old_y bigint, new_x bigint, new_y bigint, points bigint, shift bigint",
    )


def compact_question_points(points: DataFrame) -> DataFrame:
    """Question points collapsed to ``x, y, lang_index, weight`` and persisted: every
    k-means step and the final report read this small table, not the postings."""
    return cluster.compact_points(points, extra=["lang_index"]).persist(StorageLevel.MEMORY_AND_DISK)


def _centre_sizes(compact: DataFrame, centres: list[tuple[int, int]]) -> DataFrame:
    near = cluster.nearest_centre(centres)
    return compact.groupBy(near["centre_index"].cast("int").alias("centre_index")).agg(
        F.sum("weight").alias("points")
    )


def kmeans_fixed_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means from the 45 fixed starting centres until the summed squared shift is below 20."""
    compact = compact_question_points(vectorize_questions(spark, data_dir))
    try:
        result = cluster.kmeans_compact(compact, initial_centres(), KMEANS_ETA, KMEANS_MAX_ITER)
        sizes = {r["centre_index"]: int(r["points"]) for r in _centre_sizes(compact, result.centres).collect()}
    finally:
        compact.unpersist()
    rows = [(i, x, y, sizes.get(i, 0), result.steps) for i, (x, y) in enumerate(result.centres)]
    return spark.createDataFrame(rows, "centre_index int, x bigint, y bigint, points bigint, steps int")


def cluster_report(compact: DataFrame, centres: list[tuple[int, int]], integer_share: bool = False) -> DataFrame:
    """Per non-empty cluster of a compact ``x, y, lang_index, weight`` table: dominant
    language (ties: lowest index), its share in percent, the cluster size and the
    median score (even counts average the two middle values, truncated toward zero).
    Ordered by median score. ``integer_share`` truncates the share to a whole percent
    (integer division), for comparison with reports computed that way."""
    near = cluster.nearest_centre(centres)
    assigned = compact.select(near["centre_index"].cast("int").alias("centre_index"), "lang_index", "y", "weight")
    per_lang = assigned.groupBy("centre_index", "lang_index").agg(F.sum("weight").alias("c"))
    dominant = per_lang.groupBy("centre_index").agg(
        F.max_by(F.col("lang_index"), F.struct(F.col("c"), -F.col("lang_index"))).alias("dom"),
        F.max(F.col("c")).alias("dom_count"),
        F.sum("c").alias("cluster_size"),
    )
    medians = stats.exact_summary(assigned, ["centre_index"], "y", weight="weight", median=True)
    if integer_share:
        share = F.expr("CAST((100 * dom_count) div cluster_size AS DOUBLE)")
    else:
        share = F.lit(100.0) * F.col("dom_count") / F.col("cluster_size")
    return (
        dominant.join(medians.select("centre_index", "median"), "centre_index")
        .select(
            "centre_index",
            _lang_name(F.col("dom")).alias("dominant_lang"),
            share.alias("lang_percent"),
            F.col("cluster_size").cast("bigint"),
            F.col("median").cast("bigint").alias("median_score"),
        )
        .orderBy("median_score", "centre_index")
    )


def kmeans_cluster_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster of the fixed-seed k-means, the distinct best scores of its points and their range."""
    compact = compact_question_points(vectorize_questions(spark, data_dir))
    try:
        centres = cluster.kmeans_compact(compact, initial_centres(), KMEANS_ETA, KMEANS_MAX_ITER).centres
        assigned = cluster.assign_clusters(compact, centres)
        rows = assigned.groupBy("centre_index").agg(
            F.count_distinct("y").alias("distinct_scores"), (F.max("y") - F.min("y")).alias("score_range")
        ).collect()  # at most one row per centre
    finally:
        compact.unpersist()
    return spark.createDataFrame(rows, "centre_index int, distinct_scores bigint, score_range bigint")


def kmeans_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convergence trace of the fixed-seed k-means: per step, the summed squared shift of
    the centres and the number of non-empty clusters after the step."""
    compact = compact_question_points(vectorize_questions(spark, data_dir))
    try:
        current = initial_centres()
        rows = []
        for step_no in range(1, KMEANS_MAX_ITER + 1):
            step = cluster.update_centres(compact, current)
            rows.append((step_no, step.total_shift, sum(1 for n in step.points if n > 0)))
            current = step.new
            if step.total_shift < KMEANS_ETA:
                break
    finally:
        compact.unpersist()
    return spark.createDataFrame(rows, "step int, shift bigint, non_empty int")


REPORT_SCHEMA = "centre_index int, dominant_lang string, lang_percent double, cluster_size bigint, median_score bigint"


def _clustered_report(spark: SparkSession, points: DataFrame, centres: list[tuple[int, int]]) -> DataFrame:
    """Run k-means from ``centres`` and return the (at most k rows) cluster report."""
    compact = compact_question_points(points)
    try:
        result = cluster.kmeans_compact(compact, centres, KMEANS_ETA, KMEANS_MAX_ITER)
        rows = cluster_report(compact, result.centres).collect()
    finally:
        compact.unpersist()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def cluster_report_fixed_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster report after k-means from the 45 fixed starting centres."""
    return _clustered_report(spark, vectorize_questions(spark, data_dir), initial_centres())


def sample_per_language(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Three seed points per language, repeatable for a seed."""
    points = vectorize_questions(spark, data_dir)
    return sampling.sample_per_group(points, ["lang_index"], K_PER_LANGUAGE, ["question_id"], seed)


def sample_uniform_postings(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly ``n`` distinct postings drawn uniformly without replacement."""
    return sampling.sample_uniform(distinct_postings(spark, data_dir), n, ["id"], seed)


def cluster_threads(
    spark: SparkSession, data_dir: str, seed: int = SEED, k: int = K_PER_LANGUAGE * len(LANGUAGES), spread: int = LANGUAGE_SPREAD
) -> DataFrame:
    """The whole Q&A job: validate postings, score answered questions, turn them into
    points, seed ``k`` centres, run k-means and report.

    With the language bands far apart (``spread`` of 500 or more) the seeds are
    ``k / 15`` sampled questions per language, so every band starts with its own
    centres; with closer bands they are ``k`` questions sampled uniformly."""
    if spread >= 500 and k % len(LANGUAGES):
        raise ValueError(f"k must be a multiple of the {len(LANGUAGES)} languages, got {k}")
    scored = threads.best_answer_score(valid_distinct_postings(spark, data_dir))
    points = threads.vectorize_questions(scored, LANGUAGES, spread).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if spread >= 500:
            seeds = sampling.sample_per_group(points, ["lang_index"], k // len(LANGUAGES), ["question_id"], seed)
        else:
            seeds = sampling.sample_uniform(points, k, ["question_id"], seed)
        rows = seeds.select("lang_index", "question_id", "x", "y").orderBy("lang_index", "question_id").collect()
        centres = [(int(r["x"]), int(r["y"])) for r in rows]
        if not centres:
            return spark.createDataFrame([], REPORT_SCHEMA)
        return _clustered_report(spark, points, centres)
    finally:
        points.unpersist()


# ---------------------------------------------------------------------------
# Per-language probability models
# ---------------------------------------------------------------------------


def _accepted_flag() -> Column:
    return F.col("accepted_answer").isNotNull()


def accepted_batch_risk(spark: SparkSession, data_dir: str, n: int = 10, k: int = 2) -> DataFrame:
    """P(X <= k) and P(X >= k) for X ~ Binomial(n, p), p the language's acceptance rate."""
    rates = probability.success_rate(language_questions(spark, data_dir), _accepted_flag(), ["lang"])
    p = F.col("p")
    return rates.select(
        "lang", F.col("trials").alias("questions"), "p",
        binomial_cdf_range(p, n, 0, k).alias(f"prob_at_most_{k}"),
        binomial_cdf_range(p, n, k, n).alias(f"prob_at_least_{k}"),
    )


def first_accepted_probability(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Geometric chances that the first accepted question is the n-th, or within n."""
    g = probability.first_success_probability(language_questions(spark, data_dir), _accepted_flag(), n, ["lang"])
    return g.select("lang", F.col("trials").alias("questions"), "p", F.col("on_trial").alias(f"on_trial_{n}"), F.col("within").alias(f"within_{n}"))


def nth_accepted_probability(spark: SparkSession, data_dir: str, r: int = 3, n: int = 10) -> DataFrame:
    """Negative binomial chance that the r-th accepted question is exactly the n-th."""
    g = probability.nth_success_probability(language_questions(spark, data_dir), _accepted_flag(), r, n, ["lang"])
    return g.select("lang", F.col("trials").alias("questions"), "p", "prob")


def language_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread summaries of the questions with a known language, with ``lang``."""
    summary = threads.thread_summary(valid_distinct_postings(spark, data_dir))
    idx = threads.language_index("tags", LANGUAGES)
    return summary.withColumn("lang", _lang_name(idx)).where(F.col("lang").isNotNull())


def answers_per_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """``question_id, lang, n_answers``: every language question with its distinct answers
    (0 if none), from one thread aggregation."""
    return language_threads(spark, data_dir).select("question_id", "lang", "n_answers")


def answers_poisson(spark: SparkSession, data_dir: str, max_k: int = 5) -> DataFrame:
    """Poisson chance of exactly k answers, k = 0..max_k, at the language's mean."""
    pois = probability.poisson_count_probability(answers_per_question(spark, data_dir), "n_answers", range(max_k + 1), ["lang"])
    return pois.select("lang", F.col("k").cast("int"), "mu", "prob")


def answer_load_cost(spark: SparkSession, data_dir: str, base: float = 160.0, rate: float = 40.0) -> DataFrame:
    """Expected cost base + rate * E[X^2] = base + rate * (mu + mu^2), X ~ Poisson(mu)."""
    cost = probability.poisson_expected_cost(answers_per_question(spark, data_dir), "n_answers", base, rate, ["lang"])
    return cost.select("lang", F.col("n").alias("questions"), "mu", "expected_cost")


# ---------------------------------------------------------------------------
# Per-language score statistics
# ---------------------------------------------------------------------------


def question_score_interval(spark: SparkSession, data_dir: str, z: float = 1.96) -> DataFrame:
    """Normal-approximation interval of the mean question score per language."""
    return probability.mean_interval(language_questions(spark, data_dir), "score", ["lang"], z)


def question_score_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and smallest mode of question scores per language."""
    q = language_questions(spark, data_dir)
    s = stats.exact_summary(q, ["lang"], "score", median=True, mode=True, mean=True)
    return s.select("lang", "n", "mean", "median", F.col("mode").cast("int"))


def question_score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-of-halves quartiles of question scores per language."""
    q = language_questions(spark, data_dir)
    s = stats.exact_summary(q, ["lang"], "score", median=False, quartiles=True)
    return s.select("lang", "n", "q1", "q2", "q3")


def question_score_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance and standard deviation of question scores per language."""
    q = language_questions(spark, data_dir)
    return q.groupBy("lang").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.var_pop("score").alias("variance"),
        F.stddev_pop("score").alias("stddev"),
    )


def approx_score_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of question scores per language (rank error <= n / accuracy)."""
    q = language_questions(spark, data_dir)
    pct = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    agg = q.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), pct.alias("p"))
    return agg.select(
        "lang", F.col("n").cast("bigint"),
        F.col("p")[0].cast("int").alias("p25"), F.col("p")[1].cast("int").alias("p50"), F.col("p")[2].cast("int").alias("p75"),
    )


def top_scored_questions(spark: SparkSession, data_dir: str, threshold: int = 100) -> DataFrame:
    """Questions scoring at least ``threshold``, highest first."""
    q = distinct_postings(spark, data_dir, where=src.is_question() & (F.col("score") >= threshold))
    return relational.rank_extremes(q, "score", threshold, key=["id"]).select("position", "id", "tags", "score")


def accepted_answer_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, how many questions accept an answer that no other answer outscores.

    Only questions that accept one of their own answers count. Questions and answers meet by the accepted
    answer's id, and the best scores are folded per question, so a question with very many answers is one key.
    """
    valid = valid_distinct_postings(spark, data_dir)
    asked = src.questions(valid).select(
        F.col("id").alias("question_id"), "accepted_answer", _lang_name(threads.language_index("tags", LANGUAGES)).alias("lang")
    ).where("lang IS NOT NULL AND accepted_answer IS NOT NULL")
    answers = src.answers(valid).select(F.col("id").alias("accepted_answer"), F.col("parent_id").alias("question_id"), "score")
    accepted = asked.join(answers, ["accepted_answer", "question_id"])
    best = answers.groupBy("question_id").agg(F.max("score").alias("best"))
    top = F.count_if(F.col("score") == F.col("best"))
    counts = accepted.join(best, "question_id").groupBy("lang").agg(F.count(F.lit(1)).alias("questions"), top.alias("top_accepted"))
    return counts.withColumn("share", F.col("top_accepted") / F.col("questions"))


def language_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's questions, share and rank in every month (UTC), and its change of share within a year.

    All languages appear in every month from the first to the last with a question. A month without any
    has NULL shares. Questions are counted first, so everything after that has one row per month and language.
    """
    asked = distinct_postings(spark, data_dir, where=src.is_question() & F.col("tags").isin(LANGUAGES) & F.col("posted_at").isNotNull())
    month = F.trunc(utc_day(F.col("posted_at")), "month").alias("month")
    counts = asked.groupBy(month, F.col("tags").alias("lang")).agg(F.count(F.lit(1)).alias("questions"))
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
    months = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    every = months.select("month", F.explode(F.array(*[F.lit(name) for name in LANGUAGES])).alias("lang"))
    found = every.join(counts, ["month", "lang"], "left").withColumn("questions", F.coalesce("questions", F.lit(0)))
    in_month, by_time = Window.partitionBy("month"), Window.partitionBy("lang").orderBy("month")
    total = F.sum("questions").over(in_month)
    ranked = found.select(
        "month", "lang", "questions", F.when(total > 0, F.col("questions") / total).alias("share"),
        F.rank().over(in_month.orderBy(F.desc("questions"))).alias("rank"),
    )
    return ranked.withColumn("yearly_change", F.col("share") - F.lag("share", 12).over(by_time))


def answer_delay_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: answered questions and the median-of-halves quartiles of the hours
    from each question to its first answer (negative when an answer predates its
    question). The first answer time is a per-thread minimum, aggregated before the
    shuffle, and the quartiles come from exact order statistics."""
    isq, isa = src.is_question(), src.is_answer()
    d = valid_distinct_postings(spark, data_dir)
    per_thread = d.groupBy(threads.thread_key().alias("question_id")).agg(
        F.count_if(isq).alias("_q"),
        F.max(F.when(isq, F.col("tags"))).alias("tags"),
        F.max(F.when(isq, F.unix_micros("posted_at"))).alias("_asked"),
        F.min(F.when(isa, F.unix_micros("posted_at"))).alias("_first"),
    )
    delays = per_thread.where((F.col("_q") > 0) & F.col("_first").isNotNull()).select(
        _lang_name(threads.language_index("tags", LANGUAGES)).alias("lang"),
        ((F.col("_first") - F.col("_asked")) / F.lit(3_600_000_000.0)).alias("hours"),
    ).where(F.col("lang").isNotNull())
    s = stats.exact_summary(delays, ["lang"], "hours", median=False, quartiles=True)
    return s.select("lang", F.col("n").alias("answered"), F.col("q1").alias("q1_hours"),
                    F.col("q2").alias("median_hours"), F.col("q3").alias("q3_hours"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def approx_answered_per_day(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Per UTC day: exact distinct answers and an HLL estimate of distinct answered
    parents (2^14 buckets: about 0.8% relative standard error against a 5% bound).
    The hot question counts once per day whatever its number of answers."""
    a = distinct_postings(spark, data_dir, where=src.is_answer())
    return a.groupBy(utc_day(F.col("posted_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("answers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("parent_id", lg_config_k)).cast("bigint").alias("questions_answered"),
    )


def language_question_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language (all 15): questions, answered questions and their mean best score."""
    per_lang = language_threads(spark, data_dir).groupBy("lang").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count(F.col("best_score")).alias("answered"),
        F.avg(F.col("best_score").cast("double")).alias("mean_best_score"),
    )
    langs = spark.createDataFrame([(v,) for v in LANGUAGES], "lang string")
    return langs.join(per_lang, "lang", "left").select(
        "lang",
        F.coalesce(F.col("questions"), F.lit(0)).cast("bigint").alias("questions"),
        F.coalesce(F.col("answered"), F.lit(0)).cast("bigint").alias("answered"),
        "mean_best_score",
    )


def language_questions_vs_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: article mentions in the dump beside question volume, answered
    questions and mean best answer score from the Q&A postings."""
    from fathom.plans.articles import language_coverage

    mentions = language_coverage(spark, data_dir).select(F.col("keyword").alias("lang"), "articles")
    qa = language_question_stats(spark, data_dir)
    return qa.join(mentions, "lang", "left").select(
        "lang",
        F.coalesce(F.col("articles"), F.lit(0)).cast("bigint").alias("articles"),
        "questions", "answered", "mean_best_score",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the jobs above.
# ---------------------------------------------------------------------------

_BASE_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM postings),
q AS (SELECT * FROM d WHERE posting_type = 1 AND parent_id IS NULL),
a AS (SELECT * FROM d WHERE posting_type = 2 AND parent_id IS NOT NULL),
langs(lang_index, lang) AS (VALUES {languages_sql_values()}),
lq AS (SELECT q.*, l.lang_index, l.lang FROM q JOIN langs l ON q.tags = l.lang)
"""

INGEST_POSTINGS_SQL = """
SELECT DISTINCT * FROM postings
WHERE (posting_type = 1 AND parent_id IS NULL) OR (posting_type = 2 AND parent_id IS NOT NULL)
"""

POSTINGS_QUALITY_PROFILE_SQL = _BASE_SQL + """
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'rows' AS metric, (SELECT count(*) FROM postings) AS value
  UNION ALL SELECT 'distinct_rows', (SELECT count(*) FROM d)
  UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM postings) - (SELECT count(*) FROM d)
  UNION ALL SELECT 'questions', (SELECT count(*) FROM q)
  UNION ALL SELECT 'answers', (SELECT count(*) FROM a)
  UNION ALL SELECT 'invalid', (SELECT count(*) FROM d) - (SELECT count(*) FROM q) - (SELECT count(*) FROM a)
  UNION ALL SELECT 'orphan_answers', (SELECT count(*) FROM a WHERE parent_id NOT IN (SELECT id FROM q))
  UNION ALL SELECT 'unknown_tag_questions', (SELECT count(*) FROM q WHERE tags IS NULL OR tags NOT IN (SELECT lang FROM langs))
  UNION ALL SELECT 'dangling_accepted', (SELECT count(*) FROM q WHERE accepted_answer IS NOT NULL
                                         AND accepted_answer NOT IN (SELECT id FROM a))
)
"""

POSTINGS_NULL_PROFILE_SQL = """
WITH m AS (
  SELECT count(*) AS rows,
    count(*) - count(posting_type) AS posting_type, count(*) - count(id) AS id,
    count(*) - count(accepted_answer) AS accepted_answer, count(*) - count(parent_id) AS parent_id,
    count(*) - count(score) AS score, count(*) - count(tags) AS tags, count(*) - count(posted_at) AS posted_at
  FROM postings
), u AS (UNPIVOT m ON posting_type, id, accepted_answer, parent_id, score, tags, posted_at INTO NAME field VALUE missing)
SELECT CAST(row_number() OVER (ORDER BY missing, field) AS INTEGER) AS position, field,
       CAST(rows AS BIGINT) AS rows, CAST(missing AS BIGINT) AS missing FROM u
"""

GROUP_THREADS_SQL = _BASE_SQL + """
SELECT q.id AS question_id, q.tags, CAST(count(*) AS BIGINT) AS n_answers, list_sort(list(a.id)) AS answer_ids
FROM q JOIN a ON a.parent_id = q.id GROUP BY q.id, q.tags
"""

THREAD_PAIRS_SQL = _BASE_SQL + """
SELECT q.id AS question_id, a.id AS answer_id FROM q JOIN a ON a.parent_id = q.id
"""

BEST_ANSWER_SCORE_SQL = _BASE_SQL + """
SELECT q.id AS question_id, q.tags, max(a.score) AS best_score
FROM q JOIN a ON a.parent_id = q.id GROUP BY q.id, q.tags
"""

_VECTOR_SQL = _BASE_SQL + """,
vec AS (
  SELECT q.id AS question_id, CAST(l.lang_index AS INTEGER) AS lang_index,
         CAST(50000 * l.lang_index AS BIGINT) AS x, CAST(max(a.score) AS BIGINT) AS y
  FROM q JOIN a ON a.parent_id = q.id JOIN langs l ON q.tags = l.lang
  GROUP BY q.id, l.lang_index
), centres AS (
  SELECT CAST(3 * i + j AS INTEGER) AS centre_index, CAST(50000 * i AS BIGINT) AS cx,
         CAST(CASE j WHEN 0 THEN 0 WHEN 1 THEN 10 ELSE 100 END AS BIGINT) AS cy
  FROM range(15) t(i), range(3) s(j)
), dist AS (
  SELECT v.*, c.centre_index, (v.x - c.cx) * (v.x - c.cx) + (v.y - c.cy) * (v.y - c.cy) AS distance,
         row_number() OVER (PARTITION BY v.question_id
                            ORDER BY (v.x - c.cx) * (v.x - c.cx) + (v.y - c.cy) * (v.y - c.cy), c.centre_index) AS r
  FROM vec v, centres c
)
"""

VECTORIZE_QUESTIONS_SQL = _VECTOR_SQL + "SELECT question_id, lang_index, x, y FROM vec"

ASSIGN_CLUSTERS_SQL = _VECTOR_SQL + """
SELECT question_id, lang_index, x, y, centre_index, CAST(distance AS BIGINT) AS distance FROM dist WHERE r = 1
"""

KMEANS_ONE_STEP_SQL = _VECTOR_SQL + """,
agg AS (SELECT centre_index, sum(x) AS sx, sum(y) AS sy, count(*) AS n FROM dist WHERE r = 1 GROUP BY centre_index),
moved AS (
  SELECT c.centre_index, c.cx AS old_x, c.cy AS old_y,
         CAST(CASE WHEN n IS NULL THEN c.cx ELSE trunc(sx / n) END AS BIGINT) AS new_x,
         CAST(CASE WHEN n IS NULL THEN c.cy ELSE trunc(sy / n) END AS BIGINT) AS new_y,
         CAST(coalesce(n, 0) AS BIGINT) AS points
  FROM centres c LEFT JOIN agg g ON g.centre_index = c.centre_index
)
SELECT centre_index, old_x, old_y, new_x, new_y, points,
       CAST((new_x - old_x) * (new_x - old_x) + (new_y - old_y) * (new_y - old_y) AS BIGINT) AS shift
FROM moved
"""

_ACCEPT_SQL = _BASE_SQL + """,
acc AS (SELECT lang, count(*) AS questions, avg(CASE WHEN accepted_answer IS NOT NULL THEN 1.0 ELSE 0.0 END) AS p
        FROM lq GROUP BY lang)
"""

ACCEPTED_BATCH_RISK_SQL = _ACCEPT_SQL + """
SELECT lang, CAST(questions AS BIGINT) AS questions, p,
  pow(1 - p, 10) + 10 * p * pow(1 - p, 9) + 45 * p * p * pow(1 - p, 8) AS prob_at_most_2,
  1 - pow(1 - p, 10) - 10 * p * pow(1 - p, 9) AS prob_at_least_2
FROM acc
"""

FIRST_ACCEPTED_PROBABILITY_SQL = _ACCEPT_SQL + """
SELECT lang, CAST(questions AS BIGINT) AS questions, p, pow(1 - p, 4) * p AS on_trial_5, 1 - pow(1 - p, 5) AS within_5
FROM acc
"""

NTH_ACCEPTED_PROBABILITY_SQL = _ACCEPT_SQL + """
SELECT lang, CAST(questions AS BIGINT) AS questions, p, 36 * pow(p, 3) * pow(1 - p, 7) AS prob FROM acc
"""

_MEANS_SQL = _BASE_SQL + """,
per_parent AS (SELECT parent_id, count(*) AS n FROM a GROUP BY parent_id),
means AS (SELECT lang, count(*) AS questions, avg(coalesce(n, 0)) AS mu
          FROM lq LEFT JOIN per_parent ON per_parent.parent_id = lq.id GROUP BY lang)
"""

ANSWERS_POISSON_SQL = _MEANS_SQL + """
SELECT lang, CAST(k AS INTEGER) AS k, mu, exp(-mu) * pow(mu, k) / factorial(CAST(k AS INTEGER)) AS prob
FROM means, range(6) t(k)
"""

ANSWER_LOAD_COST_SQL = _MEANS_SQL + """
SELECT lang, CAST(questions AS BIGINT) AS questions, mu, 160 + 40 * (mu + mu * mu) AS expected_cost FROM means
"""

QUESTION_SCORE_INTERVAL_SQL = _BASE_SQL + """
SELECT lang, CAST(count(*) AS BIGINT) AS n, avg(score) AS mean, stddev_pop(score) AS sigma,
       avg(score) - 1.96 * stddev_pop(score) / sqrt(count(*)) AS lower,
       avg(score) + 1.96 * stddev_pop(score) / sqrt(count(*)) AS upper
FROM lq GROUP BY lang
"""

QUESTION_SCORE_CENTER_SQL = _BASE_SQL + """,
freq AS (SELECT lang, score, count(*) AS c FROM lq GROUP BY lang, score),
modes AS (SELECT lang, arg_min(score, (-c, score)) AS mode FROM freq GROUP BY lang)
SELECT lq.lang, CAST(count(*) AS BIGINT) AS n, avg(score) AS mean,
       CAST(quantile_cont(score, 0.5) AS DOUBLE) AS median, CAST(any_value(modes.mode) AS INTEGER) AS mode
FROM lq JOIN modes ON modes.lang = lq.lang GROUP BY lq.lang
"""

QUESTION_SCORE_QUARTILES_SQL = _BASE_SQL + """,
ranked AS (SELECT lang, score, row_number() OVER (PARTITION BY lang ORDER BY score) AS r,
                  count(*) OVER (PARTITION BY lang) AS n FROM lq),
halves AS (SELECT lang, n, score, r, n // 2 AS h FROM ranked)
SELECT lang, CAST(any_value(n) AS BIGINT) AS n,
  CAST(CASE WHEN any_value(h) = 0 THEN NULL ELSE quantile_cont(score, 0.5) FILTER (WHERE r <= h) END AS DOUBLE) AS q1,
  CAST(quantile_cont(score, 0.5) AS DOUBLE) AS q2,
  CAST(CASE WHEN any_value(h) = 0 THEN NULL ELSE quantile_cont(score, 0.5) FILTER (WHERE r > n - h) END AS DOUBLE) AS q3
FROM halves GROUP BY lang
"""

QUESTION_SCORE_SPREAD_SQL = _BASE_SQL + """
SELECT lang, CAST(count(*) AS BIGINT) AS n, var_pop(score) AS variance, stddev_pop(score) AS stddev
FROM lq GROUP BY lang
"""

TOP_SCORED_QUESTIONS_SQL = _BASE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS BIGINT) AS position, id, tags, score
FROM q WHERE score >= 100
"""

ACCEPTED_ANSWER_RANK_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM postings),
q AS (SELECT id, accepted_answer, tags AS lang FROM p
      WHERE posting_type = 1 AND parent_id IS NULL AND tags IN ({", ".join(f"'{v}'" for v in LANGUAGES)})),
a AS (SELECT id, parent_id, score, max(score) OVER (PARTITION BY parent_id) AS best FROM p WHERE posting_type = 2 AND parent_id IS NOT NULL)
SELECT lang, count(*) AS questions, count(*) FILTER (WHERE score = best) AS top_accepted,
       count(*) FILTER (WHERE score = best) / count(*) AS share
FROM q JOIN a ON a.id = q.accepted_answer AND a.parent_id = q.id GROUP BY lang
"""

LANGUAGE_TRENDS_SQL = _BASE_SQL + """,
c AS (SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month, lang, count(*) AS questions
      FROM lq WHERE posted_at IS NOT NULL GROUP BY ALL),
m AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM c),
g AS (SELECT m.month, l.lang, coalesce(c.questions, 0) AS questions
      FROM m CROSS JOIN langs l LEFT JOIN c ON c.month = m.month AND c.lang = l.lang),
s AS (SELECT *, questions / nullif(sum(questions) OVER (PARTITION BY month), 0) AS share FROM g)
SELECT s.month, s.lang, s.questions, s.share,
       CAST(1 + (SELECT count(*) FROM g WHERE g.month = s.month AND g.questions > s.questions) AS INTEGER) AS rank,
       s.share - y.share AS yearly_change
FROM s LEFT JOIN s y ON y.lang = s.lang AND y.month = s.month - INTERVAL 12 MONTH
"""

ANSWER_DELAY_BY_LANGUAGE_SQL = _BASE_SQL + """,
t AS (SELECT lq.lang, (epoch_us(min(a.posted_at)) - epoch_us(any_value(lq.posted_at))) / 3600000000.0 AS hours
      FROM lq JOIN a ON a.parent_id = lq.id GROUP BY lq.id, lq.lang),
r AS (SELECT lang, hours, row_number() OVER (PARTITION BY lang ORDER BY hours) AS rn,
             count(*) OVER (PARTITION BY lang) AS n FROM t)
SELECT lang, CAST(any_value(n) AS BIGINT) AS answered,
  CASE WHEN any_value(n) // 2 = 0 THEN NULL ELSE quantile_cont(hours, 0.5) FILTER (WHERE rn <= n // 2) END AS q1_hours,
  quantile_cont(hours, 0.5) AS median_hours,
  CASE WHEN any_value(n) // 2 = 0 THEN NULL ELSE quantile_cont(hours, 0.5) FILTER (WHERE rn > n - n // 2) END AS q3_hours
FROM r GROUP BY lang
"""

# Article mentions per language (exact space-separated tokens of valid dump lines) beside
# question volume, answered questions and their mean best answer score.
LANGUAGE_QUESTIONS_VS_MENTIONS_SQL = _BASE_SQL + """,
marked AS (
  SELECT line_no, line, length(line) AS n,
         CASE WHEN strpos(substr(line, 15), '</title><text>') > 0
              THEN strpos(substr(line, 15), '</title><text>') + 14 ELSE 0 END AS pos
  FROM page_lines
), articles AS (
  SELECT line_no, substr(line, pos + 14, n - 16 - (pos + 14) + 1) AS text FROM marked
  WHERE line IS NOT NULL AND starts_with(line, '"<page><title>') AND ends_with(line, '</text></page>",')
    AND n >= 44 AND pos > 0 AND pos + 13 <= n - 16
), mentions AS (
  SELECT l.lang, count(DISTINCT a.line_no) AS articles
  FROM articles a, langs l WHERE list_contains(string_split(a.text, ' '), l.lang) GROUP BY l.lang
), best AS (
  SELECT lq.lang, lq.id, max(a.score) AS best FROM lq LEFT JOIN a ON a.parent_id = lq.id GROUP BY lq.lang, lq.id
), qa AS (
  SELECT lang, count(*) AS questions, count(best) AS answered, avg(best) AS mean_best_score FROM best GROUP BY lang
)
SELECT l.lang, CAST(coalesce(m.articles, 0) AS BIGINT) AS articles, CAST(coalesce(q.questions, 0) AS BIGINT) AS questions,
       CAST(coalesce(q.answered, 0) AS BIGINT) AS answered, q.mean_best_score
FROM langs l LEFT JOIN mentions m ON m.lang = l.lang LEFT JOIN qa q ON q.lang = l.lang
"""
