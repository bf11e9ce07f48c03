"""Question/answer threads: joins of answers to their questions.

Answers are always aggregated per ``parent_id`` *before* the join. A question that
attracts a tenth of all answers then costs one partially aggregated row on the
join's probe side instead of a skewed partition of raw answers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.sources.postings import answers, is_answer, is_question, questions


def language_index(tags_col: str, vocabulary: Sequence[str]):
    """0-based index of the tag in the vocabulary by exact equality, NULL when absent."""
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    pos = F.array_position(vocab, F.col(tags_col))
    return F.when(pos > 0, (pos - F.lit(1)).cast("int"))


def language_name(idx, vocabulary: Sequence[str]):
    """The vocabulary entry at a 0-based index column, NULL for a NULL index.

    The NULL test is explicit: ``element_at`` with a NULL index is not reliably NULL in
    generated code on Spark 4.1 (it can return the last element).
    """
    vocab = F.array(*[F.lit(v) for v in vocabulary])
    return F.when(idx.isNotNull(), F.element_at(vocab, idx + F.lit(1)))


def thread_key():
    """The question a valid posting belongs to: its own id for a question, its parent for an answer."""
    return F.coalesce(F.col("parent_id"), F.col("id"))


def thread_summary(postings: DataFrame) -> DataFrame:
    """One row per question: ``question_id, tags, score, accepted_answer, posted_at,
    n_answers, best_score`` (answer count and highest answer score, NULL when unanswered).

    Questions and answers meet in one aggregation keyed by the thread (no join):
    answers fold into partial counts and maxima before the shuffle, so the hot
    question is one partially aggregated key, not a skewed partition. Input rows must
    already be distinct; invalid rows are ignored and orphan answers dropped.
    """
    isq, isa = is_question(), is_answer()
    g = postings.where(isq | isa).groupBy(thread_key().alias("question_id")).agg(
        F.count_if(isq).alias("_questions"),
        F.max(F.when(isq, F.col("tags"))).alias("tags"),
        F.max(F.when(isq, F.col("score"))).alias("score"),
        F.max(F.when(isq, F.col("accepted_answer"))).alias("accepted_answer"),
        F.max(F.when(isq, F.col("posted_at"))).alias("posted_at"),
        F.count_if(isa).alias("n_answers"),
        F.max(F.when(isa, F.col("score"))).alias("best_score"),
    )
    return g.where(F.col("_questions") > 0).drop("_questions")


def answer_stats(postings: DataFrame) -> DataFrame:
    """``parent_id, n_answers, best_score`` per answered parent (orphans included)."""
    return answers(postings).groupBy("parent_id").agg(
        F.count(F.lit(1)).alias("n_answers"), F.max("score").alias("best_score")
    )


def group_threads(postings: DataFrame) -> DataFrame:
    """``question_id, tags, n_answers, answer_ids``: each answered question with the
    ascending ids of its answers. Input rows must already be distinct.

    One aggregation keyed by the thread, as in :func:`thread_summary`; the answer list
    of a question is necessarily built in one task (use :func:`thread_pairs` at scale).
    """
    isq, isa = is_question(), is_answer()
    g = postings.where(isq | isa).groupBy(thread_key().alias("question_id")).agg(
        F.count_if(isq).alias("_questions"),
        F.max(F.when(isq, F.col("tags"))).alias("tags"),
        F.count_if(isa).alias("n_answers"),
        F.sort_array(F.collect_list(F.when(isa, F.col("id")))).alias("answer_ids"),
    )
    return g.where((F.col("_questions") > 0) & (F.col("n_answers") > 0)).select(
        "question_id", "tags", F.col("n_answers").cast("bigint"), "answer_ids"
    )


def thread_pairs(postings: DataFrame) -> DataFrame:
    """Long form of :func:`group_threads`: one ``question_id, answer_id`` row per answer.

    This is the form to use downstream at scale; it never builds a per-question list.
    """
    q = questions(postings).select(F.col("id").alias("question_id"))
    a = answers(postings).select(F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"))
    return a.join(q, "question_id", "left_semi")


def best_answer_score(postings: DataFrame) -> DataFrame:
    """``question_id, tags, best_score`` for every answered question."""
    return thread_summary(postings).where(F.col("n_answers") > 0).select("question_id", "tags", "best_score")


def vectorize_questions(scored: DataFrame, vocabulary: Sequence[str], spread: int) -> DataFrame:
    """``question_id, lang_index, x, y``: x = lang_index * spread, y = best score.
    Questions whose tag is not exactly a vocabulary entry are dropped."""
    idx = language_index("tags", vocabulary)
    return (
        scored.select("question_id", idx.alias("lang_index"), "best_score")
        .where(F.col("lang_index").isNotNull())
        .select(
            "question_id",
            "lang_index",
            (F.col("lang_index").cast("bigint") * F.lit(spread)).alias("x"),
            F.col("best_score").cast("bigint").alias("y"),
        )
    )
