"""Validation of raw Q&A postings.

A posting is a question (``posting_type`` 1, no parent) or an answer (``posting_type``
2, with a parent). Anything else is rejected with a reason. Rows that share an ``id``
are exact copies in this data, so de-duplication is by ``id`` -- one shuffle on a
single key that later joins on ``id = parent_id`` can reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.sources.storage import write_with_quarantine

POSTING_COLUMNS = ["posting_type", "id", "accepted_answer", "parent_id", "score", "tags", "posted_at"]

QUESTION = 1
ANSWER = 2


def is_question() -> Column:
    return (F.col("posting_type") == QUESTION) & F.col("parent_id").isNull()


def is_answer() -> Column:
    return (F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull()


def reject_reason() -> Column:
    """NULL for a valid posting, otherwise why it is rejected."""
    t = F.col("posting_type")
    return (
        F.when(t.isNull() | ~t.isin(QUESTION, ANSWER), F.lit("unknown posting type"))
        .when((t == QUESTION) & F.col("parent_id").isNotNull(), F.lit("question with a parent"))
        .when((t == ANSWER) & F.col("parent_id").isNull(), F.lit("answer without a parent"))
    )


def distinct_postings(postings: DataFrame) -> DataFrame:
    """Exact repeated rows once (rows equal in ``id`` are copies)."""
    return postings.dropDuplicates(["id"])


def valid_postings(postings: DataFrame) -> DataFrame:
    """Distinct questions and answers, the seven columns unchanged."""
    return distinct_postings(postings.where(is_question() | is_answer())).select(*POSTING_COLUMNS)


def rejected_postings(postings: DataFrame) -> DataFrame:
    """Distinct invalid rows with ``reject_reason``."""
    bad = postings.where(~(is_question() | is_answer()))
    return distinct_postings(bad).select(*POSTING_COLUMNS, reject_reason().alias("reject_reason"))


def checked_postings(postings: DataFrame) -> DataFrame:
    """Distinct rows, the seven columns unchanged, with ``reject_reason`` (NULL when valid):
    one de-duplication serves both the clean table and the quarantine."""
    return distinct_postings(postings).select(*POSTING_COLUMNS, reject_reason().alias("reject_reason"))


def questions(postings: DataFrame) -> DataFrame:
    return postings.where(is_question())


def answers(postings: DataFrame) -> DataFrame:
    return postings.where(is_answer())


#: The fields of a raw posting line, in order, with their types; those in ``OPTIONAL_FIELDS`` may be empty.
LINE_FIELDS = [("posting_type", "int"), ("id", "bigint"), ("accepted_answer", "bigint"), ("parent_id", "bigint"), ("score", "int")]
OPTIONAL_FIELDS = {"accepted_answer", "parent_id"}


def parse_posting_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Comma-separated posting lines as columns, with the line itself and a ``reject_reason`` (NULL if it parses).

    A line has five numbers and an optional tag. There is no quoting. Empty fields at the end don't count, and
    fields after the tag are ignored. Numbers may have a sign but no spaces. A NULL line is rejected.
    """
    fields = F.split(F.regexp_replace(line, r",+\z", ""), ",", -1)
    columns, bad = [], F.lit(False)
    for place, (name, kind) in enumerate(LINE_FIELDS):
        text = F.get("fields", F.lit(place))
        value = F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(kind))
        columns.append(value.alias(name))
        missing = (text != "") if name in OPTIONAL_FIELDS else F.lit(True)
        bad = bad | (value.isNull() & missing)
    reason = F.when(F.col(line).isNull() | (F.size("fields") < len(LINE_FIELDS)), "too few fields").when(bad, "not a number")
    tags = F.get("fields", F.lit(len(LINE_FIELDS))).alias("tags")
    return lines.withColumn("fields", fields).select(*columns, tags, line, reason.alias("reject_reason"))


def load_posting_lines(lines: DataFrame, folder: str) -> DataFrame:
    """Write the parsed postings and, unchanged, the lines that don't parse below ``folder``; return the postings."""
    clean, _ = write_with_quarantine(parse_posting_lines(lines), folder)
    return clean.drop("line")
