"""Parse a page-per-line article dump into (title, text).

A valid line looks like ``"<page><title>TITLE</title><text>TEXT</text></page>",``:
a fixed 14-character opening, a fixed 16-character closing, and the first
``</title><text>`` marker strictly between them. Everything is done with
``locate``/``substring`` on the JVM, so 200 KB lines cost one scan each and no
regex backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING = '"<page><title>'
CLOSING = '</text></page>",'
MARKER = "</title><text>"


def _marker_position(line: Column) -> Column:
    # 1-based position of the first marker after the opening, 0 if absent.
    return F.locate(MARKER, line, len(OPENING) + 1)


def article_validity(line: Column) -> Column:
    """NULL for a valid line, otherwise the reason it is rejected."""
    n = F.length(line)
    pos = _marker_position(line)
    min_len = len(OPENING) + len(MARKER) + len(CLOSING)
    return (
        F.when(line.isNull() | (n == 0), F.lit("empty line"))
        .when(~line.startswith(OPENING), F.lit("missing opening"))
        .when((n < min_len) | ~line.endswith(CLOSING), F.lit("missing closing"))
        .when(pos == 0, F.lit("missing title/text marker"))
        .when(pos + F.lit(len(MARKER) - 1) > n - F.lit(len(CLOSING)), F.lit("marker inside closing"))
    )


def _title(line: Column) -> Column:
    start = len(OPENING) + 1
    return F.substring(line, F.lit(start), _marker_position(line) - F.lit(start))


def _text(line: Column) -> Column:
    start = _marker_position(line) + F.lit(len(MARKER))
    length = F.length(line) - F.lit(len(CLOSING)) - start + F.lit(1)
    return F.substring(line, start, length)


def parse_article_lines(lines: DataFrame, line_col: str = "line", key: str = "line_no") -> DataFrame:
    """Every input row with ``title``, ``text`` and ``reject_reason`` (NULL when valid)."""
    line = F.col(line_col)
    reason = article_validity(line)
    return lines.select(
        F.col(key),
        F.when(reason.isNull(), _title(line)).alias("title"),
        F.when(reason.isNull(), _text(line)).alias("text"),
        reason.alias("reject_reason"),
    )


def parse_with_raw(lines: DataFrame, line_col: str = "line", key: str = "line_no") -> DataFrame:
    """``key, title, text, line, reject_reason``: the parsed fields of a valid line, and
    only the raw line of a rejected one, so both outputs can be written by one job
    without storing a valid line's text twice."""
    line = F.col(line_col)
    reason = article_validity(line)
    return lines.select(
        F.col(key),
        F.when(reason.isNull(), _title(line)).alias("title"),
        F.when(reason.isNull(), _text(line)).alias("text"),
        F.when(reason.isNotNull(), line).alias("line"),
        reason.alias("reject_reason"),
    )


def articles(lines: DataFrame, line_col: str = "line", key: str = "line_no") -> DataFrame:
    """Valid lines only: ``key, title, text``. Repeated lines stay separate articles."""
    parsed = parse_article_lines(lines, line_col, key)
    return parsed.where(F.col("reject_reason").isNull()).select(key, "title", "text")


def quarantined_lines(lines: DataFrame, line_col: str = "line", key: str = "line_no") -> DataFrame:
    """Malformed lines with their number and the reason, for the quarantine table."""
    reason = article_validity(F.col(line_col))
    return lines.select(F.col(key), F.col(line_col).alias("line"), reason.alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )
