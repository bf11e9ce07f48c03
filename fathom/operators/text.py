"""Text operators: word counts, keyword mentions, rankings and an inverted index.

Two tokenisers live here on purpose:

* :func:`words` -- the word-count tokeniser: split on literal separator characters,
  trim characters at or below U+0020, lower-case, drop empty pieces and stop words.
* keyword mentions -- an exact, case-sensitive token after splitting on the space
  character only, so ``Java,`` or ``java`` is not a mention of ``Java``.

All counting is ``groupBy().count()`` (partial aggregation before the shuffle), and
keyword work explodes at most one row per (document, keyword), never the text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.functions.columns import col, trim_control


def dedupe_keywords(keywords: Sequence[str]) -> list[str]:
    seen: dict[str, None] = {}
    for k in keywords:
        seen.setdefault(k, None)
    return list(seen)


def separator_pattern(separators: str) -> str:
    """A regex character class matching any one of the literal separator characters."""
    return "[" + "".join(f"\\x{{{ord(c):x}}}" for c in separators) + "]"


def words(df: DataFrame, text_col: str, separators: str = " ", stop_words: Sequence[str] = ("the",)) -> DataFrame:
    """One row per kept token (column ``word``), in no particular order."""
    stops = sorted({s.strip("".join(chr(c) for c in range(0x21))).lower() for s in stop_words})
    piece = F.explode(F.split(col(text_col), separator_pattern(separators), -1)).alias("piece")
    tokens = df.select(piece).select(F.lower(trim_control("piece")).alias("word"))
    keep = F.col("word") != ""
    if stops:
        keep = keep & ~F.col("word").isin(stops)
    return tokens.where(keep)


def word_count(df: DataFrame, text_col: str, separators: str = " ", stop_words: Sequence[str] = ("the",)) -> DataFrame:
    """``word, count``: occurrences of each word over all rows."""
    return words(df, text_col, separators, stop_words).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words (count descending, then word by code point).

    ``orderBy().limit()`` plans as a per-partition top-n followed by one merge, so
    the full vocabulary is never sorted.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(n)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "word", "count")


def mentioned_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """The distinct keywords occurring as exact space-separated tokens of ``text``."""
    kws = F.array(*[F.lit(k) for k in dedupe_keywords(keywords)])
    return F.array_intersect(kws, F.split(text, " ", -1))


def keyword_mentions(df: DataFrame, text_col: str, key: str, keywords: Sequence[str]) -> DataFrame:
    """Inverted index rows ``keyword, key``: one row per document and keyword it mentions."""
    return df.select(F.col(key), F.explode(mentioned_keywords(col(text_col), keywords)).alias("keyword")).select(
        "keyword", key
    )


def count_mentions(df: DataFrame, text_col: str, keyword: str) -> DataFrame:
    """``keyword, articles``: documents holding ``keyword`` as an exact token."""
    hit = F.array_contains(F.split(col(text_col), " ", -1), keyword)
    return df.agg(F.count_if(hit).alias("articles")).select(F.lit(keyword).alias("keyword"), "articles")


def _ranked(counts: DataFrame) -> DataFrame:
    w = Window.orderBy(F.col("articles").desc(), F.col("keyword").asc())
    return counts.select(F.row_number().over(w).cast("int").alias("position"), "keyword", "articles")


def rank_keywords(df: DataFrame, text_col: str, keywords: Sequence[str], key: str = "line_no") -> DataFrame:
    """Keywords by number of mentioning documents, zero counts omitted.

    One scan: each document contributes one row per distinct keyword it mentions.
    """
    counts = (
        df.select(F.explode(mentioned_keywords(col(text_col), keywords)).alias("keyword"))
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    return _ranked(counts)


def rank_from_index(index: DataFrame, key: str = "line_no") -> DataFrame:
    """Rank keywords from an inverted index alone, counting distinct documents."""
    counts = index.groupBy("keyword").agg(F.count_distinct(F.col(key)).alias("articles"))
    return _ranked(counts)


def keyword_coverage(df: DataFrame, text_col: str, keywords: Sequence[str], key: str = "line_no") -> DataFrame:
    """The ranking with every keyword present, unmentioned ones at zero."""
    spark = df.sparkSession
    kw = spark.createDataFrame([(k,) for k in dedupe_keywords(keywords)], "keyword string")
    counts = (
        df.select(F.explode(mentioned_keywords(col(text_col), keywords)).alias("keyword"))
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    full = kw.join(counts, "keyword", "left").select(
        "keyword", F.coalesce("articles", F.lit(0).cast("bigint")).alias("articles")
    )
    return _ranked(full)


def keyword_pairs(df: DataFrame, text_col: str, keywords: Sequence[str]) -> DataFrame:
    """``first, second, articles, overlap`` per pair of keywords that some document mentions together.

    overlap is the share of documents with both among those with either. A document adds at most
    one row per pair, however often it repeats a keyword.
    """
    found = F.array_sort(mentioned_keywords(col(text_col), keywords))
    pairs = F.flatten(F.transform(found, lambda a: F.transform(F.filter(found, lambda b: b >= a), lambda b: F.struct(a.alias("first"), b.alias("second")))))
    counts = df.select(F.inline(pairs)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("articles"))
    # A keyword paired with itself gives the documents that mention it. These tables are as small as the keyword list.
    alone = counts.where("first = second")
    a = alone.select("first", F.col("articles").alias("a"))
    b = alone.select("second", F.col("articles").alias("b"))
    either = F.col("a") + F.col("b") - F.col("articles")
    both = counts.where("first != second").join(a, "first").join(b, "second")
    return both.select("first", "second", "articles", (F.col("articles") / either).alias("overlap"))
