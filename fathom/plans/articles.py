"""Jobs over the raw article dump (``page_lines``): parsing, keyword rankings,
an inverted index and word counts.

Every job reads ``<data_dir>/page_lines.parquet``; jobs that persist a table write it
below a fresh run folder of the shared checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.columns import trim_control
from fathom.operators import text
from fathom.plans.languages import LANGUAGES
from fathom.sources import articles as article_source
from fathom.sources.storage import new_run_dir, write_with_quarantine
from fathom.sources.tables import read_table, spread

ARTICLE_SEPARATORS = "#%?!. "
# Stop words of the article word count.
ARTICLE_STOP_WORDS = ["a", "the", "in", "was", "there", "she", "he"]
# Stop words of the dump word count.
DUMP_STOP_WORDS = ["the"]


def load_articles(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Valid articles ``line_no, title, text``; malformed lines optionally written to a quarantine."""
    lines = spread(read_table(spark, data_dir, "page_lines"))
    if quarantine_path:
        article_source.quarantined_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    return article_source.articles(lines)


def ingest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dump in one pass: the articles table (``status=clean``) and the
    malformed lines with their reason (``status=quarantine``) are written by one job."""
    run = new_run_dir(spark, "ingest_articles")
    lines = spread(read_table(spark, data_dir, "page_lines"))
    clean, _ = write_with_quarantine(article_source.parse_with_raw(lines), f"{run}/articles")
    return clean.select("line_no", "title", "text")


def index_with_quarantine(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """One pass over the dump writes both the language index of the valid articles
    (``status=clean``: keyword, line_no) and the malformed lines with their reason
    (``status=quarantine``); returns the index. The article text is read once and
    never written."""
    lines = spread(read_table(spark, data_dir, "page_lines"))
    parsed = article_source.parse_with_raw(lines)
    valid = F.col("reject_reason").isNull()
    keywords = F.when(valid, text.mentioned_keywords(F.col("text"), LANGUAGES)).otherwise(
        F.array(F.lit(None).cast("string"))
    )
    rows = parsed.select("line_no", F.explode(keywords).alias("keyword"), "line", "reject_reason")
    index, _ = write_with_quarantine(rows, path)
    return index.select("keyword", "line_no")


def rank_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages by number of mentioning articles, unmentioned languages omitted;
    malformed lines are quarantined in the same pass."""
    run = new_run_dir(spark, "rank_languages")
    return text.rank_from_index(index_with_quarantine(spark, data_dir, f"{run}/index"), "line_no")


def language_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index: one row per language and article that mentions it."""
    return text.keyword_mentions(load_articles(spark, data_dir), "text", "line_no", LANGUAGES)


def rank_languages_via_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index (with the malformed lines quarantined beside it), then
    rank languages from the written index alone."""
    run = new_run_dir(spark, "language_index")
    return text.rank_from_index(index_with_quarantine(spark, data_dir, f"{run}/index"), "line_no")


def language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 15 languages with their article counts, zeros kept."""
    return text.keyword_coverage(load_articles(spark, data_dir), "text", LANGUAGES)


def language_pair_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages mentioned in the same articles, and their share of the articles that mention either."""
    pairs = text.keyword_pairs(load_articles(spark, data_dir), "text", LANGUAGES)
    return pairs.withColumnsRenamed({"first": "lang_a", "second": "lang_b"})


def count_mentions(spark: SparkSession, data_dir: str, keyword: str = "Scala") -> DataFrame:
    """Articles mentioning one keyword as an exact token."""
    return text.count_mentions(load_articles(spark, data_dir), "text", keyword)


def word_count_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over every raw line, split on spaces, stop word 'the'."""
    lines = spread(read_table(spark, data_dir, "page_lines"))
    return text.word_count(lines, "line", " ", DUMP_STOP_WORDS)


def word_count_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count over article texts with punctuation separators and a stop-word list."""
    arts = load_articles(spark, data_dir)
    return text.word_count(arts, "text", ARTICLE_SEPARATORS, ARTICLE_STOP_WORDS)


def top_words(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent words of the dump."""
    return text.top_words(word_count_dump(spark, data_dir), n)


def approx_distinct_words(spark: SparkSession, data_dir: str, lg_config_k: int = 18) -> DataFrame:
    """Exact line count and a HyperLogLog estimate of the distinct dump words.

    The DataSketches HLL sketch with 2^18 buckets has a relative standard error of
    about 0.2%, so the 2% bound sits near ten standard errors. Each partition builds
    one sketch and only the sketches are merged: no word list is shuffled. (It is also
    an order of magnitude faster than ``approx_count_distinct`` at this precision.)
    """
    lines = read_table(spark, data_dir, "page_lines")
    n_lines = lines.agg(F.count(F.lit(1)).alias("lines"))
    distinct = text.words(spread(lines), "line", " ", DUMP_STOP_WORDS).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).alias("distinct_words")
    )
    return n_lines.crossJoin(distinct).select(
        F.col("lines").cast("bigint"), F.col("distinct_words").cast("bigint")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), used by the tests to check the jobs above.
# ---------------------------------------------------------------------------

_ARTICLES_SQL = r"""
WITH marked AS (
  SELECT line_no, line, length(line) AS n,
         CASE WHEN strpos(substr(line, 15), '</title><text>') > 0
              THEN strpos(substr(line, 15), '</title><text>') + 14 ELSE 0 END AS pos
  FROM page_lines
), articles AS (
  SELECT line_no, substr(line, 15, pos - 15) AS title,
         substr(line, pos + 14, n - 16 - (pos + 14) + 1) AS text
  FROM marked
  WHERE line IS NOT NULL AND starts_with(line, '"<page><title>')
    AND ends_with(line, '</text></page>",') AND n >= 44 AND pos > 0 AND pos + 13 <= n - 16
)
"""

_LANG_VALUES = ", ".join(f"('{k}')" for k in LANGUAGES)

INGEST_ARTICLES_SQL = _ARTICLES_SQL + "SELECT line_no, title, text FROM articles"

_MENTIONS_SQL = _ARTICLES_SQL + f""", langs(keyword) AS (VALUES {_LANG_VALUES}),
mentions AS (
  SELECT DISTINCT k.keyword, a.line_no
  FROM articles a, langs k
  WHERE list_contains(string_split(a.text, ' '), k.keyword)
)
"""

LANGUAGE_INDEX_SQL = _MENTIONS_SQL + "SELECT keyword, line_no FROM mentions"

RANK_LANGUAGES_SQL = _MENTIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, keyword) AS INTEGER) AS position,
       keyword, CAST(count(*) AS BIGINT) AS articles
FROM mentions GROUP BY keyword
"""

LANGUAGE_COVERAGE_SQL = _MENTIONS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(m.line_no) DESC, k.keyword) AS INTEGER) AS position,
       k.keyword, CAST(count(m.line_no) AS BIGINT) AS articles
FROM langs k LEFT JOIN mentions m ON m.keyword = k.keyword GROUP BY k.keyword
"""

LANGUAGE_PAIR_MENTIONS_SQL = _MENTIONS_SQL + """,
n AS (SELECT keyword, count(*) AS n FROM mentions GROUP BY keyword),
p AS (SELECT a.keyword AS lang_a, b.keyword AS lang_b, count(*) AS articles
      FROM mentions a JOIN mentions b ON a.line_no = b.line_no AND a.keyword < b.keyword GROUP BY 1, 2)
SELECT lang_a, lang_b, articles, articles / (a.n + b.n - articles) AS overlap
FROM p JOIN n a ON a.keyword = lang_a JOIN n b ON b.keyword = lang_b
"""

COUNT_MENTIONS_SQL = _ARTICLES_SQL + """
SELECT 'Scala' AS keyword,
       CAST(count(*) FILTER (WHERE list_contains(string_split(text, ' '), 'Scala')) AS BIGINT) AS articles
FROM articles
"""

_DUMP_WORDS_SQL = r"""
WITH pieces AS (
  SELECT unnest(string_split(line, ' ')) AS piece FROM page_lines
), words AS (
  SELECT lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM pieces
)
"""

WORD_COUNT_DUMP_SQL = _DUMP_WORDS_SQL + """
SELECT word, CAST(count(*) AS BIGINT) AS count FROM words WHERE word <> '' AND word <> 'the' GROUP BY word
"""

TOP_WORDS_SQL = _DUMP_WORDS_SQL + """, counts AS (
  SELECT word, CAST(count(*) AS BIGINT) AS count FROM words WHERE word <> '' AND word <> 'the' GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position, word, count
FROM counts ORDER BY count DESC, word LIMIT 20
"""

WORD_COUNT_ARTICLES_SQL = _ARTICLES_SQL + r""", pieces AS (
  SELECT unnest(regexp_split_to_array(text, '[#%?!. ]')) AS piece FROM articles
), words AS (
  SELECT lower(regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS word FROM pieces
)
SELECT word, CAST(count(*) AS BIGINT) AS count FROM words
WHERE word <> '' AND word NOT IN ('a', 'the', 'in', 'was', 'there', 'she', 'he')
GROUP BY word
"""
