"""Text operators, the article parser, postings validation and observation parsing."""

from __future__ import annotations

import os

from fathom.operators import text
from fathom.plans import articles
from fathom.sources import articles as article_source
from fathom.sources import observations as obs
from fathom.sources import postings as src
from fathom.sources.tables import SchemaMismatch, read_table


def test_word_count_fixture(spark):
    df = spark.createDataFrame(
        [("How happy was the panda? You ask.",), ("Panda is the most happy panda in all the#!?ing land!",)], "t string"
    )
    counts = {r["word"]: r["count"] for r in text.word_count(df, "t", "#%?!. ", ["a", "the", "in", "was", "there", "she", "he"]).collect()}
    assert counts == {"panda": 3, "happy": 2, "how": 1, "you": 1, "ask": 1, "is": 1, "most": 1, "all": 1, "ing": 1, "land": 1}


def test_word_count_trims_control_characters_but_not_no_break_space(spark):
    df = spark.createDataFrame([("\tWord\t word THE x  ",)], "t string")
    counts = {r["word"]: r["count"] for r in text.word_count(df, "t").collect()}
    assert counts == {"word": 2, "the x": 1}


def test_mentions_are_exact_space_tokens(spark):
    df = spark.createDataFrame(
        [(1, "I like Java and java"), (2, "Java, (Python) C++11"), (3, "Python Python\tScala"), (4, "C# and C++ and Java")],
        "line_no bigint, text string",
    )
    index = sorted((r["keyword"], r["line_no"]) for r in text.keyword_mentions(df, "text", "line_no", ["Java", "Python", "C++", "C#", "Scala"]).collect())
    assert index == [("C#", 4), ("C++", 4), ("Java", 1), ("Java", 4), ("Python", 3)]
    assert text.count_mentions(df, "text", "Scala").first()["articles"] == 0


def test_rankings_agree(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    direct = [tuple(r) for r in articles.rank_languages(spark, sf).orderBy("position").collect()]
    via_index = [tuple(r) for r in articles.rank_languages_via_index(spark, sf).orderBy("position").collect()]
    coverage = [tuple(r) for r in articles.language_coverage(spark, sf).orderBy("position").collect() if r["articles"] > 0]
    assert direct == via_index == coverage


def test_article_parser_quarantines_malformed_lines(spark):
    # Made-up dump lines for the test.
    lines = spark.createDataFrame(
        [
            (1, '"<page><title>A &amp; B</title><text>Body with Java</text></page>",'),
            (2, '"<page><title>Broken</title> <text>x</text></page>",'),
            (3, '"<page><title>Cut</title><text>no end'),
            (4, ""),
            (5, '"<page><title></title><text></text></page>",'),
            (6, '"<page><title>T</title><text>a</title><text>b</text></page>",'),
        ],
        "line_no bigint, line string",
    )
    good = {r["line_no"]: (r["title"], r["text"]) for r in article_source.articles(lines).collect()}
    assert good == {1: ("A &amp; B", "Body with Java"), 5: ("", ""), 6: ("T", "a</title><text>b")}
    bad = sorted(r["line_no"] for r in article_source.quarantined_lines(lines).collect())
    assert bad == [2, 3, 4]


def test_postings_validation(spark):
    rows = [
        (1, 10, None, None, 3, "Java"),
        (2, 11, None, 10, 1, None),
        (2, 12, None, None, 1, None),
        (1, 13, None, 10, 1, "Scala"),
        (7, 14, None, None, 0, None),
        (None, 15, None, None, 0, None),
    ]
    df = spark.createDataFrame(rows, "posting_type int, id bigint, accepted_answer bigint, parent_id bigint, score int, tags string")
    reasons = {r["id"]: r["reason"] for r in df.select("id", src.reject_reason().alias("reason")).collect()}
    assert reasons[10] is None and reasons[11] is None
    assert reasons[12] == "answer without a parent"
    assert reasons[13] == "question with a parent"
    assert reasons[14] == reasons[15] == "unknown posting type"


def test_observation_parser(spark):
    lines = spark.createDataFrame(
        [(1, "0.1 0.2 0.3 4.5"), (2, " 1\t2  3 "), (3, ""), (4, "1 2"), (5, "1 2 3 4 5"), (6, "1 n/a 3 4"), (7, "-1e3 +.5 2. 7E-1")],
        "line_no bigint, line string",
    )
    valid = {r["line_no"]: (r["features"], r["label"]) for r in obs.valid_observations(lines).collect()}
    assert valid == {1: ([0.1, 0.2, 0.3], 4.5), 2: ([1.0, 2.0, 3.0], None), 7: ([-1000.0, 0.5, 2.0], 0.7)}
    assert sorted(r["line_no"] for r in obs.rejected_observations(lines).collect()) == [3, 4, 5, 6]


def test_schema_is_checked_on_read(spark, tmp_path):
    path = tmp_path / "postings.parquet"
    spark.createDataFrame([(1, "x")], "id bigint, tags string").write.parquet(str(path))
    try:
        read_table(spark, str(tmp_path), "postings")
    except SchemaMismatch as exc:
        assert "missing column posting_type" in str(exc)
    else:
        raise AssertionError("schema drift was not detected")
