"""Entity resolution, score cutoffs, raw posting lines and keyword pairs on small made-up rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fathom.operators import classification, text
from fathom.plans import linkage
from fathom.sources.postings import load_posting_lines, parse_posting_lines


def test_entities_over_long_chains_and_a_huge_group(spark):
    chain = [(i + 1, i, True) for i in range(100, 400)]
    star = [(5000, 5001 + i, True) for i in range(3000)]
    others = [(1, 2, False), (2, 1, True), (1, 2, True), (7, 7, True), (8, None, True), (9, 10, False), (10, 400, None)]
    pairs = spark.createDataFrame(chain + star + others, "a long, b long, same boolean").repartition(7)
    found = {r.record_id: (r.entity_id, r.entity_size) for r in linkage.resolve_entities(pairs, "a", "b", "same").collect()}
    want = {i: (100, 301) for i in range(100, 401)} | {5000 + i: (5000, 3001) for i in range(3001)}
    assert found == want | {1: (1, 2), 2: (1, 2), 7: (7, 1), 8: (8, 1), 9: (9, 1), 10: (10, 1)}
    assert linkage.resolve_entities(pairs.limit(0), "a", "b", "same").count() == 0


def test_written_linkage_tables(spark, sf_small, monkeypatch, tmp_path):
    monkeypatch.setattr(linkage, "new_run_dir", lambda spark, job: str(tmp_path / job))
    records = linkage.deduplicate_records(spark, sf_small)
    entities = spark.read.parquet(str(tmp_path / "deduplicate_records" / "entities"))
    assert entities.count() == records.select("entity_id").distinct().count()
    assert entities.agg(F.sum("entity_size")).first()[0] == records.count()
    long = linkage.linkage_summary_long(spark, sf_small)
    pivoted = spark.read.parquet(str(tmp_path / "linkage_summary_long" / "pivoted"))
    assert long.count() == 110 and pivoted.count() == 22
    wide = {(r.is_match, r.field): r.asDict() for r in pivoted.collect()}
    assert all(wide[r.is_match, r.field][r.metric] == r.value for r in long.collect())


def test_score_cutoffs_without_rows(spark):
    rows = spark.createDataFrame([(3, True), (1, True), (2, False), (0, False)], "score int, truth boolean")
    found = classification.score_cutoffs(rows, F.col("score"), "truth", (1, 2, 4)).collect()
    assert [tuple(r) for r in found] == [(1, 2, 1, 0, 2 / 3, 1.0), (2, 1, 1, 1, 0.5, 0.5), (4, 0, 0, 2, None, 0.0)]
    found = classification.score_cutoffs(rows.limit(0), F.col("score"), "truth", (1, 2)).collect()
    assert [tuple(r) for r in found] == [(1, 0, 0, 0, None, None), (2, 0, 0, 0, None, None)]


def test_ragged_posting_lines(spark, tmp_path):
    good = {
        "1,27233496,,,0,C#": (1, 27233496, None, None, 0, "C#"), "2,5,,4,-3": (2, 5, None, 4, -3, None),
        "1,6,7,,2, Java ,extra,": (1, 6, 7, None, 2, " Java "), "7,8,,,+1,,": (7, 8, None, None, 1, None), "1,9,,,1,,x": (1, 9, None, None, 1, ""),
    }
    bad = ["", ",,,,,,", "1,97", "1,2,3,4", "1,2,,,", "1,x,,,0", "1,2,y,,0", "1, 2,,,0", "1,2.0,,,0", "1,2,,,99999999999", "1,2,,,0\n5", None]
    lines = spark.createDataFrame([(line,) for line in [*good, *bad, "2,5,,4,-3"]], "line string")
    parsed = parse_posting_lines(lines).collect()
    assert {r.line: tuple(r)[:6] for r in parsed if r.reject_reason is None} == good
    assert sum(r.reject_reason is None for r in parsed) == len(good) + 1
    assert load_posting_lines(lines, str(tmp_path / "postings")).count() == len(good) + 1
    kept = spark.read.parquet(os.path.join(str(tmp_path), "postings")).where("status = 'quarantine'").collect()
    assert {r.line for r in kept} == set(bad)


def test_keyword_pairs(spark):
    texts = [("Java Scala Java",), ("Scala",), ("Java, C# java",), ("C# Java Scala",), (None,), ("",)]
    found = text.keyword_pairs(spark.createDataFrame(texts, "text string"), "text", ["Scala", "Java", "C#", "Perl"]).collect()
    assert {tuple(r) for r in found} == {("Java", "Scala", 2, 2 / 3), ("C#", "Java", 1, 1 / 3), ("C#", "Scala", 1, 1 / 4)}
