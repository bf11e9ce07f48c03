"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from fathom.llm.secret_scan import scan_secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_packed_sequences_keep_the_mix(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    # Sizes of 16 to 1 give target weights of 4 to 1. Rows arrive by source, not in mix order.
    rows = [(i, " ".join(rng.choices(words, k=3000)), "en", "large" if i < 640 else "small", 1) for i in range(680)]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(4)
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").select("sequence_id", "doc_id", "length").orderBy("sequence_id").collect()
    assert {p.doc_id for p in pieces} == set(range(680))
    total, seen, small = sum(p.length for p in pieces), 0, 0
    for piece in pieces:
        seen += piece.length
        small += piece.length * (piece.doc_id >= 640)
        if seen > total / 5:
            break
    assert 0.14 < small / seen < 0.26


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "clean text", None, "a", 10), (2, None, None, "a", 0), (3, "12 %", None, "a", 4)], SCHEMA)
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_each_text_is_scored_once(spark):
    docs = spark.createDataFrame([(i, text, lang, "a", 9) for i in range(3) for text, lang in (("the old house", "en"), ("das alte Haus", "de"))], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert kept.count() == 6


def test_missing_and_repeated_ids(spark):
    texts = ["red fox runs over green hills", "seven ships sail north at dawn", "cold rain fell on empty streets", "bakers sell warm bread here daily"]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (5, texts[3]), (9, texts[3]), (None, texts[3])]
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id) for r in kept) == sorted(zip(texts, [None, None, 5, 5], strict=True))
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert sorted(map(str, mixed)) == sorted(map(str, docs.collect()))


def test_secrets_in_texts_without_an_id(spark):
    # The credential is made up for the test.
    docs = spark.createDataFrame([(None, "password=abc123def"), (None, "nothing"), (1, "password=abc123def")], "doc_id long, text string")
    assert sorted(len(r.secrets) for r in scan_secrets(docs).collect()) == [0, 1, 1]


def test_all_stages(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["river", "stone", "green", "quiet", "seven", "lamp", "north", "bread"], k=40)) for _ in range(30)]
    # The credential is made up for the test.
    texts[3] += " password=abc123def"
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(texts)]
    rows += [(100 + i, texts[5], "en", "a", 9) for i in range(5)] + [(200, None, None, None, None), (201, "12 % 7", None, "b", 6), (None, texts[7], None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == set(range(30))
    assert all(0 < r.length <= 2048 for r in found)
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []
