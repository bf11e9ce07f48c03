"""Searches against brute force, and exact round trips of token files and packed sequences."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fathom.llm import token_files
from fathom.llm.hash_search import nearest_by_codes
from fathom.llm.packing import Packer, pack_documents
from fathom.llm.token_files import TokenFile, pack, read_token_files, write_token_files
from fathom.llm.tokenizing import WordEncoder
from fathom.llm.tree_search import highest_products

TEXTS = [
    None, "", " ", "one", "Plain words, and a second line.\nIt's 42  here ", "Größe über straße ΣΑΣ İx", "tab\tand\x1codd space",
    "漢字 é café", "word " * 3000, "x" * 9000, "one<|endoftext|> two <|startoftext|>", "<|ENDOFTEXT|> <|endoftext", "one",
]


def tokenizer_path(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    found = rng.normal(size=(400, 16)).astype(np.float32)
    found[50:150] = found[50]  # many copies of one vector
    rows = [(int(i * 3), v.tolist(), "extra") for i, v in enumerate(found)]
    odd = [(9001, None, "x"), (9003, [0.0] * 16, "x"), (9006, [float("nan")] * 16, "x"), (9009, [None] * 16, "x"), (9012, [], "x"), (9015, [float("inf")] * 16, "x")]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")


def by_query(found):
    rows = {}
    for row in found.orderBy("query_id", "rank").collect():
        rows.setdefault(row.query_id, []).append((row.vec_id, row.score))
    return rows


def test_tree_search_equals_brute_force(vectors):
    found = by_query(highest_products(vectors, vectors.where("vec_id % 5 = 0")))
    rows = {r.vec_id: np.floor(np.array(r.embedding, float) * 256).astype(int) for r in vectors.where("vec_id < 9000 or vec_id = 9003").collect()}
    assert set(found) == {i for i in rows if i % 5 == 0}
    for query, got in found.items():
        scores = sorted(((-int(v @ rows[query]), i) for i, v in rows.items() if i != query))[:5]
        assert got == [(i, -s) for s, i in scores]


def test_code_search_recall_and_ties(vectors):
    found = by_query(nearest_by_codes(vectors, vectors.where("vec_id % 5 = 0")))
    rows = {r.vec_id: np.array(r.embedding, float) for r in vectors.where("vec_id < 9000").collect()}
    hits = 0
    for query, got in found.items():
        q = rows[query]
        cosine = {i: round(float(v @ q / np.linalg.norm(v) / np.linalg.norm(q)), 12) for i, v in rows.items() if i != query}
        hits += len({i for i, _ in got} & set(sorted(cosine, key=lambda i: (-cosine[i], i))[:5]))
        assert len(got) == 5
        assert all(abs(score - cosine[i]) < 1e-9 for i, score in got)
    assert set(found) == {i for i in rows if i % 5 == 0}
    assert hits / (5 * len(found)) >= 0.9
    assert [i for i, _ in found[150]] == [153, 156, 159, 162, 165]  # copies tie, smaller ids first


def test_searches_of_few_and_no_rows(vectors):
    few = vectors.where("vec_id in (0, 3, 9001)")
    for search in (highest_products, nearest_by_codes):
        assert {q: [i for i, _ in got] for q, got in by_query(search(few, few)).items()} == {0: [3], 3: [0]}
        assert search(vectors.where("false"), vectors).count() == 0


@pytest.mark.parametrize(("name", "spaced"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_encoder_equals_the_library(name, spaced):
    path = tokenizer_path(name)
    encoder, library = WordEncoder(path, spaced, cache_words=50), Tokenizer.from_file(path)
    rng = np.random.default_rng(1)
    letters = list(" \n\t  aaBbcz'sΣσİ09_-.,\x1c\x00 ́é漢\r!")
    mixed = ["".join(rng.choice(letters, rng.integers(60))) for _ in range(2000)]
    for text in TEXTS + mixed:
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, ascii(text)


@pytest.mark.parametrize(("name", "spaced"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_encoder_remembers_common_words(name, spaced):
    """Rare words push out one another, not the words that come all the time."""
    encoder = WordEncoder(tokenizer_path(name), spaced, cache_words=50)
    merge, merged = encoder.merge, []
    encoder.merge = lambda piece: merged.append(piece) or merge(piece)
    for at in range(200):
        encoder.encode(f"{at} common rare{chr(97 + at % 26)}{chr(97 + at // 26)}")
    assert sum("common" in piece for piece in merged) == 1
    assert len(encoder.words) + len(encoder.words.before) < 100


def test_any_token_of_a_file_is_found_directly():
    rng = np.random.default_rng(2)
    tokens = [rng.choice([0, 3, 255, 256, 50256, 65535, 65536, 2**32 - 1], size).astype("<u4") for size in (1, 0, 5000, 17)]
    file = TokenFile(pack([4, 5, 9, 12], tokens)[:-1])
    everything = np.concatenate(tokens)
    assert file.tokens().tolist() == everything.tolist()
    assert [file.token(i) for i in range(0, len(everything), 7)] == everything[::7].tolist()
    assert file.doc_ids.tolist() == [4, 5, 9, 12]


def test_token_files_round_trip(spark, tmp_path):
    path = tokenizer_path("byte_bpe_50k.json")
    documents = spark.createDataFrame([(100 - 7 * i, text, i) for i, text in enumerate(TEXTS)], "doc_id long, text string, start int")
    write_token_files(documents, f"{tmp_path}/files", path)
    rows = read_token_files(spark, f"{tmp_path}/files").orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in rows] == sorted(100 - 7 * i for i in range(len(TEXTS)))
    for row in rows:
        ids = library.encode(TEXTS[(100 - row.doc_id) // 7] or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, np.frombuffer(row.tokens, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    write_token_files(documents.where("false"), f"{tmp_path}/none", path)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_reading_token_files_moves_no_tokens(spark, tmp_path):
    """Only the files' short heads are sent about, however large the session takes them to be."""
    write_token_files(spark.createDataFrame([(1, "one")], "doc_id long, text string"), f"{tmp_path}/files", tokenizer_path("byte_bpe_50k.json"))
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = read_token_files(spark, f"{tmp_path}/files")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_packer_fills_windows_and_loses_nothing():
    rng = np.random.default_rng(3)
    packer, documents = Packer(64, 4), {}
    for doc in range(300):
        documents[doc] = rng.integers(0, 1000, rng.integers(1, 200)).astype("<u4")
        packer.add(doc, documents[doc].tobytes())
    packer.finish()
    sizes, back = {}, {doc: [] for doc in documents}
    for doc, start, length, total, sequence, offset, tokens in packer.done:
        assert offset == sizes.get(sequence, 0)
        assert (total, len(tokens)) == (len(documents[doc]), 4 * length)
        sizes[sequence] = offset + length
        back[doc].append((start, tokens))
    assert all(b"".join(t for _, t in sorted(back[doc])) == ids.tobytes() for doc, ids in documents.items())
    assert all(size & (size - 1) == 0 for size in sizes.values())
    assert sum(size < 64 for size in sizes.values()) <= 6


def test_packing_odd_documents(spark):
    path = tokenizer_path("word_bpe_49k.json")
    documents = spark.createDataFrame([(i, text, i) for i, text in enumerate(TEXTS)], "doc_id long, text string, length int")
    sums = pack_documents(documents, path, 1).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("total"))
    rows = {r.doc_id: (r.n, r.total) for r in sums.collect()}
    assert len(rows) == len(TEXTS)
    assert all(n == total for n, total in rows.values())
    assert rows[0] == rows[1] == rows[2] == (1, 1)
    assert pack_documents(documents.where("false"), path, 1).count() == 0


#: Missing, repeated and very large ids.
ODD_IDS = [(None, "no id"), (7, "one two three"), (7, "four"), (7, None), (2**60 + 1, "large"), (-3, "below zero"), (None, "")]


def test_token_files_keep_odd_ids(spark, tmp_path, monkeypatch):
    """Files are closed after each document, so one id fills several of them."""
    monkeypatch.setattr(token_files, "FILE_TOKENS", 1)
    path = tokenizer_path("byte_bpe_50k.json")
    write_token_files(spark.createDataFrame(ODD_IDS, "doc_id long, text string"), f"{tmp_path}/files", path)
    rows = read_token_files(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, -3, 7, 7, 7, 2**60 + 1]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:at]) for at in range(len(rows))]
    library = Tokenizer.from_file(path)
    want = sorted((str(i), library.encode(text or "", add_special_tokens=False).ids + [0]) for i, text in ODD_IDS)
    assert sorted((str(r.doc_id), np.frombuffer(r.tokens, "<u4").tolist()) for r in rows) == want


def test_packing_keeps_odd_ids(spark):
    path = tokenizer_path("word_bpe_49k.json")
    packed = pack_documents(spark.createDataFrame(ODD_IDS, "doc_id long, text string").coalesce(1), path, 1).collect()
    library = Tokenizer.from_file(path)
    want = sorted((str(i), library.encode(text or "", add_special_tokens=False).ids + [1]) for i, text in ODD_IDS)
    assert sorted((str(r.doc_id), np.frombuffer(r.tokens, "<u4").tolist()) for r in packed) == want
