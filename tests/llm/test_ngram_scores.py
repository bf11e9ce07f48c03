"""The n-gram model and its compact sequences against plain counting."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.llm import ngram_scores
from fathom.llm.elias_fano import EliasFano, pack_bits, unpack_bits
from fathom.llm.ngram_scores import score_documents

SCHEMA = "doc_id long, text string, learn boolean, n_tokens int"


@pytest.mark.parametrize("top", [3, 1000, 1 << 20, 1 << 45, (1 << 63) + 5])
@pytest.mark.parametrize("n", [0, 1, 2, 700, 5000])
def test_sequences_give_back_their_values(top, n):
    rng = np.random.default_rng(n)
    values = np.sort(rng.integers(0, top, n, dtype=np.uint64, endpoint=True))
    packed = EliasFano(values)
    assert (packed[np.arange(n)] == values).all()
    wanted = np.concatenate([values, rng.integers(0, top, 500, dtype=np.uint64, endpoint=True), [0, top]]).astype(np.uint64)
    place = packed.find(wanted)
    first = {v: at for at, v in reversed(list(enumerate(values.tolist())))}
    assert place.tolist() == [first.get(v, -1) for v in wanted.tolist()]


@pytest.mark.parametrize("width", [0, 1, 7, 31, 42, 63])
def test_packed_bits(width):
    values = np.random.default_rng(1).integers(0, 1 << width, 1000, dtype=np.uint64)
    places = np.random.default_rng(2).permutation(1000)
    assert (unpack_bits(pack_bits(values, width), width, places) == values[places]).all()


def _plain_scores(rows):
    """The same model with dictionaries and exact probabilities."""
    texts = {i: re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</s>"] for i, (_, text, _) in enumerate(rows)}
    learned = [texts[i] for i, row in enumerate(rows) if row[2]]
    words = Counter(word for text in learned for word in text)
    whole = sum(words.values()) + len(words) + 1

    def events(text):
        full = ["<s>"] * 3 + text
        for a, b, c, word in zip(full, full[1:], full[2:], full[3:]):
            yield (b, c), a, word

    long, short = Counter(), Counter()
    for text in learned:
        for near, far, word in events(text):
            long[near, far, word] += 1
            short[near, word] += 1
    long_total, long_kinds, total, kinds = Counter(), Counter(), Counter(), Counter()
    for (near, far, _), n in long.items():
        long_total[near, far] += n
        long_kinds[near, far] += 1
    for (near, _), n in short.items():
        total[near] += n
        kinds[near] += 1

    def probability(near, far, word):
        if not total[near]:
            return (words[word] + 1) / whole
        if short[near, word]:
            p = (short[near, word] - 0.75) / total[near]
        else:
            p = 0.75 * kinds[near] / total[near] * (words[word] + 1) / whole
        if long_total[near, far]:
            p *= 0.75 * long_kinds[near, far] / long_total[near, far]
            if long[near, far, word]:
                p += (long[near, far, word] - 0.75) / long_total[near, far]
        return p

    return [
        (len(text), sum(words[w] > 0 for w in text), sum(words.values()),
         sum(math.log10((words[w] + 1) / whole) for w in text), sum(math.log10(probability(*event)) for event in events(text)))
        for text in texts.values()
    ]


@pytest.mark.parametrize("known_words,shard_tokens", [(1 << 16, 1 << 21), (5, 400)])
def test_scores_equal_plain_counting(spark, monkeypatch, known_words, shard_tokens):
    """Few known words and small shards take the ways of a large corpus."""
    monkeypatch.setattr(ngram_scores, "KNOWN_WORDS", known_words)
    monkeypatch.setattr(ngram_scores, "SHARD_TOKENS", shard_tokens)
    rng = random.Random(3)
    words = ["The", "of", "and", *("".join(rng.choices("abcdeé", k=3)) for _ in range(60))]
    weights = [40, 30, 20, *(1 + 60 // (n + 1) for n in range(60))]
    rows = [(i, " ".join(rng.choices(words, weights, k=rng.randint(1, 60))), i % 7 != 2) for i in range(120)]
    rows += [(200, None, True), (201, "", False), (202, "\u00a0 a\x0bb\x1cc  D", True), (None, "the lost", False), (3, rows[3][1], True), (3, rows[3][1], True)]
    table = spark.createDataFrame([(*row, 0) for row in rows], SCHEMA).repartition(3)
    found = score_documents(table, F.col("learn")).collect()
    want = {(row[0], row[1]): values for row, values in zip(rows, _plain_scores(rows), strict=True)}
    by_id = {i: values for (i, _), values in want.items()}
    assert sorted(str(r.doc_id) for r in found) == sorted(str(row[0]) for row in rows)
    for r in found:
        n, known, total, base, score = by_id[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (n, known, total)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        # Probabilities are kept in one byte.
        assert r.score == pytest.approx(score, rel=0.01, abs=0.05)


def test_scores_do_not_depend_on_the_size_of_shards(spark, monkeypatch):
    """A frequent word is a context like any other, whether or not its events would fill a shard."""
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["the", "a", "of", "sea", "sky", "sun"], [9, 3, 3, 1, 1, 1], k=40)), i % 3 > 0, 0) for i in range(60)]
    table, found = spark.createDataFrame(rows, SCHEMA), []
    for tokens in (1 << 20, 300):
        monkeypatch.setattr(ngram_scores, "SHARD_TOKENS", tokens)
        found.append({r.doc_id: r.score for r in score_documents(table, F.col("learn")).collect()})
    assert found[0] == pytest.approx(found[1], rel=0.01)


def test_nothing_to_learn_and_no_rows(spark):
    table = spark.createDataFrame([(1, "a b", False, 0), (2, None, None, 0)], SCHEMA)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in score_documents(table, F.col("learn")).collect()) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert score_documents(table.limit(0), F.col("learn")).collect() == []


def test_held_out_texts_score_higher_than_by_single_words(spark):
    rng = random.Random(9)
    follows = {w: rng.sample(range(200), 4) for w in range(200)}

    def text():
        word = rng.randrange(200)
        words = [word := rng.choice(follows[word]) for _ in range(80)]
        return " ".join(f"w{w}" for w in words)

    table = spark.createDataFrame([(i, text(), i % 4 > 0, 0) for i in range(200)], SCHEMA)
    found = [r for r in score_documents(table, F.col("learn")).collect() if r.doc_id % 4 == 0]
    assert sum(r.score for r in found) > 0.5 * sum(r.base_score for r in found)
