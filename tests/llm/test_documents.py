"""Document operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import random
import re
from itertools import product

import pytest
import xxhash
from pyspark.sql import functions as F

from fathom.llm import secret_scan
from fathom.llm.language_id import identify_languages, learn_languages
from fathom.llm.mixing import mix_sources, pfair_schedule, source_shares
from fathom.llm.near_duplicates import near_duplicate_groups, simhash
from fathom.llm.passages import remove_repeats
from fathom.llm.sharding import hilbert_index, shard_by_curve

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string"


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]+") == []
    assert secret_scan.trigram_query("x?AKIA[A-Z]+") == [frozenset({"aki", "kia"}), frozenset({"xak", "aki", "kia"})]
    assert set(secret_scan.trigram_query("(key|token)=.*")) == {frozenset({"key", "ey="}), frozenset({"tok", "oke", "ken", "en="})}


def test_secrets_equal_a_plain_scan(spark):
    # All credentials here are made up for the test.
    texts = [
        None, "", "nothing here", 'é漢 PassWord = "abc123def"; token:short', "password: token: abcdefgh", "API_KEY==zzzzzz api-key=abcdefg",
        "AKIA" + "Q7" * 8 + " AKIAQ", "0123456789abcdef01234567 " + "f" * 23, "secret='" + "ab12" * 10 + "'", "token=aaaaaa " * 300, "token=aaaaaa",
        "ghp_" + "a1B2" * 9, "-----BEGIN RSA PRIVATE KEY-----",
    ]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kinds string")
    found = secret_scan.scan_secrets(documents)
    rows = {r.doc_id: [(s.start, s.rank, s.stop) for s in r.secrets] for r in found.collect()}
    for i, text in enumerate(texts):
        expected = [
            (m.start(), rank, m.end())
            for rank, rule in enumerate(secret_scan.RULES)
            for m in re.finditer(rule.pattern, text or "", re.ASCII)
            if len(m[rule.group]) >= rule.least
        ]
        assert rows[i] == sorted(expected), text
    assert rows[4] == []
    clean = {r.doc_id: r.text for r in secret_scan.redact(found).collect()}
    assert clean[2] == texts[2] and clean[0] is None
    assert clean[3] == 'é漢 <assign>"; token:short'
    assert clean[8] == "<assign>'"
    assert secret_scan.scan_secrets(documents.where("false")).count() == 0


def removed(texts: dict, window: int) -> dict:
    first, words = {}, {i: WORD.findall(t or "") for i, t in texts.items()}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][at : at + window]), i)
    kept = {}
    for i, own in words.items():
        gone = {
            at + k for at in range(len(own) - window + 1) if first[tuple(own[at : at + window])] < i for k in range(window)
        }
        kept[i] = (" ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone))
    return kept


@pytest.mark.parametrize("part", [2000, 5])
def test_repeats_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr("fathom.llm.passages.PART_PASSAGES", part)
    rng = random.Random(part)
    base = [[rng.choice("abcdefgh") for _ in range(40)] for _ in range(5)]
    texts = {-1: None, -2: "", -3: "a " * 300, -4: "a\n" * 30}
    for i in rng.sample(range(10**6), 400):
        words = []
        for _ in range(rng.randrange(1, 5)):
            start = rng.randrange(40)
            words += rng.choice(base)[start : rng.randrange(start, 41)] + [rng.choice("éßgh")] * rng.randrange(3)
        texts[i] = " ".join(words)
    documents = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], SCHEMA)
    rows = remove_repeats(documents, 10).collect()
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in rows} == removed(texts, 10)
    assert remove_repeats(documents.where("false"), 10).count() == 0


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    parts = {"aa": ["the", "ing", "tion", "sh"], "bb": ["ção", "lho", "qui", "ões"]}

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(30))

    known = spark.createDataFrame([(lang, text(lang)) for lang in parts for _ in range(20)] + [(None, "x"), ("aa", None)], "lang string, text string")
    asked = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 10)] + [(90, None, "und"), (91, "", "und"), (92, "12 %", "und"), (93, "½ ②", "und")]
    model = learn_languages(known)
    found = identify_languages(spark.createDataFrame(asked, "doc_id long, text string, lang_pred string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: lang for i, _, lang in asked}
    assert all(0 <= r.lang_score <= 1 for r in found)
    nothing = learn_languages(known.where("false"))
    assert {r.lang_pred for r in identify_languages(known, nothing).collect()} == {"und"}


def plain_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgÄ", k=5)) for _ in range(400)]
    long = rng.choices(words, k=600)
    texts = [None, "", " \n", "One two", "one  two", "a b c", *(" ".join(rng.choices(words, k=9)) for _ in range(40))]
    for _ in range(60):  # near copies of one text
        copy = list(long)
        copy[rng.randrange(600)] = "changed"
        texts.append(" ".join(copy))
    documents = spark.createDataFrame([(1000 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(documents).collect()}
    prints = {1000 - i: plain_simhash(t) for i, t in enumerate(texts)}
    assert {i: f for i, (f, _) in rows.items()} == prints
    assert all(simhash(t) == prints[1000 - i] for i, t in enumerate(texts))
    group = {i: i for i in prints}
    for _ in range(len(prints)):
        nearer = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if nearer == group:
            break
        group = nearer
    assert {i: c for i, (_, c) in rows.items()} == group
    assert near_duplicate_groups(documents.where("false")).count() == 0


def test_schedule_keeps_every_prefix_within_a_block(spark):
    weights = {"big": 50.0, None: 7.0, **{f"s{i}": 1.0 + i / 9 for i in range(20)}}
    total = sum(weights.values())
    # Over thousands of blocks, shares that are off by a thousandth would drift by several blocks.
    sources = [(s, w, int(6000 * w / total) + 1) for s, w in weights.items()]
    rows = pfair_schedule(spark.createDataFrame(sources, "source string, weight double, blocks long")).orderBy("slot").collect()
    assert len(rows) == sum(blocks for _, _, blocks in sources)
    done = dict.fromkeys(weights, 0)
    for t, row in enumerate(rows, 1):
        assert row.block == done[row.source]
        assert row.release <= row.slot < row.deadline
        done[row.source] += 1
        if t <= 6000:
            assert row.slot == t - 1
            assert all(abs(n - t * weights[s] / total) < 1 for s, n in done.items())


def test_mixing_keeps_more_sources_than_a_thousand(spark):
    documents = spark.range(2400).selectExpr("id AS doc_id", "concat('site', id % 1200) AS source", "id % 50 AS size")
    mixed = mix_sources(documents, source_shares(documents, "source", "size", 0.5), "source", "size", "doc_id", 100)
    assert sorted(r.doc_id for r in mixed.select("doc_id").collect()) == list(range(2400))


def test_mixing_keeps_all_rows(spark):
    rows = [(i, "hot" if i % 3 else None, None if i == 5 else i % 40, 1) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, size long, slots int")
    mixed = mix_sources(documents, source_shares(documents, "source", "size", 1.0), "source", "size", "doc_id", 100).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(600))
    assert all(r.release <= r.slot < r.deadline for r in mixed)
    empty = documents.where("false")
    assert mix_sources(empty, source_shares(empty, "source", "size", 1.0), "source", "size", "doc_id", 100).count() == 0


def test_mixing_replaces_columns_of_the_same_name(spark):
    rows = [(i, "ab"[i % 2], 10, -1, "x") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long, block int, Slot string")
    found = mix_sources(table, source_shares(table, "source", "size", 1), "source", "size", "doc_id", 50)
    assert found.columns == ["doc_id", "source", "size", "block", "release", "deadline", "slot"]
    assert sorted((r.doc_id, r.source, r.size) for r in found.collect()) == [row[:3] for row in rows]
    assert {r.block for r in found.collect()} == {0, 1, 2, 3}


def test_curve_visits_each_cell_and_steps_to_neighbours(spark):
    cells = spark.createDataFrame([(list(c),) for c in product(range(4), repeat=3)], "cell array<int>")
    rows = cells.withColumn("at", hilbert_index(F.col("cell"), 3, 2)).orderBy("at").collect()
    assert [r["at"] for r in rows] == list(range(64))
    assert all(sum(abs(a - b) for a, b in zip(x.cell, y.cell, strict=True)) == 1 for x, y in zip(rows, rows[1:]))


def test_shards_have_even_counts_and_narrow_ranges(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["en", "de", None]), rng.randrange(100), "x") for i in range(1003)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, size int, position string")
    placed = shard_by_curve(documents, ["lang", "size"], ["doc_id"], 16).collect()
    slots = {}
    for row in placed:
        slots.setdefault(row.shard, []).append(row)
    assert {len(s) for s in slots.values()} == {62, 63} and len(slots) == 16
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in slots.values())
    assert sum(len({r.lang for r in s}) == 1 for s in slots.values()) >= 8
    assert shard_by_curve(documents.where("false"), ["lang", "size"], ["doc_id"], 16).count() == 0
