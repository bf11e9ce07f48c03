"""Scores of texts under a word n-gram model that is learned from the same table.

Every token becomes one event: its context, which is the two words before it, the word before those, and the
token itself. A single frequent word so is no context, and the model is the same whatever the corpus' size. Events meet by
context, in shards of bounded size, where the learning texts' events are counted into a trie and all
events are looked up in it. So the model is never in one place, however large the corpus.

A shard's trie has three levels in Elias-Fano form: contexts, their followers, and the followers that
each longer context has. The last are stored as ranks among the followers of the shorter context, so
their numbers are small. Probabilities are smoothed by absolute discounting and kept as one byte each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.elias_fano import U64, EliasFano
from fathom.sources.storage import new_run_dir, write_table
from fathom.sources.tables import table_path

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Stand-ins for what comes before the first word and after the last.
BEGIN, END = 0, 1
#: Tokens that are encoded and sent off together, and that meet in one shard.
CHUNK_TOKENS, SHARD_TOKENS = 1 << 19, 1 << 20
#: Words whose counts every task knows.
KNOWN_WORDS = 1 << 16
#: What each seen n-gram gives up for unseen ones.
DISCOUNT = 0.75
#: Marks the number of a pair of words. The upper half of its hash tells pairs apart inside a shard.
PAIR = U64(1 << 63)


class _Hashes(dict):
    """63-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = max(xxhash.xxh64_intdigest(word) >> 1, 2)
        return found


def word_hashes(text: str | None, known: _Hashes) -> np.ndarray:
    """One number per word; words are cut at ASCII white space, and A-Z count as a-z."""
    if len(known) > 100_000:
        known.clear()
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    return np.fromiter(map(known.__getitem__, words), U64, len(words))


def _batched(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Keys and word hashes of documents, about ``CHUNK_TOKENS`` at a time."""
    known, keys, texts, size = _Hashes(), [], [], 0
    for batch in batches:
        for key, text in zip(batch["key"], batch["text"], strict=True):
            keys.append(key)
            texts.append(word_hashes(text, known))
            size += len(texts[-1]) + 1
            if size >= CHUNK_TOKENS:
                yield np.array(keys, np.int64), texts
                keys, texts, size = [], [], 0
    if keys:
        yield np.array(keys, np.int64), texts


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words of the learning texts with their counts; row -1 counts the tokens of all texts."""
    for keys, texts in _batched(batches):
        learned = [text for key, text in zip(keys, texts, strict=True) if key & 1]
        words, n = np.unique(np.concatenate([np.zeros(0, U64), *learned]), return_counts=True)
        ends = [END] if learned else []
        yield pd.DataFrame({
            "word": np.concatenate([words.astype(np.int64), ends, [-1]]).astype(np.int64),
            "n": np.concatenate([n, [len(learned)] * len(ends), [sum(map(len, texts)) + len(texts)]]).astype(np.int64),
        })


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers: the lowest bytes of all, then the next. Upper bytes are mostly alike."""
    return zstandard.compress(values.astype(U64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view(U64).ravel()


class Coded:
    """Logarithms of probabilities, each as one of 256 values."""

    def __init__(self, logs: np.ndarray):
        low, high = (logs.min(), logs.max()) if len(logs) else (0.0, 0.0)
        self.codes = np.rint((logs - low) * (255 / max(high - low, 1e-9))).astype(np.uint8)
        # Each value is the mean of what it stands for, so that rounding doesn't add up.
        n = np.maximum(np.bincount(self.codes, minlength=256), 1)
        self.values = np.bincount(self.codes, logs, 256) / n

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return self.values[self.codes[places]]


def _kinds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and the place of each value among them; a shard has fewer than 2^31."""
    kinds, places = np.unique(values, return_inverse=True)
    return kinds, places.astype(np.int32)


class ContextTrie:
    """What follows each context in the learning texts, and how likely it is.

    ``near`` is a context, ``far`` the word before it and ``word`` the token after it, one event each. Building
    the trie finds the places of these events, so ``learned`` has what :meth:`score` would tell about them.
    """

    def __init__(self, near: np.ndarray, far: np.ndarray, word: np.ndarray, bits: int):
        self.bits = U64(bits)
        contexts, context = _kinds(near)
        self.contexts = EliasFano(contexts)
        self.totals = total = np.bincount(context, minlength=len(contexts))

        pairs, pair = _kinds((context.astype(U64) << self.bits) | word)
        n = np.bincount(pair, minlength=len(pairs))
        self.followers = EliasFano(pairs)
        of = (pairs >> self.bits).astype(np.int64)
        kinds = np.bincount(of, minlength=len(contexts))
        first = np.cumsum(kinds) - kinds
        self.first = EliasFano(first)
        left = DISCOUNT * kinds / total
        short = (n - DISCOUNT) / total[of]

        longer, long = _kinds((context.astype(U64) << self.bits) | far)
        self.longer = EliasFano(longer)
        of = (longer >> self.bits).astype(np.int64)
        begin = np.cumsum(kinds[of]) - kinds[of]
        self.begin = EliasFano(begin)
        triples, at, triple, n = np.unique(begin[long] + pair - first[context], True, True, True)
        self.long_followers = EliasFano(triples)
        total, kinds = np.bincount(long, minlength=len(longer)), np.bincount(long[at], minlength=len(longer))
        long_left = DISCOUNT * kinds / total
        full = (n - DISCOUNT) / total[long[at]] + long_left[long[at]] * short[pair[at]]
        self.left, self.short, self.long_left, self.full = (Coded(np.log10(p)) for p in (left, short, long_left, full))
        self.learned = self.full[triple], np.zeros(len(near), bool), self.totals[context]

    def score(self, near: np.ndarray, far: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per event: the logarithm of its probability, whether that still lacks the word's own, and how often
        the context was learned. A word that never followed the context lacks its own probability."""
        logs, seen = np.zeros(len(near)), np.zeros(len(near), np.int64)
        context = self.contexts.find(near)
        known = np.flatnonzero(context >= 0)
        context = context[known]
        seen[known] = self.totals[context]
        base = context.astype(U64) << self.bits
        pair, long = self.followers.find(base | word[known]), self.longer.find(base | far[known])
        found = np.where(pair >= 0, self.short[pair], self.left[context]) + np.where(long >= 0, self.long_left[long], 0.0)
        both = np.flatnonzero((pair >= 0) & (long >= 0))
        rank = pair[both] - self.first[context[both]].astype(np.int64)
        triple = self.long_followers.find(self.begin[long[both]].astype(np.int64) + rank)
        found[both[triple >= 0]] = self.full[triple[triple >= 0]]
        logs[known] = found
        new = np.ones(len(near), bool)
        new[known] = pair < 0
        return logs, new, seen


class Vocabulary:
    """What every task knows: the counts of the commonest words, all totals and how to deal out the events.

    Its size is bounded by ``KNOWN_WORDS``. A common word's place among them, from 1 for
    the commonest, stands for it in the events, which keeps these short.
    """

    def __init__(self, words: DataFrame):
        learned = words.where(F.col("word") >= 0)
        total = learned.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        self.learned, distinct = total
        tokens = words.where("word = -1").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        self.shards = tokens // SHARD_TOKENS + 1
        best = learned.orderBy(F.desc(F.col("word") == END), F.desc("n"), "word").limit(KNOWN_WORDS).toPandas()
        order = np.argsort(best["word"].to_numpy())
        self.words, self.ranks = best["word"].to_numpy(U64)[order], order + 1
        #: By place; 0 is for all other words.
        self.counts = np.concatenate([[0], best["n"].to_numpy(np.int64)])
        #: The logarithm that every word's probability has below the line.
        self.whole = float(np.log10(self.learned + distinct + 1))
        #: Inside a shard words are told apart by fewer bits, but enough for all of them.
        self.bits = min(42, max(int(distinct).bit_length(), KNOWN_WORDS.bit_length()) + 9)
        self.rare = 1 << (self.bits - 1)

    def places(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each word, or 0."""
        if not len(self.words):
            return np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(self.words, wanted), len(self.words) - 1)
        return np.where(self.words[at] == wanted, self.ranks[at], 0)


#: ``texts`` are places in the chunk. A row without events has what the common words tell about the chunk's texts.
EVENTS = "shard long, chunk long, packets long, near binary, far binary, word binary, texts binary, keys binary, n_tokens binary, n_known binary, base binary"
#: Sums by place in the chunk, or a single token whose word has to be looked up. Packets sent and answered add up to 0.
ANSWERS = "chunk long, packets long, keys binary, n_tokens binary, n_known binary, base binary, score binary, text long, word long"
SUMS = "chunk long, text long, key long, copies long, n_tokens long, n_known long, base double, score double"


def _rows(columns: str, rows: list[dict] | dict) -> pd.DataFrame:
    """Rows with all ``columns``; those not given are missing."""
    return pd.DataFrame(rows, columns=[column.split()[0] for column in columns.split(", ")])


def _pressed(values: np.ndarray, kind: type) -> bytes:
    return zstandard.compress(values.astype(kind).tobytes(), 1)


def _events(batches: Iterator[pd.DataFrame], vocabulary: Vocabulary) -> Iterator[pd.DataFrame]:
    """The events of each chunk by shard, and one row with what the common words tell about its texts.

    A word that is not common has one more event, with itself as the context and nothing after it, which counts it."""
    before, after, rare = np.full(3, BEGIN, U64), np.full(1, END, U64), U64(vocabulary.rare)
    for keys, texts in _batched(batches):
        flat = np.concatenate([part for text in texts for part in (before, text, after)])
        place = vocabulary.places(flat)
        short = np.where((place > 0) | (flat == BEGIN), place.astype(U64), flat % rare + rare)
        at = np.flatnonzero(flat != BEGIN)
        tokens = np.array([len(text) + 1 for text in texts])
        doc = np.repeat(np.arange(len(texts)), tokens)
        common = place[at] > 0
        base = np.bincount(doc[common], np.log10(vocabulary.counts[place[at[common]]] + 1), len(texts))

        pair = (flat[at - 2] * U64(0x9E3779B97F4A7C15) ^ flat[at - 1]) * U64(0xC2B2AE3D27D4EB4F)
        pair ^= pair >> U64(32)
        own = flat[at[~common]]
        nothing = np.zeros(len(own), U64)
        near = np.concatenate([pair >> U64(32) | PAIR, own])
        far, word = np.concatenate([short[at - 3], nothing]), np.concatenate([short[at], nothing])
        text = (doc * 2 + (keys[doc] & 1)).astype(U64)
        text = np.concatenate([text, text[~common]])
        shard = np.concatenate([pair, own]) % U64(vocabulary.shards)
        order = np.argsort(shard, kind="stable")
        found, first = np.unique(shard[order], return_index=True)
        # The same texts in the same order always make the same chunk.
        chunk = xxhash.xxh64_intdigest(keys.tobytes()) >> 1
        rows = [{
            "shard": chunk % vocabulary.shards, "chunk": chunk, "packets": len(found), "keys": keys.tobytes(),
            "n_tokens": _pressed(tokens, np.int64), "n_known": _pressed(np.bincount(doc[common], minlength=len(texts)), np.int64),
            "base": _pressed(base, np.float64),
        }]
        for number, inside in zip(found, np.split(order, first[1:]), strict=True):
            packed = {name: _packed(values[inside]) for name, values in (("near", near), ("far", far), ("word", word), ("texts", text))}
            rows.append({"shard": int(number), "chunk": chunk, "packets": -1} | packed)
        yield _rows(EVENTS, rows)


def _scored_shard(parts: list[tuple], vocabulary: Vocabulary) -> Iterator[pd.DataFrame]:
    """Learn from the shard's events and answer each chunk with the sums of its texts."""
    near, far, word = (np.concatenate([_unpacked(getattr(part, name)) for part in parts]) for name in ("near", "far", "word"))
    texts = [_unpacked(part.texts).astype(np.int32) for part in parts]
    chunks, sizes = np.array([part.chunk for part in parts]), np.array([int(own.max() >> 1) + 1 for own in texts])
    first = np.cumsum(sizes) - sizes
    part = np.repeat(np.arange(len(parts), dtype=np.int32), [len(own) for own in texts])
    text = np.concatenate(texts)
    learn, text = (text & 1).astype(bool), text >> 1
    del texts
    trie = ContextTrie(near[learn], far[learn], word[learn], vocabulary.bits)
    logs, new, seen = np.zeros(len(text)), np.zeros(len(text), bool), np.zeros(len(text), np.int64)
    logs[learn], new[learn], seen[learn] = trie.learned
    logs[~learn], new[~learn], seen[~learn] = trie.score(near[~learn], far[~learn], word[~learn])
    del trie, far
    # Events that only count a word have no probability.
    counting = near < PAIR
    logs[counting], new[counting] = 0, False
    common = word[new] < vocabulary.rare
    own = np.where(common, word[new], 0).astype(np.int64)
    logs[new] += np.log10(vocabulary.counts[own] + 1) - vocabulary.whole
    rare = counting & (seen > 0)
    sums = {"n_known": (rare, np.int64), "base": (np.where(rare, np.log10(seen + 1), 0.0), np.float64), "score": (logs, np.float32)}
    answers = {"chunk": chunks, "packets": -1}
    for name, (values, kind) in sums.items():
        total = np.bincount(first[part] + text, values, sizes.sum())
        answers[name] = [_pressed(own, kind) for own in np.split(total, first[1:])]
    yield _rows(ANSWERS, answers)
    lacking = np.flatnonzero(new)[~common]
    yield _rows(ANSWERS, {"chunk": chunks[part[lacking]], "text": text[lacking], "word": word[lacking].astype(np.int64)})


def _scored(batches: Iterator[pd.DataFrame], vocabulary: Vocabulary) -> Iterator[pd.DataFrame]:
    """Take the shards one after another; their rows come in order."""
    shard, parts = None, []
    for batch in batches:
        about = batch["keys"].notna()
        yield _rows(ANSWERS, batch[about])
        for row in batch[~about].itertuples(index=False):
            if row.shard != shard and parts:
                yield from _scored_shard(parts, vocabulary)
                parts = []
            shard = row.shard
            parts.append(row)
    if parts:
        yield from _scored_shard(parts, vocabulary)


def _chunk_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the answers to each chunk, whose rows come one after another; one row per text."""
    kinds = {"n_tokens": np.int64, "n_known": np.int64, "base": np.float64, "score": np.float32}

    def finished() -> pd.DataFrame:
        if packets or keys is None:
            raise RuntimeError("the texts came in another order when a lost task was run again; store their table first")
        full = {name: np.pad(values, (0, len(keys) - len(values))) for name, values in sums.items()}
        return _rows(SUMS, {"chunk": chunk, "text": np.arange(len(keys)), "key": keys, "copies": copies} | full)

    chunk = None
    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.chunk != chunk:
                if chunk is not None:
                    yield finished()
                chunk, packets, copies, keys = row.chunk, 0, 0, None
                sums = {name: np.zeros(0, np.float64 if kind is np.float32 else kind) for name, kind in kinds.items()}
            packets += row.packets
            if row.keys is not None:
                keys, copies = np.frombuffer(row.keys, np.int64), copies + 1
            for name, kind in kinds.items():
                if (pressed := getattr(row, name)) is not None:
                    values = np.frombuffer(zstandard.decompress(pressed), kind)
                    sums[name] = np.pad(sums[name], (0, max(0, len(values) - len(sums[name]))))
                    sums[name][: len(values)] += values
    if chunk is not None:
        yield finished()


def score_documents(documents: DataFrame, learn: Column) -> DataFrame:
    """Score every text under word statistics of the texts for which ``learn`` is true.

    A text's tokens are its words, cut at ASCII white space with A-Z as a-z, and one end. Gives doc_id with n_tokens;
    n_known, the tokens that were learned; train_tokens, the number of learned ones; base_score, the logarithm
    (base 10) of the text's probability by single words with one added to each count; and score, that by the
    n-gram model: what follows the three words before a token, smoothed by what follows the last two, and that by
    single words. The probabilities of all tokens after a context add up to one
    at most. NULL texts are empty. Repeated rows and NULL ids are scored like any other. Where ``learn`` is NULL
    nothing is learned. Other columns are ignored.

    The table has to give its rows in the same order whenever it is read, as stored tables do. If a lost task gets them
    in another order, the job fails.
    """
    folder = new_run_dir(documents.sparkSession, "ngram_scores")
    # The last bit tells whether a text is learned from.
    key = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(-2)) + F.coalesce(learn, F.lit(False)).cast("long")
    texts = documents.select(key.alias("key"), "text")
    counted = texts.mapInPandas(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = write_table(counted, f"{folder}/words")
    vocabulary = Vocabulary(words)
    events = texts.mapInPandas(lambda batches: _events(batches, vocabulary), EVENTS)
    shards = events.repartition("shard").sortWithinPartitions("shard")
    answers = write_table(shards.mapInPandas(lambda batches: _scored(batches, vocabulary), ANSWERS), f"{folder}/answers")
    packets = answers.where("word IS NULL").drop("text", "word").repartition("chunk").sortWithinPartitions("chunk")

    short = F.col("word").bitwiseAND(F.lit(vocabulary.rare - 1)) + F.lit(vocabulary.rare)
    counts = words.where("word >= 0").groupBy(short.alias("word")).agg(F.sum("n").alias("n"))
    lacking = answers.select("chunk", "text", "word").join(counts, "word").select("chunk", "text", F.log10(F.col("n") + 1).alias("score"))
    parts = packets.mapInPandas(_chunk_sums, SUMS).unionByName(lacking, allowMissingColumns=True)
    totals = [F.sum(name).alias(name) for name in ("copies", "n_tokens", "n_known", "base", "score")]
    # Repeated rows share a key, and the sums then hold each of them.
    totals = parts.groupBy("chunk", "text").agg(F.max("key").alias("key"), *totals).groupBy("key").agg(*totals)
    each = {name: F.col(name) / F.col("copies") for name in ("n_tokens", "n_known", "base", "score")}
    return documents.select("doc_id", key.alias("key")).join(totals, "key").select(
        "doc_id", each["n_tokens"].cast("long").alias("n_tokens"), each["n_known"].cast("long").alias("n_known"),
        F.lit(vocabulary.learned).cast("long").alias("train_tokens"),
        (each["base"] - each["n_tokens"] * vocabulary.whole).alias("base_score"), each["score"].alias("score"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from six sevenths of the documents and score all of them."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    found = score_documents(documents, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
