"""Removing passages that an earlier document already has.

Suffix automata of reference passages tell, word by word, how long the text before it also stands in an
earlier document; runs of ``window`` words or more are removed. The reference is the corpus itself, so it
can't be broadcast. Instead it is cut into shards that meet just the documents they can match:

1. Every window of words has an anchor, the smallest hash of the short word groups in it. Equal windows
   have equal anchors, so only passages whose anchor stands in two documents go on.
2. Passages with the same anchor form a shard. Its documents stream past in id order: each is matched
   against the automaton, then adds the words that were new to it.
3. A shard with many documents is first split into parts of its own; what was new in each part then
   streams past once more. The first document with a window is new in its part, so no match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.sources.storage import new_run_dir, write_table
from fathom.sources.tables import table_path

GROUP = 8  # words hashed together for an anchor
PART_PASSAGES = 2000  # passages of one anchor that stream through one automaton
_MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters other than ASCII white space."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: anchor, first window and the one after the last."""
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 3
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    groups = np.zeros(len(words) - GROUP + 1, np.uint64)
    for at in range(GROUP):
        groups = groups * _MIX + hashes[at : at + len(groups)]
    groups ^= groups >> np.uint64(29)
    groups *= _MIX
    span, least = window - GROUP + 1, groups
    reach = 1
    while reach * 2 <= span:  # least[i] covers the groups from i to i + reach - 1
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < span:
        least = np.minimum(least[: reach - span], least[span - reach :])
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return least[starts].view(np.int64), starts, np.r_[starts[1:], len(least)]


class SuffixAutomaton:
    """All word sequences of the passages added so far."""

    def __init__(self):
        self.next: list[dict] = [{}]
        self.link, self.length = [-1], [0]
        self.passages = 0

    def add(self, words: list[bytes]) -> None:
        self.passages += 1
        last = 0
        # A number never equals a word, so no match runs from one passage into the next.
        for word in (*words, self.passages):
            last = self._extend(last, word)

    def _state(self, following: dict, link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word) -> int:
        if (known := self.next[last].get(word)) is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        new, at = self._state({}, 0, self.length[last] + 1), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            known = self.next[at][word]
            self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, known, word)
        return new

    def _split(self, at: int, known: int, word) -> int:
        """Give the shorter sequences of state ``known`` a state of their own."""
        clone = self._state(dict(self.next[known]), self.link[known], self.length[at] + 1)
        self.link[known] = clone
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = clone
            at = self.link[at]
        return clone

    def covered(self, words: list[bytes], window: int) -> list[tuple[int, int]]:
        """Maximal stretches of ``words`` in which every run of ``window`` words is known. They may overlap."""
        found: list[tuple[int, int]] = []
        state = matched = 0
        for stop, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if (after := self.next[state].get(word)) is not None:
                state, matched = after, matched + 1
            if matched >= window:
                if found and found[-1][1] == stop - 1:
                    found[-1] = (found[-1][0], stop)
                else:
                    found.append((stop - window, stop))
        return found


def fresh(size: int, known: list[tuple[int, int]], window: int) -> list[tuple[int, int]]:
    """Stretches of ``size`` words that hold every window not inside a known one."""
    found, at = [], 0
    for start, stop in known:
        if start > at:
            found.append((at, start + window - 1))
        at = stop - window + 1
    if size - at >= window:
        found.append((at, size))
    return found


PASSAGE = "anchor long, part int, parts int, doc_id long, first int, words binary"


def _match(window: int, hand_on: bool):
    """Stream passages, sorted by shard and document, past each shard's automaton.

    Gives the stretches to remove (``words`` is NULL) and, for split shards, what was new.
    """

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = doc = None
        automaton, seen, new = SuffixAutomaton(), set(), []
        for batch in batches:
            out = []
            for anchor, part, parts, doc_id, first, text in zip(*(batch[c] for c in batch.columns), strict=True):
                if (anchor, part) != shard:
                    shard, doc = (anchor, part), doc_id
                    automaton, seen, new = SuffixAutomaton(), set(), []
                elif doc_id != doc:  # a document isn't compared with itself
                    for piece in new:
                        automaton.add(piece)
                    seen.update(b" ".join(piece) for piece in new)
                    doc, new = doc_id, []
                words = text.split(b" ")
                # A passage that was added as it is needs no walk.
                stretches = [(0, len(words))] if text in seen else automaton.covered(words, window)
                out += [(anchor, 0, 1, doc_id, first + start, first + stop, None) for start, stop in stretches]
                for start, stop in fresh(len(words), stretches, window):
                    new.append(words[start:stop])
                    if hand_on and parts > 1:
                        out.append((anchor, 0, 1, doc_id, first + start, first + stop, b" ".join(words[start:stop])))
            yield pd.DataFrame(out, columns=["anchor", "part", "parts", "doc_id", "first", "stop", "words"])

    return match


def repeated_stretches(documents: DataFrame, window: int = 50) -> DataFrame:
    """Stretches of words (doc_id, first, stop) covered by windows that stand in a document with a smaller id.

    Stretches of one document may overlap.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "passages")
    texts = documents.select("doc_id", "text")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                runs = [anchors(words_of(text), window) for text in some["text"]]
                yield pd.DataFrame({
                    "doc_id": np.repeat(some["doc_id"].to_numpy(), [len(run[0]) for run in runs]),
                    **{name: np.concatenate([run[n] for run in runs]) for n, name in enumerate(("anchor", "first", "last"))},
                })

    runs = write_table(texts.mapInPandas(find, "doc_id long, anchor long, first int, last int"), f"{folder}/anchors")
    shared = runs.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
    shared = shared.where("a < b").select("anchor", F.ceil(F.col("n") / PART_PASSAGES).cast("int").alias("parts"))
    columns = ("anchor", "parts", "first", "last")
    by_doc = runs.join(shared, "anchor").groupBy("doc_id").agg(*[F.collect_list(c).alias(c) for c in columns])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                out = []
                for doc_id, text, *lists in zip(*(batch[c].iloc[at : at + 200] for c in ("doc_id", "text", *columns)), strict=True):
                    words = words_of(text)
                    for anchor, parts, first, last in zip(*lists, strict=True):
                        part = xxhash.xxh3_64_intdigest(str(doc_id)) % int(parts)
                        out.append((anchor, part, parts, doc_id, first, b" ".join(words[first : last + window - 1])))
                yield pd.DataFrame(out, columns=["anchor", "part", "parts", "doc_id", "first", "words"])

    def stream(passages: DataFrame, hand_on: bool) -> DataFrame:
        ordered = passages.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "doc_id", "first")
        return ordered.mapInPandas(_match(window, hand_on), PASSAGE.replace("words", "stop int, words"))

    # The anchors are the small side: hashing them spares a sort of the texts.
    passages = texts.join(by_doc.hint("shuffle_hash"), "doc_id").mapInPandas(cut, PASSAGE)
    matched = write_table(stream(passages, True), f"{folder}/matched")
    handed_on = matched.where("words IS NOT NULL").drop("stop")
    return matched.where("words IS NULL").unionByName(stream(handed_on, False)).select("doc_id", "first", "stop")


def remove_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """``documents`` without the words of passages that also stand in a document with a smaller id.

    Adds n_words and n_removed; ``text`` becomes the kept words joined by single spaces. Words are compared as
    they are. Windows are judged on the input, so a chain of copies leaves the first one whole. Repeats inside one document
    stay. NULL texts have no words; doc_id must be unique; other columns pass through.
    """
    stretches = repeated_stretches(documents, window).distinct().groupBy("doc_id")
    spans = stretches.agg(F.collect_list("first").alias("__first"), F.collect_list("stop").alias("__stop"))
    spans = spans.withColumnRenamed("doc_id", "__doc_id").hint("shuffle_hash")
    joined = documents.join(spans, F.col("doc_id") == F.col("__doc_id"), "left")

    @F.pandas_udf("text string, n_words long, n_removed long")
    def keep(texts: pd.Series, firsts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        out = []
        for text, first, stop in zip(texts, firsts, stops, strict=True):
            words = words_of(text)
            total = len(words)
            if first is not None:
                gone = np.zeros(total + 1, np.int64)
                np.add.at(gone, first, 1)
                np.add.at(gone, stop, -1)
                words = [words[at] for at in np.flatnonzero(np.cumsum(gone[:-1]) == 0)]
            out.append((b" ".join(words).decode("utf-8", "surrogatepass"), total, total - len(words)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_words", "n_removed")]
    return joined.select(*others, keep("text", "__first", "__stop").alias("__kept")).select(*others, "__kept.*")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 50 words or more from all documents and digest what is kept."""
    documents = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
