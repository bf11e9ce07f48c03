"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to four bytes long. A text's code length under a language
sums, byte by byte, the cost of the byte after its longest known context; a byte that the context has
not been followed by pays for the escape to the next shorter one. The language with the shortest code
wins. The counts are frozen after learning, so all costs are worked out once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.functions.columns import uniform_hash
from fathom.sources.tables import table_path

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
#: Bytes of the longest context, and with the byte after it.
ORDER = 4
SPAN = ORDER + 1
#: A byte without any model costs this many bits.
PLAIN_BITS = 8.0
#: Bytes of text that are scored at once.
CHUNK_BYTES = 1 << 20


def _spans(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the four before it as one number, and where each text begins.

    Every text starts after four spaces.
    """
    coded = [text.encode("utf-8", "replace") for text in texts]
    sizes = np.array([len(text) for text in coded])
    whole = np.frombuffer(b"".join(part for text in coded for part in (b" " * ORDER, text)), np.uint8).astype(np.uint64)
    span = np.zeros(max(len(whole) - ORDER, 0), np.uint64)
    for at in range(SPAN):
        span = (span << np.uint64(8)) | whole[at : len(whole) - ORDER + at]
    first = np.cumsum(sizes) - sizes
    own = np.arange(sizes.sum()) + np.repeat(np.arange(len(texts)) * ORDER, sizes)
    return span[own], first


def _last(spans: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` bytes of each span; a leading one tells spans of different lengths apart."""
    return (spans & np.uint64((1 << (8 * n)) - 1)) | np.uint64(1 << (8 * n))


class ContextModel:
    """Frozen code lengths in bits, one column per language.

    ``counts`` has lang, span (a byte string as a number, see :func:`_last`) and n. Each string stands for its last
    byte after the others, with its cost, and for a context, with the cost of escaping from it.
    """

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        self.spans, row = np.unique(counts["span"].to_numpy(np.uint64), return_inverse=True)
        n = np.zeros((len(self.spans), len(self.languages)))
        n[row, np.searchsorted(self.languages, counts["lang"])] = counts["n"]
        lengths = np.array([(int(span).bit_length() - 1) // 8 for span in self.spans], int)
        context = np.searchsorted(self.spans, self.spans >> np.uint64(8))
        total, kinds = np.zeros_like(n), np.zeros_like(n)
        np.add.at(total, context[lengths > 0], n[lengths > 0])
        np.add.at(kinds, context[lengths > 0], n[lengths > 0] > 0)
        # Escape method C: a context with k different followers escapes like k further counts.
        whole = np.maximum(total + kinds, 1)
        self.escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / whole), 0.0).astype(np.float32)
        self.cost = np.full(n.shape, PLAIN_BITS, np.float32)
        for length in range(1, SPAN + 1):
            at = np.flatnonzero(lengths == length)
            shorter = np.searchsorted(self.spans, _last(self.spans[at], length - 1))
            seen = -np.log2(np.maximum(n[at], 1) / whole[context[at]])
            self.cost[at] = np.where(n[at] > 0, seen, self.escape[context[at]] + self.cost[shorter])

    def _find(self, spans: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.spans, spans), len(self.spans) - 1)
        return np.where(self.spans[at] == spans, at, -1)

    def bits(self, spans: np.ndarray) -> np.ndarray:
        """The cost of each span's last byte after the bytes before it, per language."""
        found = np.zeros((len(spans), len(self.languages)), np.float32)
        left = np.arange(len(spans))
        for length in range(SPAN, 0, -1):
            at = self._find(_last(spans[left], length))
            found[left[at >= 0]] += self.cost[at[at >= 0]]
            left = left[at < 0]
            if not len(left):
                return found
            context = self._find(_last(spans[left] >> np.uint64(8), length - 1))
            found[left[context >= 0]] += self.escape[context[context >= 0]]
        found[left] += PLAIN_BITS
        return found

    def score(self, texts: list[str]) -> list[tuple[str, float, float]]:
        """Per text the language, its share of the probability (0 to 1) and its bits per byte."""
        if not texts:
            return []
        spans, first = _spans(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for at in range(0, len(spans), CHUNK_BYTES):
            bits = self.bits(spans[at : at + CHUNK_BYTES])
            begin = int(np.searchsorted(first, at, "right")) - 1
            end = int(np.searchsorted(first, at + len(bits)))
            total[begin:end] += np.add.reduceat(bits, np.maximum(first[begin:end] - at, 0), axis=0, dtype=np.float64)
        best = total.argmin(axis=1)
        least = total[np.arange(len(texts)), best]
        share = 1 / np.exp2(np.maximum(least[:, None] - total, -1000)).sum(axis=1)
        sizes = np.diff(first, append=len(spans))
        return [(self.languages[b], float(s), float(n)) for b, s, n in zip(best, share, least / sizes, strict=True)]


def learn_languages(documents: DataFrame, texts: int = 500, least: int = 2) -> ContextModel:
    """Count the byte contexts of up to ``texts`` whole texts of each ``lang``, drawn by a hash of the text.

    Each language's share of texts is set so that about twice as many pass, wherever they lie, and copies count once;
    the first ones by hash are taken. Rows with a NULL text or lang add nothing. Strings of bytes seen fewer than ``least`` times are left out. What
    reaches the driver is the model, whose size is bounded by that of the drawn texts.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang")["text"]:
                spans, _ = _spans(list(own))
                for length in range(SPAN + 1):
                    found, n = np.unique(_last(spans, length), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "span": found.astype(np.int64), "n": n})

    labelled = documents.select("lang", "text").where(F.col("lang").isNotNull() & (F.col("text") != ""))
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("size"))  # one row per language
    place = uniform_hash(0, "text")
    near = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("size") <= 2 * texts).select("lang", "text").distinct()
    order = Window.partitionBy("lang").orderBy(place, "text")
    drawn = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts).select("lang", "text")
    counted = drawn.mapInPandas(count, "lang string, span long, n long").groupBy("lang", "span").agg(F.sum("n").alias("n"))
    return ContextModel(counted.where(F.col("n") >= least).toPandas())


def identify_languages(documents: DataFrame, model: ContextModel) -> DataFrame:
    """``documents`` with lang_pred, lang_score (0 to 1) and lang_bits (code length per byte).

    Only ``text`` is read. A text that is NULL, empty or without a letter is ``und`` with score 0. Columns of these
    names in the input are replaced.
    """

    @F.pandas_udf("lang_pred string, lang_score double, lang_bits double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = [(UNKNOWN, 0.0, 0.0)] * len(texts)
        held, size = [], 0
        for at, text in enumerate(texts):
            if model.languages and text and _LETTER.search(text):
                held.append(at)
                size += len(text)
            if held and (size > CHUNK_BYTES or at == len(texts) - 1):
                for place, result in zip(held, model.score([texts.iloc[h] for h in held]), strict=True):
                    found[place] = result
                held, size = [], 0
        return pd.DataFrame(found, columns=["lang_pred", "lang_score", "lang_bits"])

    # Spark copies a deterministic function into filters on its result, and so would score each text twice.
    return documents.withColumn("__found", predict.asNondeterministic()("text")).select(
        *[F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "lang_score", "lang_bits")], "__found.*"
    )


def held_out(doc_id: Column) -> Column:
    """A repeatable third of the documents, kept from learning."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages on two thirds of the documents and predict the language of every document."""
    documents = spark.read.parquet(table_path(data_dir, "documents"))
    model = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
