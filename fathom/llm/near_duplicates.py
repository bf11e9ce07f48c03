"""Near-duplicate documents by SimHash fingerprints.

Two 64-bit fingerprints that differ in at most three bits share at least five of their eight bytes.
Any five of eight positions contain one of the eight position triples below, so an inverted index on
the bytes at those triples brings every such pair together. Within a list the shared bytes are tallied,
pairs below five are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators.components import connected_components
from fathom.sources.storage import new_run_dir, write_table
from fathom.sources.tables import table_path

#: Five positions leave three in one half of the word, whichever they are.
TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def simhash(text: str | None, shingle: int = 3) -> int:
    """Bit i is set if it is set in over half of the shingles' hashes; zero without words.

    Words are runs without ASCII white space, A-Z in lower case. Shingles are ``shingle`` words in a
    row joined by spaces, repeats included; fewer words give one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    grams = map(b" ".join, zip(*(words[i : i + n] for i in range(shingle)), strict=True)) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(gram, 42) for gram in grams), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and the fingerprint of each whole text as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text, shingle) for text in texts], np.uint64).astype(np.int64))

    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def link_list(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that join exactly those fingerprints of one posting list that pairs within ``bits`` bits connect.

    Each fingerprint is compared with those not reached yet, so a list of n gives less than n links.
    """
    links, rest, reached = [], prints, []
    while len(rest) or reached:
        if not reached:
            reached.append(rest[-1])
            rest = rest[:-1]
        one = reached.pop()
        differing = rest ^ one
        shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = np.flatnonzero(shared >= 8 - bits)
        near = near[np.bitwise_count(differing[near]) <= bits]
        if len(near):
            links += [(int(one), int(other)) for other in rest[near]]
            reached += list(rest[near])
            rest = np.delete(rest, near)
    return links


def fingerprint_links(prints: DataFrame, bits: int = 3) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in ``prints`` that connect all pairs within ``bits`` (at most 3) bits."""
    if not 0 <= bits <= 3:
        raise ValueError("the index finds pairs that differ in at most 3 bits")

    def at(position: int):
        return F.shiftrightunsigned("fingerprint", 8 * position).bitwiseAND(F.lit(255))

    keys = [F.lit(n) * (1 << 24) + at(a) * 65536 + at(b) * 256 + at(c) for n, (a, b, c) in enumerate(TRIPLES)]
    postings = prints.select(F.explode(F.array(*keys)).alias("key"), "fingerprint")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Posting lists arrive one after another; only the current one is kept."""
        key, held = None, []
        for batch in batches:
            keys, values = batch["key"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            links = []
            for start, stop in zip(starts, np.r_[starts[1:], len(keys)], strict=True):
                if keys[start] != key:
                    if sum(map(len, held)) > 1:
                        links += link_list(np.concatenate(held), bits)
                    key, held = keys[start], []
                held.append(values[start:stop])
            yield pd.DataFrame(np.array(links, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])
        if sum(map(len, held)) > 1:
            yield pd.DataFrame(np.array(link_list(np.concatenate(held), bits), np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return postings.repartition("key").sortWithinPartitions("key").mapInPandas(link, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id: the smallest doc_id reachable over fingerprints within ``bits`` bits.

    ``documents`` needs doc_id and text. NULL, empty and blank texts have fingerprint zero and form
    one group with all that is near it. Copies share a fingerprint, which is compared once however many
    there are. An empty table gives no rows.
    """
    spark = documents.sparkSession
    prints = write_table(with_fingerprints(documents, shingle), new_run_dir(spark, "fingerprints"))
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(fingerprint_links(firsts.select("fingerprint"), bits))
    linked = firsts.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    of_print = linked.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints of 3-word shingles differ in at most 3 bits."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
