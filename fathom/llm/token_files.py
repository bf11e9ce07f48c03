"""Token files with direct access to every token.

Each file holds consecutive documents in ascending id order as directly addressable codes: an
id is cut into bytes, lowest first. Level 0 has the lowest byte of every token, level 1 the next
byte of the tokens that need one, and so on. A bitmap per level marks the tokens that continue,
and a rank directory counts the marks before each block, so any single token is found by one
look-up per level, without decoding its neighbours.

Layout (integers are little-endian unless noted)::

    magic "DACT", then big-endian: first document id (8), tokens (8), documents (4), levels (4)
    document ids (8 each), tokens per document (8 each)
    per level: chunks (8), chunk bytes, bitmap bytes, rank directory (8 per block)
    one closing line feed
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.tokenizing import given_id, plain_id, word_encoder
from fathom.sources.storage import new_run_dir
from fathom.sources.tables import table_path

MAGIC = b"DACT"
HEAD = struct.Struct(">4sqqii")
BLOCK_BYTES = 64  # bitmap bytes per entry of the rank directory
#: A file is closed once it holds this many tokens; a single longer document stays whole.
FILE_TOKENS = 8_000_000


def pack(doc_ids: list[int], tokens: list[np.ndarray]) -> bytes:
    """The file for these documents; ``tokens`` holds one array of unsigned ids for each."""
    left = np.concatenate(tokens).astype("<u4") if tokens else np.zeros(0, "<u4")
    levels = []
    total = len(left)
    while len(left) or not levels:
        more = left > 255
        bitmap = np.packbits(more, bitorder="little")
        ones = np.bitwise_count(np.pad(bitmap, (0, -len(bitmap) % BLOCK_BYTES))).reshape(-1, BLOCK_BYTES)
        before = np.cumsum(ones.sum(axis=1, dtype="<u8")) - ones.sum(axis=1, dtype="<u8")
        levels += [struct.pack("<q", len(left)), left.astype(np.uint8).tobytes(), bitmap.tobytes(), before.astype("<u8").tobytes()]
        left = left[more] >> 8
    head = HEAD.pack(MAGIC, doc_ids[0] if doc_ids else 0, total, len(doc_ids), len(levels) // 4)
    lengths = np.array([len(t) for t in tokens], "<i8")
    return b"".join([head, np.array(doc_ids, "<i8").tobytes(), lengths.tobytes(), *levels, b"\n"])


class TokenFile:
    """A token file in memory: its documents, all tokens at once, or any one token."""

    def __init__(self, content: bytes):
        magic, _, self.n_tokens, docs, levels = HEAD.unpack_from(content)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = HEAD.size
        self.doc_ids = np.frombuffer(content, "<i8", docs, at)
        self.lengths = np.frombuffer(content, "<i8", docs, at + 8 * docs)
        at += 16 * docs
        self.levels = []
        for _ in range(levels):
            (n,) = struct.unpack_from("<q", content, at)
            marks = -(-n // 8)
            blocks = -(-marks // BLOCK_BYTES)
            parts, at = [], at + 8
            for kind, count in ((np.uint8, n), (np.uint8, marks), ("<u8", blocks)):
                parts.append(np.frombuffer(content, kind, count, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def token(self, position: int) -> int:
        """The id at ``position``, from one chunk and one rank per level."""
        value = 0
        for depth, (chunks, bitmap, before) in enumerate(self.levels):
            value |= int(chunks[position]) << (8 * depth)
            byte, bit = divmod(position, 8)
            if not bitmap[byte] >> bit & 1:
                break
            start = byte - byte % BLOCK_BYTES
            inside = int(np.bitwise_count(bitmap[start:byte]).sum()) + (int(bitmap[byte]) & ((1 << bit) - 1)).bit_count()
            position = int(before[byte // BLOCK_BYTES]) + inside
        return value

    def tokens(self) -> np.ndarray:
        """All ids in order."""
        upper = np.zeros(0, "<u4")
        for chunks, bitmap, _ in reversed(self.levels):
            ids = chunks.astype("<u4")
            ids[np.flatnonzero(np.unpackbits(bitmap, count=len(ids), bitorder="little"))] |= upper << 8
            upper = ids
        return upper


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole text and write the ids, each document closed by ``end_id``, below ``folder``.

    ``documents`` needs doc_id and text; other columns are ignored. NULL and empty texts have the
    end id alone. Documents without an id come first; repeated ids follow one another. Documents are range-partitioned by id, so files follow one another in id order,
    and Spark's own committer writes them: a lost task leaves nothing behind. An empty table
    writes no token file.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer, True), np.uint32(end_id).tobytes()
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id)
                tokens.append(np.frombuffer(encoder.encode(text) + end, "<u4"))
                held += len(tokens[-1])
                if held >= FILE_TOKENS:
                    yield pd.DataFrame({"content": [pack(ids, tokens)]})
                    ids, tokens, held = [], [], 0
        if ids:
            yield pd.DataFrame({"content": [pack(ids, tokens)]})

    ordered = documents.select(plain_id(), "text").repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInPandas(encode, "content binary")
    # The text writer passes bytes through unchanged and ends each row, here each file, with a line feed.
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).option("lineSep", "\n").text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (tokens of all documents before it),
    n_tokens and tokens (little-endian unsigned 32-bit ids)."""
    files = spark.read.format("binaryFile").load(folder).where(F.length("content") > HEAD.size)

    def number(first: int, size: int):
        """A big-endian field of the head."""
        return F.conv(F.hex(F.substring("content", first, size)), 16, -10).cast("long")

    heads = files.select("path", number(5, 8).alias("first_doc"), number(13, 8).alias("n"))
    # One id may fill several files; those of a task are named in order.
    starts = heads.select("path", (F.sum("n").over(Window.orderBy("first_doc", "path")) - F.col("n")).alias("file_start"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                file = TokenFile(content)
                tokens, ends = file.tokens(), np.cumsum(file.lengths)
                for some in range(0, len(ends), 1000):
                    end, size = ends[some : some + 1000], file.lengths[some : some + 1000]
                    yield pd.DataFrame({
                        "path": path, "doc_id": file.doc_ids[some : some + 1000], "place": end - size, "n_tokens": size,
                        "tokens": [tokens[e - n : e].tobytes() for e, n in zip(end, size, strict=True)],
                    })

    documents = files.select("path", "content").mapInPandas(decode, "path string, doc_id long, place long, n_tokens long, tokens binary")
    # One short row per file: sending these along spares moving all tokens.
    return documents.join(F.broadcast(starts), "path").select(
        given_id(), (F.col("file_start") + F.col("place")).alias("start"), "n_tokens", "tokens"
    )


def token_file_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and give each document's place, length and checksum."""
    import os

    folder = f"{new_run_dir(spark, 'token_files')}/files"
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(spark.read.parquet(table_path(data_dir, "documents")), folder, path)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
