"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.tokenizing import given_id, plain_id, word_encoder
from fathom.sources.tables import table_path

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
ROWS = 2000  # pieces per batch that goes back to Spark


class Packer:
    """Keeps ``windows`` open sequences of ``size`` tokens and closes them as they fill.

    A piece goes whole into the window that it fills best. If it fits in none, the fullest window
    is topped up with the piece's head and emitted, and the rest is placed anew. So only those
    documents are cut, and every emitted window is full.
    """

    def __init__(self, size: int, windows: int):
        self.size, self.room = size, [size] * windows
        self.held: list[list[tuple]] = [[] for _ in range(windows)]
        self.done: list[tuple] = []
        self.sequences = 0

    def _put(self, at: int, piece: tuple) -> None:
        self.held[at].append(piece)
        self.room[at] -= piece[2]
        if not self.room[at]:
            self._emit(self.held[at])
            self.held[at], self.room[at] = [], self.size

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece[:4], self.sequences, offset, piece[4]))
            offset += piece[2]
        self.sequences += 1

    def add(self, doc_id: int, tokens: bytes) -> None:
        """Place a document; ``tokens`` are 4 bytes each."""
        total, start = len(tokens) // 4, 0
        while start < total:
            left = min(total - start, self.size)
            fitting = [(room, at) for at, room in enumerate(self.room) if room >= left]
            room, at = min(fitting) if fitting else min((room, at) for at, room in enumerate(self.room))
            length = min(left, room)
            self._put(at, (doc_id, start, length, total, tokens[4 * start : 4 * (start + length)]))
            start += length

    def finish(self) -> None:
        """Merge the open windows into full ones. The last rest is cut at powers of two, which need no padding."""
        pieces = [piece for held in self.held for piece in held][::-1]
        left = sum(piece[2] for piece in pieces)
        while left:
            want = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= want
            window = []
            while want:
                doc_id, start, length, total, tokens = pieces.pop()
                if length > want:
                    pieces.append((doc_id, start + want, length - want, total, tokens[4 * want :]))
                    length, tokens = want, tokens[: 4 * want]
                window.append((doc_id, start, length, total, tokens))
                want -= length
            self._emit(window)


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, size: int = 2048, windows: int = 32) -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and pack all into sequences of ``size`` tokens.

    ``documents`` needs doc_id and text; other columns are ignored. Returns one row per piece of
    a document: its place in the document, its sequence and place there, and its tokens
    (little-endian unsigned 32-bit ids). NULL and empty texts are the end id alone; repeated rows
    are packed each on its own, and a NULL doc_id stays NULL; an empty table gives no rows. Each partition packs its rows in one
    pass with ``windows`` open sequences, so memory doesn't grow with the partition.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_encoder(tokenizer, False), np.uint32(end_id).tobytes()
        packer, first = Packer(size, windows), TaskContext.get().partitionId() << 33
        columns = [field.split()[0] for field in PIECES.split(", ")]

        def rows() -> pd.DataFrame:
            frame = pd.DataFrame(packer.done, columns=columns)
            frame["sequence_id"] += first
            packer.done = []
            return frame

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                packer.add(doc_id, encoder.encode(text) + end)
                if len(packer.done) >= ROWS:
                    yield rows()
        packer.finish()
        if packer.done:
            yield rows()

    packed = documents.select(plain_id(), "text").mapInPandas(pack, PIECES)
    return packed.select(given_id(), *packed.columns[1:])


def packed_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and give each piece's place and checksum."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(table_path(data_dir, "documents")), path, end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
