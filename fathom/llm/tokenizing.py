"""Fast exact encoding with public BPE tokenizers.

Byte-pair merges never cross the pieces that a tokenizer's split pattern cuts, and those pieces
never cross a single space before a word. So each distinct word is merged once by the tokenizers
library and its ids are reused, which gives the same ids as encoding the whole text.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable
from unicodedata import normalize

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The byte-level alphabet: bytes that don't print have stand-ins from code point 256 on.
_UNPRINTED = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_ALPHABET = {b: 256 + n for n, b in enumerate(_UNPRINTED)}
_SPACE = chr(_ALPHABET[32])
#: The split patterns of the two kinds of tokenizer, for ASCII words and for others.
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_SPACED = rf"{_CONTRACTIONS}| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
_BARE = rf"{_CONTRACTIONS}|[a-z]+|[0-9]|[^\sa-z0-9]+"
_SPACED_ANY = rf"{_CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+"
_BARE_ANY = rf"{_CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^\s\p{{L}}\p{{N}}]+"
#: Longer words are too rare to remember.
LONGEST_KEPT = 64
#: White space on which Python's patterns and the library may differ.
_RARE_SPACE = re.compile(r"[^\S \t-\r]")
#: A space that is not followed by a word: such texts are cut by a pattern instead of at each space.
_ODD_SPACE = re.compile(r" (?:\s|\Z)")
_BEFORE_WORD = re.compile(r"(?= \S)")
#: Stands for a missing id where ids are plain 64-bit numbers.
NO_ID = -(1 << 63)


def plain_id() -> Column:
    """doc_id without NULLs, so that no id is turned into a floating-point number on its way to Python."""
    return F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id")


def given_id() -> Column:
    """doc_id as it was before :func:`plain_id`."""
    return F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id")


class _Known(dict):
    """Remembered ids by word. Words that were not met since the last :meth:`turn` but one are forgotten."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode, self.before = encode, {}

    def __missing__(self, word: str) -> bytes:
        if (ids := self.before.get(word)) is None:
            ids = self.encode(word)
        if len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def turn(self) -> None:
        self.before = dict(self)
        self.clear()


class WordEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit bytes.

    ``spaced`` tells that the vocabulary has words with their leading space (byte-level BPE);
    otherwise case and white space are dropped. Strings of added tokens get those tokens' ids.
    About ``cache_words`` distinct words and pieces are remembered, none longer than ``LONGEST_KEPT``. Beyond
    that, those not met lately are forgotten.
    """

    def __init__(self, path: str, spaced: bool, cache_words: int = 500_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.merge = self.tokenizer.model.tokenize
        self.spaced, self.cache_words = spaced, cache_words
        self.lead = " " if spaced else ""
        self.ascii_pieces = re.compile(_SPACED if spaced else _BARE, re.ASCII).findall
        self.any_pieces = regex.compile(_SPACED_ANY if spaced else _BARE_ANY).findall
        self.words, self.pieces = _Known(self._encode_led), _Known(self._merge_piece)

    def _encode_led(self, word: str) -> bytes:
        """Ids of a word with its lead. Plain letters are one piece."""
        if word.isascii() and word.isalpha():
            return self._merge_shown(_SPACE + word if self.spaced else word.lower())
        return self._encode_word(self.lead + word)

    def _encode_word(self, word: str) -> bytes:
        if word.isascii():
            pieces = self.ascii_pieces(word if self.spaced else word.lower())
        elif self.spaced:
            pieces = self.any_pieces(word)
        else:
            pieces = self.any_pieces("".join(map(str.lower, normalize("NFC", word))))
        if len(pieces) == 1:
            return self._merge_piece(pieces[0])
        # A plain word's ids are those of the same piece with its lead, so both share their entries.
        words, lead = self.words, self.lead
        return b"".join([
            words[piece[len(lead) :]] if piece.startswith(lead) and piece[len(lead) :].isalpha() and piece.isascii() else self.pieces[piece]
            for piece in pieces
        ])

    def _merge_piece(self, piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():
            shown = piece.replace(" ", _SPACE)
        else:
            shown = piece.encode().decode("latin-1").translate(_ALPHABET)
        return self._merge_shown(shown)

    def _merge_shown(self, shown: str) -> bytes:
        return array("I", [token.id for token in self.merge(shown)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole ``text``; NULL and empty texts have none."""
        if not text:
            return b""
        if _RARE_SPACE.search(text) or any(token in text for token in self.added):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if len(self.words) + len(self.pieces) > self.cache_words // 2:
            self.words.turn()
            self.pieces.turn()
        if not self.spaced:
            head, words = b"", text.split()
        elif _ODD_SPACE.search(text):
            return b"".join(map(self._encode_word, _BEFORE_WORD.split(text)))
        else:
            first, *words = text.split(" ")
            head = self._encode_word(first)
        return head + b"".join(map(self.words.__getitem__, words))


@functools.cache
def word_encoder(path: str, spaced: bool) -> WordEncoder:
    """The encoder of this Python process, loaded once and kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(path, spaced)
