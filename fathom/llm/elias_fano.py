"""Sorted whole numbers in Elias-Fano form: about two bits each beyond their low bits.

The low bits are packed side by side. The high bits are written in unary into one bitmap, where a
directory of counts finds any one or zero. All look-ups take arrays of positions or values at once.
"""

from __future__ import annotations

from tempfile import TemporaryFile

import numpy as np

U64 = np.uint64


def memory_mapped(values: np.ndarray) -> np.ndarray:
    """``values`` moved to an unnamed scratch file, which vanishes with the last use of the result."""
    if not values.size:
        return values
    with TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Numbers below 2^width side by side in 64-bit words."""
    if not width or not len(values):
        return np.zeros(1, U64)
    at = np.arange(len(values), dtype=U64) * U64(width)
    word, shift = (at >> U64(6)).astype(np.int64), at & U64(63)
    words = np.zeros(int(word[-1]) + 2, U64)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    words[word[starts]] = np.bitwise_or.reduceat(values << shift, starts)
    over = np.flatnonzero(shift + U64(width) > 64)
    words[word[over] + 1] |= values[over] >> (U64(64) - shift[over])
    return words


def unpack_bits(words: np.ndarray, width: int, places: np.ndarray) -> np.ndarray:
    """The numbers at ``places`` of what :func:`pack_bits` made."""
    if not width:
        return np.zeros(len(places), U64)
    at = places.astype(U64) * U64(width)
    word, shift = (at >> U64(6)).astype(np.int64), at & U64(63)
    low = words[word] >> shift
    high = np.where(shift > 0, words[word + (shift > 0)] << ((U64(64) - shift) & U64(63)), U64(0))
    return (low | high) & U64((1 << width) - 1)


def _nth_bit(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the ``n``-th set bit (from 0) in each word, by halving."""
    place = np.zeros(len(words), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        low = words & U64((1 << half) - 1)
        count = np.bitwise_count(low).astype(np.int64)
        later = n >= count
        n = n - count * later
        place += half * later
        words = np.where(later, words >> U64(half), low)
    return place


class EliasFano:
    """A non-decreasing sequence of whole numbers below 2^64."""

    def __init__(self, values: np.ndarray):
        values = np.asarray(values, U64)
        self.n = n = len(values)
        top = int(values[-1]) if n else 0
        self.width = max(0, ((top + 1) // max(n, 1)).bit_length() - 1)
        self.low = memory_mapped(pack_bits(values & U64((1 << self.width) - 1), self.width))
        high = (values >> U64(self.width)).astype(np.int64)
        self.highest = int(high[-1]) if n else -1
        bits = np.zeros((n + self.highest + 2 + 63) // 64 * 64, bool)
        bits[high + np.arange(n)] = True
        self.bits = memory_mapped(np.packbits(bits, bitorder="little").view(U64))
        ones = np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)
        self.ones = memory_mapped(np.concatenate([[0], ones]))
        self.zeros = memory_mapped(np.arange(len(ones) + 1) * 64 - self.ones)

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.ones, places, "right") - 1
        high = word * 64 + _nth_bit(self.bits[word], places - self.ones[word]) - places
        return (high.astype(U64) << U64(self.width)) | unpack_bits(self.low, self.width, places)

    def _begin(self, high: np.ndarray) -> np.ndarray:
        """How many values have smaller high bits."""
        n = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, n, "right") - 1
        place = word * 64 + _nth_bit(~self.bits[word], n - self.zeros[word])
        return np.where(high > 0, place - n, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: its successor is sought among the numbers with its high bits."""
        found = np.full(len(values), -1, np.int64)
        values = values.astype(U64)
        near = np.flatnonzero((values >> U64(self.width)).astype(np.int64) <= self.highest) if self.n else np.zeros(0, np.int64)
        if not len(near):
            return found
        high, low = (values[near] >> U64(self.width)).astype(np.int64), values[near] & U64((1 << self.width) - 1)
        begin, end = self._begin(high), self._begin(high + 1)
        last = end.copy()
        open_ = np.flatnonzero(begin < end)
        while len(open_):
            middle = (begin[open_] + end[open_]) // 2
            less = unpack_bits(self.low, self.width, middle) < low[open_]
            begin[open_] = np.where(less, middle + 1, begin[open_])
            end[open_] = np.where(less, end[open_], middle)
            open_ = open_[begin[open_] < end[open_]]
        held = np.flatnonzero(begin < last)
        held = held[unpack_bits(self.low, self.width, begin[held]) == low[held]]
        found[near[held]] = begin[held]
        return found
