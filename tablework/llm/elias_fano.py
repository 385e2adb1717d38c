"""Compressed sorted integers with vectorised search."""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


class EliasFano:
    """Strictly increasing 64-bit integers in about two bits each besides their low bits.

    The low bits are packed side by side; the high bits are a bitmap in which
    the k-th zero ends the k-th bucket of equal high parts. A directory of
    zeros per 64-bit word finds a bucket without decoding anything before it.
    """

    def __init__(self, values: np.ndarray, bits: int):
        """``bits``: all values are below ``2**bits``."""
        values = values.astype(np.uint64)
        self.size = len(values)
        self.low_bits = max(0, min(bits - max(self.size, 1).bit_length() + 1, 63))
        low, high = self._split(values)
        buckets = 1 << (bits - self.low_bits)
        ones = high.astype(np.int64) + np.arange(self.size)
        flags = np.zeros((self.size + buckets + 64) // 64 * 64, np.uint8)
        flags[ones] = 1
        self.high = np.packbits(flags, bitorder="little").view(np.uint64)
        self.zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(self.high).astype(np.int64))])
        packed = np.zeros(self.size * self.low_bits // 64 + 2, np.uint64)
        word, shift = self._place(np.arange(self.size))
        np.bitwise_or.at(packed, word, low << shift)
        np.bitwise_or.at(packed, word + 1, (low >> ONE) >> (np.uint64(63) - shift))
        self.low = packed

    def _split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bits = np.uint64(self.low_bits)
        return values & ((ONE << bits) - ONE), values >> bits

    def _place(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit = index * self.low_bits
        return bit >> 6, (bit & 63).astype(np.uint64)

    def _low_at(self, index: np.ndarray) -> np.ndarray:
        word, shift = self._place(index)
        both = (self.low[word] >> shift) | ((self.low[word + 1] << ONE) << (np.uint64(63) - shift))
        return both & ((ONE << np.uint64(self.low_bits)) - ONE)

    def _before(self, bucket: np.ndarray) -> np.ndarray:
        """Number of values whose high part is below ``bucket``."""
        nth = np.maximum(bucket.astype(np.int64) - 1, 0)
        word = np.searchsorted(self.zeros, nth, side="right") - 1
        rest = (nth - self.zeros[word]).astype(np.uint64)
        left = ~self.high[word]
        at = np.zeros(len(nth), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(left & ((ONE << np.uint64(width)) - ONE)).astype(np.uint64)
            over = rest >= count
            rest -= np.where(over, count, np.uint64(0))
            step = np.where(over, np.uint64(width), np.uint64(0))
            left >>= step
            at += step
        return np.where(bucket == 0, 0, word * 64 + at.astype(np.int64) - nth)

    def rank(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value, how many stored ones are smaller, and whether it is stored."""
        low, high = self._split(values.astype(np.uint64))
        first, end = self._before(high), self._before(high + ONE)
        bound = end.copy()
        while (open_ := np.flatnonzero(first < end)).size:
            middle = (first[open_] + end[open_]) >> 1
            smaller = self._low_at(middle) < low[open_]
            first[open_[smaller]] = middle[smaller] + 1
            end[open_[~smaller]] = middle[~smaller]
        found = first < bound
        found[found] = self._low_at(first[found]) == low[found]
        return first, found
