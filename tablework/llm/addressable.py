"""Directly addressable codes: short codes for small numbers, random access to any of them."""

from __future__ import annotations

import numpy as np

CHUNK_BITS = 8
WORD_BITS = 64


class Codes:
    """Non-negative integers cut into one-byte chunks that are stored level by level.

    Level 0 has the lowest chunk of every number. A bitmap marks the numbers
    that go on, and their next chunks make up the next level in the same order.
    A number's place there is the count of marks before it, which a directory
    of counts per 64-bit word gives at once. Any number is read with one step
    per level and without decoding others.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        """``levels``: chunks, bitmap words and marks before each word."""
        self.levels = levels

    @classmethod
    def of(cls, values: np.ndarray) -> Codes:
        levels = []
        values = values.astype(np.uint32)
        while True:
            more = values >= 1 << CHUNK_BITS
            bits = np.packbits(np.pad(more, (0, -len(more) % WORD_BITS)), bitorder="little").view(np.uint64)
            counts = np.bitwise_count(bits).astype(np.uint32)
            levels.append((values.astype(np.uint8), bits, np.cumsum(counts, dtype=np.uint32) - counts))
            if not more.any():
                return cls(levels)
            values = values[more] >> CHUNK_BITS

    def at(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        index = np.asarray(index, np.int64)
        out = np.zeros(len(index), np.uint32)
        left = np.arange(len(index))
        for k, (chunks, bits, before) in enumerate(self.levels):
            out[left] |= chunks[index].astype(np.uint32) << np.uint32(k * CHUNK_BITS)
            word, bit = index >> 6, (index & 63).astype(np.uint64)
            more = (bits[word] >> bit) & np.uint64(1) == 1
            word, bit = word[more], bit[more]
            index = before[word].astype(np.int64) + np.bitwise_count(bits[word] & ((np.uint64(1) << bit) - np.uint64(1)))
            left = left[more]
        return out

    def all(self) -> np.ndarray:
        """Every number in order."""
        out = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            upper, out = out, chunks.astype(np.uint32)
            if len(upper):
                more = np.unpackbits(bits.view(np.uint8), bitorder="little")[: len(out)].astype(bool)
                out[more] |= upper << np.uint32(CHUNK_BITS)
        return out

    def parts(self) -> list[dict[str, bytes]]:
        """The levels as bytes, ready to be stored."""
        return [dict(zip(("chunks", "more", "before"), (x.tobytes() for x in level))) for level in self.levels]

    @classmethod
    def from_parts(cls, parts: list[dict[str, bytes]]) -> Codes:
        kinds = (np.uint8, np.uint64, np.uint32)
        return cls([tuple(np.frombuffer(p[name], kind) for name, kind in zip(("chunks", "more", "before"), kinds)) for p in parts])
