"""Remembered encodings of recurring pieces of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

KNOWN_PIECES = 4_000_000  # the memory starts anew beyond this number, which bounds it


class PieceMemory:
    """Ids of pieces of text, each distinct piece encoded once."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._first = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._count, self._ids = np.empty(0, np.int64), np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        encoded = self._encode(texts)
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        first = len(self._ids) + np.cumsum(count) - count
        self._ids = np.concatenate([self._ids, np.fromiter((i for ids in encoded for i in ids), np.uint32, count.sum())])
        at = np.searchsorted(self._hashes, hashes)
        self._hashes, self._first, self._count = (
            np.insert(old, at, new) for old, new in ((self._hashes, hashes), (self._first, first), (self._count, count))
        )

    def ids(self, hashes: np.ndarray, texts: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces in order, and how many each has.

        ``texts`` gives the pieces at some places, for those not seen before.
        """
        hashes, first, piece = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._hashes) > KNOWN_PIECES:
            self._forget()
        new = ~np.isin(hashes, self._hashes, assume_unique=True)
        if new.any():
            self._learn(hashes[new], texts(first[new]))
        at = np.searchsorted(self._hashes, hashes)[piece]
        count = self._count[at]
        place = np.cumsum(count) - count
        return self._ids[np.repeat(self._first[at] - place, count) + np.arange(count.sum())], count
