"""Words and shingles of Arrow text columns as 64-bit hashes, a whole batch at a time.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Bytes are hashed through a random table and a
polynomial with an odd base, so that one running sum over a batch gives the
hash of every word in it. The work arrays take about 40 bytes per byte of text
and are built for a few megabytes at a time; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_HASH = np.random.default_rng(20240229).integers(0, 1 << 64, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words in order of appearance: byte range, row of the run, hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the polynomial's base and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return [_powers[0][:n], _powers[1][:n]]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_runs(column: pa.Array, size: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``size`` bytes.

    Yields the first row of the run, the offsets of its texts and its bytes.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        to = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        to = min(max(to, row + 1), len(column))
        yield row, offsets[row : to + 1] - offsets[row], data[offsets[row] : offsets[to]]
        row = to


class RangeHash:
    """Hashes of ranges of ``values``, equal for equal content; built with one running sum."""

    def __init__(self, values: np.ndarray):
        up, self._down = powers(len(values) + 1)
        self._total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._total[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._total[end] - self._total[start]) * self._down[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE, longest: int | None = None) -> Words:
    """Every word of a run, with A-Z taken as a-z.

    ``between`` marks the bytes that separate words. With ``longest``, words
    are cut after so many bytes.
    """
    inside = ~between[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    if longest:
        end = np.minimum(end, start + longest)
    return Words(start, end, row, RangeHash(BYTE_HASH[LOWER[data]])(start, end))


def shingles(found: Words, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every ``size``-word shingle, sorted and distinct within a row.

    A text of fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    count = np.bincount(found.row, minlength=rows)
    begin = np.cumsum(count) - count
    row_parts, hash_parts = [], []
    for n in range(1, size + 1):
        if n < size:
            at = begin[count == n]
        else:
            at = np.flatnonzero(np.arange(len(found.row)) + size <= (begin + count)[found.row])
        value = np.full(len(at), n, np.uint64)
        for k in range(n):
            value = value * BASE + found.hash[at + k]
        row_parts.append(found.row[at])
        hash_parts.append(mix(value))
    row, value = np.concatenate(row_parts), np.concatenate(hash_parts)
    order = np.argsort(value)
    order = order[np.argsort(row[order].astype(np.uint32), kind="stable")]
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def documents(spark, base: str) -> DataFrame:
    """The ``documents`` table below ``base``."""
    return spark.read.parquet(f"{base}/documents.parquet")


def fold_ascii(text):
    """Lower-case A-Z only; other letters keep their case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    )


def broadcast_ids(ids: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``ids`` for a broadcast join while they are few enough to hold in every task, else for a shuffle.

    ``ids`` has one to three numeric columns, so ``most`` rows take some tens of megabytes.
    """
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else ids


def identified(docs: DataFrame) -> DataFrame:
    """``id, copy, text``: names a row by its ``doc_id`` and content, also when ids are missing or repeated.

    Rows that are equal in both are copies and get the same results.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("doc_id", "text").alias("copy"), "doc_id", "text"
    )


class RowNumbers:
    """Numbers for the rows that a task makes, unique among all tasks of its stage.

    A task that runs again may number its rows otherwise, so the rows are
    written before the numbers are used.
    """

    def __init__(self):
        self._next = TaskContext.get().partitionId() << 40

    def take(self, rows: int) -> pa.Array:
        self._next += rows
        return pa.array(np.arange(self._next - rows, self._next), pa.int64())
