"""Removal of long byte strings that occur more than once in a collection.

Every byte covered by a string of ``length`` bytes that also starts somewhere
else is removed. A string is compared with others only at its anchor: the
smallest hashed 16-byte gram among its first ones. Equal strings have equal
anchors at equal distances, so:

1. the strings of an anchor form a block, described by two hashes: of its core,
   the bytes that all of them share, and of the whole that they span;
2. a block with a unique core is done, as none of its strings repeats, and one
   with a repeated whole is done too, as all of them repeat;
3. the rest, near the ends of a match, is cut into finer blocks, down to single
   strings. One of each group of repeated wholes goes with it for comparison.

Counts are partially aggregated, so a passage found in a third of all
documents costs no task more than any other. About 1 in 128 positions becomes
a row in the first step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.text import BYTE_HASH, RangeHash, broadcast_ids, documents, identified, mix, text_runs
from tablework.runtime import freeze

GRAM = 16
BLOCK = 1 << 21
WIDTHS = (16, 1)  # of the finer blocks, in strings
PLACE = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Anchors in order: their position, and the first and last start of the strings they stand for."""

    at: np.ndarray
    first: np.ndarray
    last: np.ndarray


def reach_of(length: int) -> int:
    """Number of grams at a string's start among which its anchor is chosen."""
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM} bytes")
    return 1 << (length - GRAM + 1).bit_length() - 1


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> Anchors:
    """The anchors of all strings of ``length`` bytes that lie within one text."""
    reach = reach_of(length)
    ends = np.diff(offsets) >= length
    edge = np.zeros(len(data) + 1, np.int8)
    edge[offsets[:-1][ends]] += 1
    edge[offsets[1:][ends] - length + 1] -= 1
    starts = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    parts = []
    for low in range(0, len(data), BLOCK):
        valid = np.flatnonzero(starts[low : low + BLOCK])
        if not len(valid):
            continue
        block = np.ascontiguousarray(data[low : low + BLOCK + length])
        eight = np.ndarray(len(block) - 7, "<u8", block, strides=(1,))
        key = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + eight[8:])
        key = (key & ~PLACE) | np.arange(len(key), dtype=np.uint64)
        size = 1
        while size < reach:
            key = np.minimum(key[:-size], key[size:])
            size *= 2
        at = (key[valid] & PLACE).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        parts.append((at[new] + low, valid[new] + low, valid[np.append(new[1:], len(valid)) - 1] + low))
    if not parts:
        return Anchors(*(np.empty(0, np.int64) for _ in range(3)))
    at, first, last = (np.concatenate(x) for x in zip(*parts))
    new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))  # joins an anchor cut by a block's end
    return Anchors(at[new], first[new], last[np.append(new[1:], len(at)) - 1])


def _blocks(data: np.ndarray, offsets: np.ndarray, row: np.ndarray, found: Anchors, width: int, length: int) -> tuple[np.ndarray, ...]:
    """Cut each anchor's strings into blocks of ``width`` by their distance to it, and hash every block.

    Returns the index of the block's anchor, its first and last start, the hash
    of the core, which all strings of such a block share, and of the whole,
    which they span together. A whole ends where its text does.
    """
    near, far = (found.at - found.last) // width, (found.at - found.first) // width
    count = far - near + 1
    of = np.repeat(np.arange(len(count)), count)
    block = np.repeat(near - np.cumsum(count) + count, count) + np.arange(count.sum())
    at = found.at[of]
    low, high = at - block * width - width + 1, at - block * width  # starts that belong to such a block
    ranges = RangeHash(BYTE_HASH[data])
    text = row[of]
    begin, end = np.maximum(low, offsets[text]), np.minimum(high + length, offsets[text + 1])
    whole = mix(ranges(begin, end) + (begin - low).astype(np.uint64))
    return of, np.maximum(low, found.first[of]), np.minimum(high, found.last[of]), ranges(high, low + length), whole


def _described(columns: list[pa.Array], offsets: np.ndarray, row: np.ndarray, start: int, found: Anchors, blocks: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    of, first, last, core, whole = blocks
    text = row[of]
    take = pa.array(text + start)
    places = (pa.array(x - offsets[text], pa.int32()) for x in (found.at[of], first, last))
    return pa.RecordBatch.from_arrays(
        [*(c.take(take) for c in columns), *places, pa.array(core.view(np.int64)), pa.array(whole.view(np.int64))],
        ["id", "copy", "at", "first", "last", "core", "whole"],
    )


def _all_blocks(length: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, offsets, data in text_runs(batch.column(2)):
                found = anchors(data, offsets, length)
                row = np.searchsorted(offsets, found.at, side="right") - 1
                yield _described(batch.columns[:2], offsets, row, start, found, _blocks(data, offsets, row, found, reach_of(length), length))

    return blocks


def _places(column: pa.Array, start: int, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and values of the lists of places that belong to a run, as places in the run."""
    lists = column.slice(start, len(offsets) - 1)
    count = np.array([0 if x.values is None else len(x.values) for x in lists], np.int64)
    row = np.repeat(np.arange(len(count)), count)
    places = lists.flatten()
    values = np.stack([places.field(k).to_numpy() for k in range(places.type.num_fields)]).astype(np.int64)
    return row, values + offsets[row]


def _finer_blocks(length: int, width: int):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, offsets, data in text_runs(batch.column(2)):
                row, places = _places(batch.column(3), start, offsets)
                found = Anchors(*places)
                yield _described(batch.columns[:2], offsets, row, start, found, _blocks(data, offsets, row, found, width, length))

    return blocks


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, offsets, data in text_runs(batch.column(1)):
                row, (first, last) = _places(batch.column(2), start, offsets)
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, first, 1)
                np.add.at(edge, last + length, -1)
                gone = np.cumsum(edge[:-1]) > 0
                out = []
                for low, high in zip(offsets[:-1], offsets[1:]):
                    text, cut = data[low:high], gone[low:high]
                    rest = text[~cut].tobytes()
                    spans = int(np.count_nonzero(cut[1:] & ~cut[:-1])) + int(len(cut) > 0 and cut[0])
                    out.append((len(text), len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest(), rest))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(out)), *(pa.array(x, kind) for x, kind in zip(zip(*out), kinds))],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
                )

    return remove


def _sorted_out(found: DataFrame) -> DataFrame:
    """Per text, the blocks whose strings all repeat (``gone``) and those that need a closer look (``open``)."""
    place = F.struct("id", "copy", "at", "first")
    equal = freeze(found.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one")))
    cores = freeze(
        equal.groupBy("core").agg(F.sum("n").alias("n"), (F.count(F.lit(1)) > 1).alias("varied")).where("n > 1").select("core", "varied")
    )
    wholes = freeze(equal.where("n > 1").select("core", "whole", "one"))
    shared = found.join(broadcast_ids(cores), "core").join(broadcast_ids(wholes), ["core", "whole"], "left")
    # Of equal wholes one stays open, to be found by strings that repeat only a part of them.
    is_open = F.col("varied") & (F.col("one").isNull() | (F.col("one") == place))
    return freeze(
        shared.groupBy("id", "copy").agg(
            F.collect_set(F.when(F.col("one").isNotNull(), F.struct("first", "last"))).alias("gone"),
            F.collect_set(F.when(is_open, F.struct("at", "first", "last"))).alias("open"),
        )
    )


def remove_repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    ``kept`` holds the UTF-8 bytes that are left, which may begin or end within
    a character. Matches are judged on the texts as given, never cross texts
    and may overlap, also with themselves. Repeated rows are texts of their
    own, so they remove each other.
    """
    texts = identified(docs)
    schema = "id long, copy long, at int, first int, last int, core long, whole long"
    marks = _sorted_out(freeze(texts.select("id", "copy", "text").mapInArrow(_all_blocks(length), schema)))
    ids = broadcast_ids(marks.select("id", "copy"))
    touched = freeze(texts.join(ids, ["id", "copy"], "left_semi"))
    gone = marks.select("id", "copy", "gone")
    for width in WIDTHS:
        open_texts = touched.join(marks.where("size(open) > 0"), ["id", "copy"]).select("id", "copy", "text", "open")
        marks = _sorted_out(freeze(open_texts.mapInArrow(_finer_blocks(length, width), schema)))
        gone = gone.union(marks.select("id", "copy", "gone"))
    spans = gone.groupBy("id", "copy").agg(F.flatten(F.collect_list("gone")).alias("gone"))

    cut = (
        touched.join(spans, ["id", "copy"]).select("doc_id", "text", "gone")
        .mapInArrow(_remove(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    untouched = texts.join(ids, ["id", "copy"], "left_anti").select(
        F.col("doc_id").cast("long"),
        F.octet_length(content).cast("long").alias("n_bytes"),
        F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"),
        F.sha2(content, 256).alias("kept_sha256"),
        content.alias("kept"),
    )
    return cut.union(untouched)


def repeated_spans(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur more than once."""
    return remove_repeated_spans(documents(spark, base), length=400).drop("kept")
