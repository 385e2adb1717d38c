"""Token ids of a corpus in files that give direct access to any token.

Documents are laid out one after the other in ascending ``doc_id`` order, each
followed by an end id. The files are Parquet, so they work on every store that
Spark can write to and appear only when complete. A row is a segment of about a
million tokens: the ids and lengths of its documents, and its tokens as
directly addressable codes. A small directory beside them has the place of
every segment in the whole, so a reader opens one segment to get a token.

The tokenizer sees each distinct piece of text once per Python worker. A text
may be cut before white space that follows other characters, as no token
crosses such a place, and equal pieces have equal tokens.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablework.llm.addressable import Codes
from tablework.llm.pieces import PieceMemory
from tablework.llm.text import BYTE_HASH, IS_SPACE, RangeHash, broadcast_ids, documents, text_runs
from tablework.runtime import run_folder

END_ID = 0
SEGMENT_TOKENS = 1 << 20

SEGMENT = (
    "part int, segment int, n_tokens long, doc_ids array<long>, lengths array<int>, "
    "levels array<struct<chunks: binary, more: binary, before: binary>>"
)
LEVELS = pa.list_(pa.struct([(name, pa.binary()) for name in ("chunks", "more", "before")]))


class TextEncoder:
    """Token ids of runs of text, with a memory of the pieces seen by this worker process."""

    _of: dict[int, TextEncoder] = {}

    def __init__(self, specification: str):
        tokenizer = Tokenizer.from_str(specification)
        tokenizer.encode_special_tokens = True
        self._memory = PieceMemory(lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    @classmethod
    def shared(cls, specification: str) -> TextEncoder:
        """The encoder of this worker process."""
        key = zlib.crc32(specification.encode())
        if key not in cls._of:
            cls._of[key] = cls(specification)
        return cls._of[key]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts of a run, each with its end id, and their numbers of ids."""
        rows = len(offsets) - 1
        cut = piece_starts(data, offsets)
        end = np.append(cut[1:], len(data))
        raw = data.tobytes()
        ids, count = self._memory.ids(RangeHash(BYTE_HASH[data])(cut, end), lambda at: [raw[a:b].decode() for a, b in zip(cut[at], end[at])])
        row = np.searchsorted(offsets, cut, side="right") - 1
        lengths = np.bincount(row, count, minlength=rows).astype(np.int64)
        out = np.full(len(ids) + rows, END_ID, np.uint32)
        out[np.arange(len(ids)) + np.repeat(np.arange(rows), lengths)] = ids
        return out, lengths + 1


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a run may be cut without changing any token.

    These are the starts of texts, and white space after a character that
    isn't white space itself. White space outside ASCII has two or three bytes;
    all characters that begin like it are left uncut.
    """
    space = IS_SPACE[data]
    cut = np.zeros(len(data), bool)
    solid = ~space & ((data < 0x1C) | (data > 0x1F))
    two = data[:-1] == 0xC2
    solid[1:][two] = False
    three = np.isin(data[:-2], (0xE1, 0xE2, 0xE3)) if len(data) > 2 else np.zeros(0, bool)
    solid[2:][three] = False
    cut[1:] = space[1:] & solid[:-1]
    begin = offsets[:-1][np.diff(offsets) > 0]
    cut[begin] = True
    return np.flatnonzero(cut)


def _write(specification: Broadcast):
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = TextEncoder.shared(specification.value), TaskContext.get().partitionId(), 0
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def segment() -> pa.RecordBatch:
            ids, tokens, lengths = zip(*waiting)
            tokens, lengths = np.concatenate(tokens), np.concatenate(lengths)
            columns = [
                pa.array([part], pa.int32()),
                pa.array([number], pa.int32()),
                pa.array([len(tokens)], pa.int64()),
                pa.ListArray.from_arrays([0, len(lengths)], pa.concat_arrays(ids)),
                pa.ListArray.from_arrays([0, len(lengths)], pa.array(lengths, pa.int32())),
                pa.array([Codes.of(tokens).parts()], LEVELS),
            ]
            return pa.RecordBatch.from_arrays(columns, ["part", "segment", "n_tokens", "doc_ids", "lengths", "levels"])

        for batch in batches:
            for start, offsets, data in text_runs(batch.column(1)):
                waiting.append((batch.column(0).slice(start, len(offsets) - 1), *encoder.encode(data, offsets)))
                if sum(len(x[1]) for x in waiting) >= SEGMENT_TOKENS:
                    yield segment()
                    number += 1
                    waiting.clear()
        if waiting:
            yield segment()

    return segments


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write the token ids of ``docs`` below ``path``, a folder that doesn't exist yet.

    ``tokenizer`` is the text of a tokenizer file. A missing text counts as an
    empty one and has its end id only. Rows without ``doc_id`` come first.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(_write(spark.sparkContext.broadcast(tokenizer)), SEGMENT)
    written.write.option("compression", "zstd").parquet(f"{path}/segments")
    sizes = spark.read.schema(SEGMENT).parquet(f"{path}/segments").select("part", "segment", "n_tokens")
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per written partition, so this window stays small whatever the corpus.
    parts_start = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before.orderBy("part")), F.lit(0)).alias("part_start")
    )
    within = F.coalesce(F.sum("n_tokens").over(before.partitionBy("part").orderBy("segment")), F.lit(0))
    sizes.withColumn("within", within).join(parts_start, "part").select(
        "part", "segment", (F.col("part_start") + F.col("within")).alias("start"), "n_tokens"
    ).coalesce(1).write.parquet(f"{path}/directory")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32, ids`` of every document in token files.

    ``start`` is the number of ids before the document, and ``ids_crc32`` the
    checksum of its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, ids, lengths, levels in zip(*(batch.column(k) for k in range(4))):
                tokens = Codes.from_parts(levels.as_py()).all().astype("<u4")
                edges = np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
                raw = memoryview(tokens).cast("B")
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values,
                        pa.array(edges[:-1] + start.as_py()),
                        pa.array(np.diff(edges)),
                        pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges[:-1], edges[1:])], pa.int64()),
                        pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(tokens.view(np.int32))),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"],
                )

    segments = spark.read.schema(SEGMENT).parquet(f"{path}/segments")
    directory = spark.read.parquet(f"{path}/directory").select("part", "segment", "start")
    return segments.join(broadcast_ids(directory), ["part", "segment"]).select("start", "doc_ids", "lengths", "levels").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>"
    )


def tokens_between(spark: SparkSession, path: str, start: int, end: int) -> np.ndarray:
    """The ids from place ``start`` up to ``end`` of the whole, from the segments that hold them."""
    directory = spark.read.parquet(f"{path}/directory").where((F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start))
    found = []
    for row in directory.orderBy("start").collect():
        levels = spark.read.schema(SEGMENT).parquet(f"{path}/segments").where(f"part = {row.part} and segment = {row.segment}").select("levels").first()
        codes = Codes.from_parts([x.asDict() for x in levels[0]])
        found.append(codes.at(np.arange(max(start - row.start, 0), min(end - row.start, row.n_tokens))))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def token_files(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        specification = file.read()
    path = run_folder(spark, "token_files")
    write_token_files(documents(spark, base), specification, path)
    return read_documents(spark, path).drop("ids")
