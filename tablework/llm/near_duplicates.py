"""Near-duplicate documents by compressed MinHash registers.

A document is its set of distinct word shingles. One hash per shingle fills
the registers of a HyperMinHash sketch: the upper bits choose a bucket, and
the bucket keeps its smallest remaining value as a leading-zero count with a
few mantissa bits, two bytes in all. Groups of registers (bands) are the keys
under which similar documents meet.

Documents with equal sets are one class from the start. Classes that share a
band are compared in two passes, neither of which lists the pairs of a group.
First every class is checked against two classes of each of its bands, the
smallest and a drawn one, which joins almost all that belongs together. Then
only classes that still lie in different groups although they share a band are
checked against each other, if they also share one of their rarest shingles.
Candidates go through the collision-corrected estimate of the sketch and are
then confirmed on the full sets.

With the default 48 bands of 6 registers, two documents at a similarity of
exactly 0.8 miss each other with a probability of about 5e-7, more similar
ones far less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.llm.components import connected_components
from tablework.llm.text import broadcast_ids, documents, mix, shingles, text_runs, words
from tablework.runtime import freeze

BANDS, BAND_ROWS = 48, 6
REGISTERS = BANDS * BAND_ROWS
MANTISSA_BITS = 10
# Standard errors by which an estimate may fall short before a pair is dropped unconfirmed.
ESTIMATE_MARGIN = 6


def registers(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """One line of ``REGISTERS`` two-byte registers per row from its distinct shingle hashes.

    ``row`` and ``value`` are sorted. A bucket that no shingle fell into takes
    the register of the first filled bucket along its own pseudo-random walk,
    which keeps the share of equal registers an estimate of the similarity for
    small sets too. Rows without shingles stay zero.
    """
    bucket = ((value >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    cell = row.astype(np.int64) * REGISTERS + bucket.astype(np.int64)
    first = np.ones(len(cell), bool)
    first[1:] = cell[1:] != cell[:-1]
    filled = np.zeros(rows * REGISTERS, bool)
    filled[cell[first]] = True
    lowest = np.ones(rows * REGISTERS, np.uint64)
    lowest[cell[first]] = value[first] * np.uint64(REGISTERS)  # the place within the bucket, as a fraction of 2**64
    zeros = 63 - np.floor(np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64))).astype(np.int64)
    zeros = np.clip(zeros, 0, 62)
    mantissa = (lowest << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)
    packed = ((zeros.astype(np.uint64) << np.uint64(MANTISSA_BITS)) | mantissa).astype(np.uint16).reshape(rows, REGISTERS)
    filled = filled.reshape(rows, REGISTERS)
    out = packed.copy()
    line, gap = np.nonzero(~filled & filled.any(axis=1)[:, None])
    step = 0
    while len(line):
        step += 1
        source = (mix((gap + step * REGISTERS).astype(np.uint64)) % np.uint64(REGISTERS)).astype(np.int64)
        found = filled[line, source]
        out[line[found], gap[found]] = packed[line[found], source[found]]
        line, gap = line[~found], gap[~found]
    out[~filled.any(axis=1)] = 0
    return out


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_runs(batch.column(1)):
                rows = len(offsets) - 1
                row, value = shingles(words(data, offsets), rows, size)
                count = np.bincount(row, minlength=rows)
                edge = np.concatenate([[0], np.cumsum(count)])
                sums = []
                for part in (value, mix(value ^ np.uint64(0x5851F42D4C957F2D))):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part)])
                    sums.append((total[edge[1:]] - total[edge[:-1]]).view(np.int64))
                lines = registers(row, value, rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, rows).cast(pa.int64()),
                        pa.array(count, pa.int64()),
                        pa.array(sums[0]),
                        pa.array(sums[1]),
                        pa.array([line.tobytes() for line in lines], pa.binary()),
                        batch.column(2).slice(first, rows),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "registers", "copy"],
                )

    return sketch


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, BANDS, BAND_ROWS)
        key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), lines.shape[:2]).copy()
        for k in range(BAND_ROWS):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + lines[:, :, k])
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), BANDS)
        yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), pa.array(ids, pa.int64())], ["band", "id"])


def _estimate(percent: int):
    """Keep pairs whose corrected estimate may still reach the threshold."""
    threshold = percent / 100
    least = threshold - ESTIMATE_MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS) for k in (2, 3))
            equal = (left == right).mean(axis=1)
            chance = 2.0**-MANTISSA_BITS / 3  # of equal registers from different values
            similarity = (equal - chance) / (1 - chance)
            keep = similarity >= least
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(similarity)], ["a", "b", "similarity"]
            ).filter(pa.array(keep))

    return estimate


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_runs(batch.column(1)):
                rows = len(offsets) - 1
                row, value = shingles(words(data, offsets), rows, size)
                edge = np.searchsorted(row, np.arange(rows + 1))
                parts = [value[a:b].tobytes() for a, b in zip(edge[:-1], edge[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows).cast(pa.int64()), pa.array(parts, pa.binary())], ["id", "members"])

    return sets


def _listed(size: int):
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_runs(batch.column(1)):
                row, value = shingles(words(data, offsets), len(offsets) - 1, size)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + first)).cast(pa.int64()), pa.array(value.view(np.int64))], ["id", "shingle"])

    return listed


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                left, right = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
                shared = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _with_both(pairs: DataFrame, data: DataFrame, column: str) -> DataFrame:
    """``pairs`` with the ``column`` of both sides as ``left`` and ``right``."""
    left = data.select(F.col("id").alias("a"), F.col(column).alias("left"))
    right = data.select(F.col("id").alias("b"), F.col(column).alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, copy`` for every row of ``docs``.

    Two documents are linked when at least ``percent`` per cent of their joint
    shingles are shared. ``component_id`` is the smallest ``doc_id`` reachable
    over links and ``kept`` marks that document. Words are folded to lower case
    for A-Z. A text without words has no shingles and no links. Each row is
    grouped by its own text, also when rows share a ``doc_id``, and ``copy``, a
    hash of the text, tells such rows apart; a row without ``doc_id`` is never
    linked and always kept, with no ``component_id``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("copy"))
    sketches = freeze(texts.mapInArrow(_sketch(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, registers binary, copy long"))
    # Numbered in the order of doc_id, so that the smallest of a group is its earliest document.
    classes = freeze(
        sketches.where("doc_id is not null and n_shingles > 0").groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "copy", "n_shingles", "registers")).alias("first")).orderBy("first.doc_id")
        .select("set_a", "set_b", F.monotonically_increasing_id().alias("id"), "first.doc_id", "first.copy", F.col("first.n_shingles").alias("n"), "first.registers")
    )
    banded = classes.select("id", "registers").mapInArrow(_bands, "band long, id long")
    pivots = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.min_by("id", F.xxhash64("band", "id")).alias("drawn")
    )
    members = freeze(banded.join(pivots.where("n > 1").drop("n"), "band"))

    sizes = classes.select("id", "n")

    def likely(pairs: DataFrame) -> DataFrame:
        fits = (
            pairs.join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
            .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")).select("a", "b")
        )
        return _with_both(fits, classes, "registers").mapInArrow(_estimate(percent), "a long, b long, similarity double")

    def texts_of(ids: DataFrame) -> DataFrame:
        """``id, text`` of classes, by the document that stands for each."""
        wanted = freeze(classes.select("id", "doc_id", "copy").join(ids, "id", "left_semi"))
        return texts.join(broadcast_ids(wanted), ["doc_id", "copy"]).select("id", "text")

    def confirmed(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
        full = texts_of(wanted).mapInArrow(_sets(shingle_words), "id long, members binary")
        return _with_both(pairs, freeze(full), "members").mapInArrow(_confirm(percent), "a long, b long")

    stars = members.select(F.col("id").alias("a"), F.explode(F.array("low", "drawn")).alias("b")).where("a <> b")
    near = likely(stars.select("a", "b").distinct())
    best = near.groupBy("a").agg(
        F.max_by("b", F.struct("similarity", -F.col("b"))).alias("b"), F.max_by("b", F.struct(F.col("similarity") >= percent / 100, -F.col("b"))).alias("low")
    ).select("a", F.explode(F.array_distinct(F.array("b", "low"))).alias("b"))
    links = freeze(confirmed(freeze(best)))
    groups = connected_components(links)

    grouped = members.select("band", "id").join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("part"))
    parts = grouped.groupBy("band", "part").count().groupBy("band").agg(
        F.max_by("part", F.struct("count", "part")).alias("main"), F.count(F.lit(1)).alias("parts")
    )
    split = freeze(grouped.join(parts.where("parts > 1").select("band", "main"), "band"))
    outside = broadcast_ids(split.where("part <> main").select("id").distinct())
    listed = freeze(
        texts_of(split.select("id"))
        .mapInArrow(_listed(shingle_words), "id long, shingle long")
        .join(split.select("id", "part").distinct(), "id").join(sizes, "id")
    )
    # In one common order, rarest first, the first shingle that two linked documents share is among
    # as many of either as it may have without the other: what percent / (100 + percent) of both
    # sizes leaves of it, and one more.
    often = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("often"))
    rarest = freeze(
        listed.join(often, "shingle")
        .withColumn("place", F.dense_rank().over(Window.partitionBy("id").orderBy("often", "shingle")))
        .where((F.col("often") > 1) & (100 * (F.col("place") - 1) <= (100 - percent) * F.col("n")))
        .select("shingle", "place", "id", "part", "n")
    )
    asking = rarest.join(outside, "id", "left_semi").select("shingle", *[F.col(c).alias(f"x_{c}") for c in ("place", "id", "part", "n")])
    needed = percent * (F.col("n") + F.col("x_n"))
    in_reach = [(100 + percent) * (F.col(f"{x}n") - F.col(f"{x}place") + 1) >= needed for x in ("", "x_")]
    open_pairs = (
        rarest.join(asking, "shingle").where((F.col("part") != F.col("x_part")) & in_reach[0] & in_reach[1])
        .select(F.greatest("id", "x_id").alias("a"), F.least("id", "x_id").alias("b")).distinct()
    )
    late = confirmed(freeze(likely(open_pairs).select("a", "b")))
    groups = freeze(connected_components(links.union(late)))
    smallest = freeze(groups.join(classes.select("id", "doc_id"), "id").groupBy("component").agg(F.min("doc_id").alias("smallest")))
    reached = groups.join(broadcast_ids(smallest), "component").select("id", "smallest")
    named = classes.join(reached, "id", "left").select("set_a", "set_b", F.coalesce("smallest", "doc_id").alias("component"))
    return sketches.join(named, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), F.col("doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id").isNull() | (F.coalesce("component", "doc_id") == F.col("doc_id")), F.lit(True)).alias("kept"),
        "copy",
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that aren't near-duplicates of a document with a smaller ``doc_id``.

    Documents without words stay, as they are no one's duplicates.
    """
    groups = near_duplicate_groups(docs, shingle_words, percent)
    dropped = broadcast_ids(freeze(groups.where("not kept").select("doc_id", "copy")))
    return docs.join(dropped, (docs.doc_id == dropped.doc_id) & (F.xxhash64(docs.text) == dropped["copy"]), "left_anti")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicate_groups(documents(spark, base), shingle_words=2, percent=80).drop("copy")
