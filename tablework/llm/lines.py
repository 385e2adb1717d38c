"""Marking and dropping lines of texts with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
LINE_BITS = 64


def line_bitmaps(marked: DataFrame) -> DataFrame:
    """``id, copy, marks`` from the rows ``id, copy, place`` of marked lines.

    ``marks`` has a bit for every line up to the last marked one, 64 to a
    number. A text without marked lines has no row.
    """
    words = marked.groupBy("id", "copy", F.floor(F.col("place") / LINE_BITS).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(place % {LINE_BITS} as int))")).alias("bits")
    )
    filled = words.groupBy("id", "copy").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("found"), F.max("word").alias("last"))
    return filled.select("id", "copy", F.expr("transform(sequence(0, last), w -> coalesce(found[w], 0L))").alias("marks"))


def unmarked_lines(text: Column, marks: Column) -> Column:
    """``text`` without its marked lines."""
    lines = F.split(text, "\n", -1)

    def stays(line: Column, place: Column) -> Column:
        word = F.coalesce(F.get(marks, F.floor(place / LINE_BITS).cast("int")), F.lit(0).cast("long"))
        return F.getbit(word, (place % LINE_BITS).cast("int")) == 0

    return F.when(marks.isNull(), text).otherwise(F.array_join(F.filter(lines, stays), "\n"))


def marked_count(marks: Column) -> Column:
    """Number of marked lines."""
    return F.coalesce(F.aggregate(marks, F.lit(0).cast("long"), lambda total, word: total + F.bit_count(word)), F.lit(0).cast("long"))


def with_marks(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``row``, all columns of a document in one, with the ``marks`` of its lines, NULL if it has none."""
    named = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("doc_id", "text").alias("copy")
    )
    return named.join(marks.hint("shuffle_hash"), ["id", "copy"], "left").select("row", "marks")


def replace_text(marked: DataFrame, columns: list[str]) -> DataFrame:
    """The documents of ``with_marks`` with their marked lines gone; other columns stay as they are."""
    kept = unmarked_lines(F.col("row.text"), F.col("marks"))
    return marked.select(*[(kept if c == "text" else F.col("row")[c]).alias(c) for c in columns])
