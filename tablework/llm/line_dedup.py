"""Removal of lines that an earlier document already holds.

Line hashes are range-partitioned and sorted by document and place, so that
the first occurrence of a line comes first and the others follow it in the
same stream. A line's documents are dealt over several ranges, and the first
of each range then meet in a second, short stream. A line in a third of all
documents is therefore never read by one task. The result is a bitmap of
dropped lines per document; texts take part only when it is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.llm.lines import SPACE, line_bitmaps, marked_count, replace_text, unmarked_lines, with_marks
from tablework.llm.text import documents, fold_ascii, identified
from tablework.runtime import freeze

RANGES = 64


def repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``id, copy, marks``: bitmaps of the lines that a smaller ``doc_id`` already holds.

    Lines are compared without white space at their ends and with A-Z as a-z.
    Lines of fewer than ``least_chars`` characters are left alone, and so are
    repeats within the first document. Rows without ``doc_id`` count as one
    document before all others.
    """
    lines = identified(docs).select("id", "copy", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    key = fold_ascii(F.btrim("line", F.lit(SPACE)))
    keyed = lines.select("id", "copy", "place", key.alias("key")).where(F.char_length("key") >= least_chars).select(
        F.xxhash64("key").alias("line"), F.hash("key").alias("check"), F.pmod("copy", F.lit(RANGES)).cast("int").alias("range"), "id", "copy", "place"
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    stream = Window.partitionBy("line", "check", "range").orderBy("id", "copy", "place")
    streamed = freeze(keyed.repartitionByRange(parts, "line", "check", "range").withColumn("first", F.first("id").over(stream)))
    leading = streamed.where("id = first")
    merged = Window.partitionBy("line", "check").orderBy("id", "copy", "place")
    later = leading.withColumn("first", F.first("id").over(merged)).where("id > first")
    return line_bitmaps(streamed.where("id > first").select("id", "copy", "place").union(later.select("id", "copy", "place")))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``docs`` without the lines that an earlier document already holds; a missing text stays missing."""
    return replace_text(with_marks(docs, repeated_lines(docs, least_chars)), docs.columns)


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """How many lines each document loses to earlier ones, and a checksum of what is left."""
    docs = documents(spark, base).select("doc_id", "text")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return with_marks(docs, repeated_lines(docs)).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"),
        marked_count(F.col("marks")).alias("n_dropped"),
        F.sha2(unmarked_lines(text, F.col("marks")).cast("binary"), 256).alias("kept_sha256"),
    )
