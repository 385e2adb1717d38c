"""Benchmark items found inside documents.

An item is contained in a document if the document has at least a given share
of the item's distinct five-word shingles. Short items would vanish in a
sketch of a long document, so only the items are sketched: an item keeps its
smallest shingle hashes, and a document is a candidate if it has one of them.
Items are divided by size, and the number of hashes kept is set by the size
class such that a document without any of them lacks too much of the item.
No contained item is therefore missed. Candidates are then confirmed on all of
the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.text import broadcast_ids, documents, identified
from tablework.runtime import freeze

SHINGLE = 5


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(texts: DataFrame, *names: str) -> DataFrame:
    """``names`` and ``shingle`` for every five-word window of ``text``."""
    listed = texts.select(*names, _words(F.col("text")).alias("words")).where(F.size("words") >= SHINGLE)
    placed = listed.select(*names, "words", F.explode(F.sequence(F.lit(1), F.size("words") - (SHINGLE - 1))).alias("place"))
    return placed.select(*names, F.expr(f"xxhash64(slice(words, place, {SHINGLE}))").alias("shingle"))


def contained_items(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, item_id, n_shared, n_shingles``: which items the documents contain.

    Words are runs of letters and digits, compared in lower case. Items with
    equal shingles are one item, named by its smallest ``item_id``. Items and
    documents of fewer than five words match nothing.
    """
    shingles = _shingles(items.where("item_id is not null"), "item_id").distinct()
    sets = shingles.groupBy("item_id").agg(F.sort_array(F.collect_list("shingle")).alias("shingles"))
    classes = freeze(sets.groupBy("shingles").agg(F.min("item_id").alias("item_id")).withColumn("n", F.size("shingles")))
    largest = F.pow(F.lit(2), F.ceil(F.log2("n")))  # size of the class
    sketch = F.floor(largest * (100 - percent) / 100) + 1
    sketches = classes.select("item_id", F.explode(F.slice("shingles", F.lit(1), F.least("n", sketch.cast("int")))).alias("shingle"))
    full = classes.select("item_id", "n", F.explode("shingles").alias("shingle"))

    texts = identified(docs)
    candidates = freeze(_shingles(texts, "id", "copy").join(broadcast_ids(freeze(sketches)), "shingle").select("id", "copy", "item_id").distinct())
    likely = texts.join(broadcast_ids(candidates.select("id", "copy").distinct()), ["id", "copy"], "left_semi")
    shared = (
        _shingles(likely, "id", "copy", "doc_id").join(broadcast_ids(freeze(full)), "shingle").distinct()
        .groupBy("id", "copy", "doc_id", "item_id", "n").agg(F.count(F.lit(1)).alias("n_shared"))
    )
    return shared.where(100 * F.col("n_shared") >= percent * F.col("n")).join(candidates, ["id", "copy", "item_id"], "left_semi").select(
        F.col("doc_id").cast("long").alias("doc_id"), "item_id", "n_shared", F.col("n").cast("long").alias("n_shingles"), "id", "copy"
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that contain no item."""
    found = freeze(contained_items(docs, items, percent).select("id", "copy").distinct())
    named = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("doc_id", "text").alias("copy"))
    return named.join(broadcast_ids(found), ["id", "copy"], "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that contain at least four fifths of a benchmark item, with the item."""
    return contained_items(documents(spark, base), spark.read.parquet(f"{base}/benchmark.parquet")).drop("id", "copy")
