"""Spread documents over shards so that adding a shard moves as few of them as possible.

Jump consistent hashing: as the number of shards grows, a key stays where it is or
jumps to the newest shard, and its own hash alone says at which numbers it jumps. Its
shard is the last jump below the number of shards. There is no table to keep, every
job finds the same shard for a key, and one more shard takes over its fair share from
all others while nothing moves between those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablework.llm.text import documents
from tablework.runtime import run_folder

# Jumps tried at first. A key makes about as many as the logarithm of the number of shards.
USUAL_JUMPS = 64


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard, from 0 to ``shards`` - 1, of a key of any type; a missing key counts as one key."""
    key = F.col(key) if isinstance(key, str) else key

    def jump(shard: Column) -> Column:
        # From shard b the next jump is to floor((b + 1) / u) for a random u above 0 and up to 1.
        draw = F.shiftrightunsigned(F.xxhash64(key, shard), 33)
        step = F.floor(((shard + 1) * F.lit(1 << 31)) / (draw + 1))
        return F.when(step < shards, step).otherwise(shard)

    def after(jumps: int, start: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, lambda shard, _: jump(shard))

    usual = after(min(USUAL_JUMPS, shards), F.lit(0).cast("long"))
    if shards > USUAL_JUMPS:
        usual = F.when(jump(usual) == usual, usual).otherwise(after(shards, usual))
    return usual.cast("int")


def write_shards(docs: DataFrame, path: str, shards: int, key: str = "doc_id") -> DataFrame:
    """Write ``docs`` as one folder of Parquet files per shard below ``path`` and read them back.

    Adds ``shard``, and ``slot``, a row's number within its shard from 0 on, without
    gaps. Columns of these names are replaced. Rows aren't shuffled: each task writes
    its rows to all shards, and a row's slot is its place in its file plus the rows of
    the shard's earlier files. Every row is written once, also repeated ones.
    """
    plain = docs.drop("shard", "slot")
    plain.withColumn("shard", shard_of(key, shards)).write.partitionBy("shard").parquet(path)
    return read_shards(docs.sparkSession, path, plain)


def read_shards(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The rows below ``path`` with ``shard`` and ``slot``; ``like`` has the columns that were written."""
    stored = spark.read.schema(like.withColumn("shard", F.lit(0)).schema).parquet(path)
    stored = stored.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))
    earlier = Window.partitionBy("shard").orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("shard", "__file").agg(F.count(F.lit(1)).alias("__n")).select(
        "__file", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")
    )
    # One row per file. Spark's driver lists all of these files anyway, so their table fits a broadcast.
    return stored.join(F.broadcast(files), "__file").select(*like.columns, "shard", (F.col("__before") + F.col("__row")).alias("slot"))


def sharded_documents(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    text = F.coalesce("text", F.lit(""))
    stored = write_shards(documents(spark, base).select("doc_id", "text"), run_folder(spark, "sharded_documents"), shards)
    return stored.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of("doc_id", shards + 1).alias("grown_shard"),
    )
