"""Versioned tables in a shared folder.

A job never overwrites or deletes what an earlier run wrote. Each publish of a
table writes a new version folder ``<root>/<name>/v=<n>``; Spark's ``_SUCCESS``
marker makes a version visible only once it is complete, and a run that
dies half-way leaves earlier ones intact. A version is either the whole table
(``publish``) or the batches added to a log (``append_batches``). ``compact_log``
sums up a log's older batches, so that reading it doesn't get dearer with its age.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablework.operators.keys import join_on


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def _versions(spark: SparkSession, root: str, name: str) -> list[int]:
    out = []
    for child in list_children(spark, f"{root}/{name}"):
        if child.startswith("v=") and child[2:].isdigit():
            out.append(int(child[2:]))
    return sorted(out)


def _complete(spark: SparkSession, root: str, name: str) -> list[str]:
    """Paths of the complete versions of table ``name``, oldest first."""
    paths = [f"{root}/{name}/v={v:06d}" for v in _versions(spark, root, name)]
    return [path for path in paths if exists(spark, path + "/_SUCCESS")]


def publish(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and return the stored rows."""
    spark = df.sparkSession
    versions = _versions(spark, root, name)
    path = f"{root}/{name}/v={(versions[-1] + 1 if versions else 1):06d}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_batches(rows: DataFrame, batch: str, root: str, name: str) -> DataFrame:
    """Add the rows that log ``name`` does not hold yet; return what its readers need.

    The column ``batch`` names the batch of a row and is stored with it. Rows of new
    batches are appended as they come, without a shuffle. A batch delivered before, in
    whole or in part, is compared row by row, so a rerun adds nothing and a row that was
    late for its batch is still taken in. Nothing stored is rewritten. A write that dies
    half-way stays invisible, and the next call makes up for it. Readers pick the newest
    version of each key.
    """
    spark = rows.sparkSession
    log = _complete(spark, root, name)
    if log:
        stored = spark.read.schema(rows.schema).parquet(*log)
        again = join_on(rows.select(batch).distinct(), stored.select(batch).distinct(), [batch], "left_semi")
        low, high, count = again.agg(F.min(batch), F.max(batch), F.count(F.lit(1))).first()
        if count:
            near = stored.where(F.col(batch).between(low, high) | F.col(batch).isNull())
            held = join_on(near, again, [batch], "left_semi")
            rows = join_on(rows, again, [batch], "left_anti").union(join_on(rows, again, [batch], "left_semi").exceptAll(held))
    publish(rows, root, name)
    return read_log(spark, rows.schema, root, name)


def append_next(rows: DataFrame, number: int, batch: str, root: str, name: str) -> None:
    """Add batch ``number`` of a sequence to log ``name``, unless it was the last one added.

    For callers that repeat at most their last batch after a stop, as streams do. The
    number is stored in the column ``batch``. Only the last version is looked at.
    """
    spark = rows.sparkSession
    log = _complete(spark, root, name)
    if not log or spark.read.parquet(log[-1]).agg(F.max(batch)).first()[0] != number:
        publish(rows.withColumn(batch, F.lit(number).cast("long")), root, name)


# A compaction's parts. The last one is written last, so that it makes the others valid.
STATE, PENDING, FOLDED = "state", "pending", "folded"


def _compacted(spark: SparkSession, root: str, name: str) -> tuple[str | None, int]:
    """The folder of the last finished compaction of log ``name`` and the last log version it read."""
    folder = f"{root}/{name}_compacted"
    done = [v for v in _versions(spark, root, f"{name}_compacted") if exists(spark, f"{folder}/v={v:06d}/{FOLDED}/_SUCCESS")]
    if not done:
        return None, 0
    path = f"{folder}/v={done[-1]:06d}"
    return path, spark.read.parquet(f"{path}/{FOLDED}").agg(F.max("log_version")).first()[0]


def _parts(spark: SparkSession, schema: StructType, root: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The compacted state of log ``name`` and all rows since, as delivered."""
    path, seen = _compacted(spark, root, name)
    since = [p for p in _complete(spark, root, name) if int(p.rsplit("=", 1)[1]) > seen]
    read = spark.read.schema(schema)
    state = read.parquet(f"{path}/{STATE}") if path else spark.createDataFrame([], schema)
    pending = [f"{path}/{PENDING}"] * bool(path) + since
    return state, read.parquet(*pending) if pending else spark.createDataFrame([], schema)


def read_log(spark: SparkSession, schema: StructType, root: str, name: str) -> DataFrame:
    """Rows from which the current version of every key in log ``name`` can be picked.

    After a compaction these are its state and what was delivered since, not all that was
    ever delivered.
    """
    state, pending = _parts(spark, schema, root, name)
    return state.union(pending)


def compact_log(
    spark: SparkSession, schema: StructType, batch: str, until, root: str, name: str, current: Callable[[DataFrame], DataFrame]
) -> None:
    """Fold the batches of log ``name`` up to ``until`` into its state.

    ``current`` picks the rows that still count, keeping all columns. It must give the same
    rows however its input was folded before. Later batches stay as delivered, and rows that
    come late for a folded batch wait for the next compaction. Log and earlier
    compactions aren't touched, and a new one counts only when complete, so a stop at any
    point loses nothing.
    """
    log = _versions(spark, root, name)
    before, _ = _compacted(spark, root, name)
    state, pending = _parts(spark, schema, root, name)
    due = F.coalesce(F.col(batch) <= F.lit(until), F.lit(False))
    folder = f"{root}/{name}_compacted/v={max([0, *_versions(spark, root, f'{name}_compacted')]) + 1:06d}"
    current(state.union(pending.where(due))).select(*schema.names).write.parquet(f"{folder}/{STATE}")
    pending.where(~due).write.parquet(f"{folder}/{PENDING}")
    counts = pending.where(due).groupBy(F.col(batch).alias("batch")).agg(F.count(F.lit(1)).alias("n_rows"))
    if before:
        counts = counts.union(spark.read.parquet(f"{before}/{FOLDED}").where("n_rows > 0").select("batch", "n_rows"))
    seen = spark.range(1).select(F.lit(None).cast(schema[batch].dataType).alias("batch"), F.lit(0).cast("long").alias("n_rows"))
    totals = counts.groupBy("batch").agg(F.sum("n_rows").alias("n_rows")).union(seen)
    totals.withColumn("log_version", F.lit(log[-1] if log else 0)).write.parquet(f"{folder}/{FOLDED}")


def log_report(spark: SparkSession, schema: StructType, batch: str, root: str, name: str) -> DataFrame:
    """``log, batches_folded, rows_folded, state_rows, batches_pending, rows_pending`` of log ``name``, in one row."""
    path, _ = _compacted(spark, root, name)
    state, pending = _parts(spark, schema, root, name)
    counts = state.agg(F.count(F.lit(1)).alias("n")).select(F.lit(STATE).alias("kind"), "n").union(
        pending.groupBy(batch).agg(F.count(F.lit(1)).alias("n")).select(F.lit(PENDING), "n")
    )
    if path:
        counts = counts.union(spark.read.parquet(f"{path}/{FOLDED}").where("n_rows > 0").select(F.lit(FOLDED), "n_rows"))

    def batches(kind: str):
        return F.count_if(F.col("kind") == kind)

    def rows(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))

    return counts.agg(
        F.lit(name).alias("log"), batches(FOLDED).alias("batches_folded"), rows(FOLDED).alias("rows_folded"), rows(STATE).alias("state_rows"),
        batches(PENDING).alias("batches_pending"), rows(PENDING).alias("rows_pending"),
    )
