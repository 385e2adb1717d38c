"""Session-level helpers: the shared working folder."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession



def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and streaming progress below it, so a
    lost executor never takes state with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by the cluster"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; no two runs share one."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/tablework/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def freeze(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet below the shared folder and read it back.

    This cuts the lineage: later branches that read an intermediate result
    several times (self-joins, two-pass statistics) scan the written rows
    instead of recomputing them, a lost executor costs a re-read rather than
    a recomputation, and non-deterministic steps such as a sampled range
    partitioning are fixed once. Unlike ``DataFrame.checkpoint`` it computes
    its input only once.
    """
    spark = df.sparkSession
    path = run_folder(spark, "intermediate")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
