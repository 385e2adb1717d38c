"""Restart, replay and idempotency laws of the stores, upserts, streams and catalog jobs."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tablework.runtime import run_folder
from tablework.sources.store import append_batches
from tests.duckdb_check import rows_of_spark


def test_batches_are_applied_once_and_failed_writes_stay_invisible(spark):
    root = run_folder(spark, "test_batches")
    rows = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", None)], "k int, v string, batch int")
    assert append_batches(rows, "batch", root, "log").count() == 3
    # A write that was cut off, made up for the test: files without the marker of success.
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/log/v=000002")
    more = rows.union(spark.createDataFrame([(3, "c", 10)], rows.schema))
    got = append_batches(more, "batch", root, "log")
    assert rows_of_spark(got) == rows_of_spark(more)


def _split_files(spark, df, name, key, parts, folder):
    """Write ``df`` as ``parts`` files of table ``name`` ordered by ``key`` (a delivery split for the test)."""
    bounds = df.approxQuantile(key, [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(key) > F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col(key) <= F.lit(edges[i + 1]))
        out = os.path.join(folder, f"stage-{i}")
        part.coalesce(1).write.parquet(out)
        (src,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        paths.append((os.path.join(out, src), f"{name}-{i:03d}.parquet"))
    return paths


def _deliver(paths, folder, upto):
    for src, target in paths[:upto]:
        dst = os.path.join(folder, target)
        if not os.path.exists(dst):
            os.link(src, dst)
