"""A compacted delivery log gives the same panel as its whole history, whatever happens in between."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tablework.runtime import run_folder
from tablework.sources import store
from tablework.sources.tables import read_table
from tests.duckdb_check import  rows_of_spark

LOG = "epi_deaths"


@pytest.fixture
def raw(spark, small):
    return read_table(spark, small, LOG)


def state(spark, root, version):
    return rows_of_spark(spark.read.parquet(f"{root}/{LOG}_compacted/v={version:06d}/state"))


def counts(report):
    return {r.log: tuple(r)[1:] for r in report.collect()}


def test_a_repeated_micro_batch_is_added_once(spark):
    root, rows = run_folder(spark, "test_repeat"), spark.range(3)
    for number in (0, 1, 1, 2):
        store.append_next(rows, number, "n", root, "log")
    assert store.read_log(spark, rows.withColumn("n", F.lit(0).cast("long")).schema, root, "log").count() == 9
