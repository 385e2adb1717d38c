"""Keeping the first recorded sale of each raw sale record as extract rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.operators.latest import first_record
from tablework.plans.housing import DUPLICATE_KEYS
from tablework.runtime import run_folder
from tablework.streaming.common import collected, table_stream


def first_sales_stream(spark: SparkSession, folder: str, root: str, glob: str | None = None) -> DataFrame:
    """The lowest-UniqueID row of each raw sale record among all extract rows so far.

    Every row is appended to a table once; the first sales are picked when it is
    read, so a lower UniqueID that arrives later takes the place of the kept row.
    """
    rows = collected(table_stream(spark, folder, "housing_sales", glob), root)
    return first_record(rows, DUPLICATE_KEYS, "UniqueID")


def first_sales(spark: SparkSession, base: str) -> DataFrame:
    """First recorded sales kept by a stream over the extract rows."""
    return first_sales_stream(spark, base, run_folder(spark, "housing_dedupe_stream"))


FIRST_SALES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ParcelID, PropertyAddress, SalePrice, SaleDate, LegalReference
                               ORDER BY UniqueID) AS rn
  FROM housing_sales) WHERE rn = 1
"""
