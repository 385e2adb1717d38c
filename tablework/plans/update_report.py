"""What each update of the cleaning changes, counted on a working copy of the raw sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.reshape import add_columns
from tablework.plans.housing import fill_addresses_of, recode_vacant_of, split_addresses_of, standardize_dates_of
from tablework.runtime import freeze, run_folder
from tablework.sources.store import publish
from tablework.sources.tables import read_table

NEW_COLUMNS = {
    "SaleDateConverted": "date", "PropertySplitAddress": "string", "PropertySplitCity": "string",
    "OwnerSplitAddress": "string", "OwnerSplitCity": "string", "OwnerSplitState": "string",
}
# The updates in their order, each named for the column it sets. No column is set twice.
UPDATES = ("SaleDate", "SaleDateConverted", "PropertyAddress", *list(NEW_COLUMNS)[1:], "SoldAsVacant")


def update_report_of(raw: DataFrame, out_root: str) -> DataFrame:
    """``step, column_name, rows_changed, rows_missing`` of the nine updates, also of those without effect.

    A row counts as changed if its value differs from the one before the update; NULL
    that stays NULL doesn't. The copy with all raw columns and the six new ones is
    published below ``out_root`` as ``working_copy``. As no update touches another one's
    column, the values before all of them are those before each, and one pass over the
    rows counts every change.
    """
    copy = add_columns(raw, NEW_COLUMNS)
    before = F.struct(*[F.col(c) for c in UPDATES]).alias("__before")
    updated = freeze(recode_vacant_of(split_addresses_of(fill_addresses_of(standardize_dates_of(copy.select("*", before))))))
    publish(updated.select(*copy.columns), out_root, "working_copy")
    counts = updated.agg(*[
        F.struct(
            F.lit(step).alias("step"),
            F.lit(c).alias("column_name"),
            F.count_if(~F.col(c).eqNullSafe(F.col(f"__before.{c}"))).alias("rows_changed"),
            F.count_if(F.col(c).isNull()).alias("rows_missing"),
        ).alias(c)
        for step, c in enumerate(UPDATES, 1)
    ])
    return counts.select(F.inline(F.array(*UPDATES)))


def update_report(spark: SparkSession, base: str) -> DataFrame:
    """Changed and missing values for each update of the cleaning, over all raw sales."""
    return update_report_of(read_table(spark, base, "housing_sales"), run_folder(spark, "housing_update_report"))
