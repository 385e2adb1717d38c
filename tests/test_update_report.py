"""Counts of changed values against the tables that the single cleaning steps return."""

import pytest
from tablework.plans.update_report import update_report, update_report_of
from tablework.runtime import run_folder
from tablework.sources.schemas import raw_schema


def report(df):
    return [tuple(r) for r in df.orderBy("step").collect()]


def test_every_update_on_a_few_sales(spark):
    columns = raw_schema("housing_sales").names

    def sale(**values):
        return tuple(values.get(c) for c in columns)

    rows = [
        sale(UniqueID=1, ParcelID="a", SaleDate="1/2/2015", PropertyAddress="1 ELM, X", SoldAsVacant="N", OwnerAddress="1 ELM, X, TN"),
        sale(UniqueID=2, ParcelID="a", SaleDate="2015-01-02", SoldAsVacant="Yes", OwnerAddress="PO BOX 7"),
        sale(UniqueID=3, ParcelID="b", SaleDate="2/30/2015", SoldAsVacant=None),
    ]
    root = run_folder(spark, "test_update_report")
    raw = spark.createDataFrame(rows, raw_schema("housing_sales"))
    assert report(update_report_of(raw, root)) == [
        (1, "SaleDate", 1, 0), (2, "SaleDateConverted", 1, 2), (3, "PropertyAddress", 1, 1), (4, "PropertySplitAddress", 2, 1),
        (5, "PropertySplitCity", 2, 1), (6, "OwnerSplitAddress", 2, 1), (7, "OwnerSplitCity", 2, 1), (8, "OwnerSplitState", 2, 1),
        (9, "SoldAsVacant", 1, 1),
    ]
    copy = spark.read.parquet(f"{root}/working_copy/v=000001")
    assert copy.columns[:19] == columns and len(copy.columns) == 25 and copy.count() == 3
    assert [r[1:] for r in report(update_report_of(raw.limit(0), root))] == [(c, 0, 0) for _, c, *_ in report(update_report_of(raw, root))]
