"""Jobs checked against results worked out by hand on a few invented rows."""

import datetime as dt
import math

import pytest

from tablework.operators.correlation import pearson_long
from tablework.operators.regression import fit_band
from tablework.sources.csv import read_csv, write_csv
from tablework.streaming import epi as epi_stream
from tablework.streaming import housing as housing_stream

DAY = dt.date(2021, 3, 1)


@pytest.mark.parametrize("value", [0.1, 1 / 3, 1e9 + 0.1])
@pytest.mark.parametrize("rows", [10, 33])
def test_a_constant_side_has_no_correlation(spark, value, rows):
    # The column varies, but not over the rows where the other one is present.
    data = [(value, float(i)) for i in range(rows)] + [(5.0, None)]
    got = {(r[0], r[1]): r[2] for r in pearson_long(spark.createDataFrame(data, "x double, y double"), ["x", "y"]).collect()}
    assert got["x", "y"] is None and got["y", "x"] is None and got["y", "y"] == pytest.approx(1)


def test_the_band_of_an_exact_line_is_the_line(spark):
    data = [(0.1 * i, 0.3 * i + 0.7) for i in range(17)]
    for r in fit_band(spark.createDataFrame(data, "x double, y double"), "x", "y", 5).collect():
        assert not math.isnan(r["lower"]) and r["lower"] == pytest.approx(r["fit"], abs=1e-6) == r["upper"]


def test_csv_keeps_line_breaks_in_quoted_text(spark, tmp_path):
    rows = [("two\nlines", 1), (' "quoted", ', 2)]
    write_csv(spark.createDataFrame(rows, "t string, n int"), f"{tmp_path}/out")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/out", "t string, n int").collect()), key=lambda r: r[1]) == rows


@pytest.mark.parametrize(
    "table, stream, batch",
    [
        ("housing_sales", housing_stream.first_sales, None),
        ("epi_vaccinations", epi_stream.running_vaccinations, None),
    ],
)
def test_streams_read_a_table_stored_as_a_folder(spark, small, tmp_path, table, stream, batch):
    spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    got = stream(spark, str(tmp_path))
    assert got.count() == (batch or stream)(spark, small).count() > 0
