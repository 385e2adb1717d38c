"""Hand-computed cases for the operators, on small rows made up for each test."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tablework.functions.scalar import fill_missing, percent, text_prefix, to_int64
from tablework.operators.correlation import kendall_pairs, pearson_long, spearman_pairs
from tablework.operators.encoding import encode_categories
from tablework.operators.profile import null_profile
from tablework.operators.ranking import prefix_before
from tablework.operators.regression import linear_fit, scatter_bins
from tablework.operators.sequence import running_by_day
from tablework.plans import  movies


def D(s):
    return dt.date.fromisoformat(s)


def test_percent_handles_zero_and_null(spark):
    df = spark.createDataFrame([(1, 4), (1, 0), (None, 4)], "a long, b long")
    got = [r[0] for r in df.select(percent("a", "b")).collect()]
    assert got == [25.0, None, None]


def test_running_sum_shares_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([("g", 1, None), ("g", 2, 1), ("g", 2, 2), ("g", 3, None)], "g string, d int, v long")
    got = sorted((r["d"], r["run"]) for r in running_by_day(df, ["g"], "d", {"run": "v"}).collect())
    assert [v for _, v in got[:1]] == [None] and [v for _, v in got[1:]] == [3, 3, 3]


def _orders(spark, rows):
    return spark.createDataFrame(rows, "orderNumber long, orderDate date, customerNumber long")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "orderNumber long, productCode string, quantityOrdered int, priceEach decimal(10,2)")


def _customers(spark, rows):
    return spark.createDataFrame(rows, "customerNumber long, customerName string, creditLimit decimal(10,2)")


def _exposure_inputs(spark, payments):
    orders = _orders(spark, [(1, D("2020-01-01"), 7), (2, D("2020-01-10"), 7)])
    lines = _lines(spark, [(1, "p", 1, Decimal("100")), (2, "p", 1, Decimal("50"))])
    custs = _customers(spark, [(7, "N", Decimal("1000"))])
    pays = spark.createDataFrame(payments, "customerNumber long, paymentDate date, amount decimal(10,2)")
    return orders, lines, custs, pays


def _model_tables(spark):
    lines = [(1, "p", 1), (1, "p", 1), (1, "P", 1), (2, "p", None), (2, "p", 1), (9, "p", 1), (9, "none", 1), (None, "p", 1), (1, None, 1), (4, "p", 1)]
    day = D("2020-01-01")
    return {
        "shop_orders": _orders(spark, [(1, day, 7), (2, day, 8), (4, day, 7), (4, day, None), (None, day, 7)]),
        "order_details": _lines(spark, [(*line, Decimal("5")) for line in lines]),
        "products": spark.createDataFrame([("p",), (None,)], "productCode string"),
        "shop_customers": _customers(spark, [(7, "N", None), (None, "M", None)]),
        "payments": spark.createDataFrame([(7, "a"), (7, "a")], "customerNumber long, checkNumber string"),
    } | {name: spark.createDataFrame([(1,)], "id long") for name in ("employees", "offices")}


def test_prefix_before_sums_smaller_rows_of_the_group(spark):
    rows = [(g, v, (v * 7) % 5 + 1) for g in ("a", "b", None) for v in range(40)]
    df = spark.createDataFrame(rows, "g string, v int, w long")
    for parts in (1, 7):
        got = {(r["g"], r["v"]): r["before"] for r in prefix_before(df, ["g"], "v", "w", parts=parts).collect()}
        assert got == {(g, v): sum(w for h, u, w in rows if h == g and u < v) for g, v, _ in rows}


def test_encode_categories_codes(spark):
    df = spark.createDataFrame([("b",), ("B",), (None,), ("a",), ("b",)], "t string")
    assert [r[0] for r in encode_categories(df, ["t"]).collect()] == [2, 0, -1, 1, 2]


def test_null_profile_rounds_half_to_even(spark):
    rows = [(None if i == 0 else 1.0, None if i < 3 else "x") for i in range(8)]
    df = spark.createDataFrame(rows, "a double, b string")
    assert [r["pct_missing"] for r in null_profile(df).collect()] == [12, 38]


def test_zero_fill_truncates(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(to_int64(fill_missing("x", 0.0))).collect()] == [2, -2, 0, 0]


def test_release_prefix(spark):
    df = spark.createDataFrame([("1986-08-22",), ("June 13, 1980",), (None,)], "r string")
    assert [r[0] for r in df.select(text_prefix("r", 4)).collect()] == ["1986", "June", "nan"]


def _corr(pairs, a, b):
    return {(r["feature_a"], r["feature_b"]): r["corr"] for r in pairs.collect()}[(a, b)]


def test_pearson_pairwise_complete_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0), (None, 9.0, 5.0), (7.0, None, 5.0)],
                               "x double, y double, k double")
    pairs = pearson_long(df, ["x", "y", "k"])
    assert math.isclose(_corr(pairs, "x", "y"), 0.5)
    assert _corr(pairs, "k", "k") is None and _corr(pairs, "x", "k") is None


def test_spearman_ranks_within_complete_rows(spark):
    rows = [(1, 3), (2, 1), (2, 4), (5, None), (None, 2), (3, 8), (9, 8), (4, None)]
    df = spark.createDataFrame(rows, "x long, y long")
    assert math.isclose(_corr(spearman_pairs(df, ["x", "y"]), "x", "y"), 0.789474, abs_tol=1e-6)


def test_kendall_tau_b(spark):
    df = spark.createDataFrame([(1, 1), (2, 3), (2, 2), (3, 2)], "x long, y long")
    assert math.isclose(_corr(kendall_pairs(df, ["x", "y"]), "x", "y"), 0.4)


def test_strong_pairs_threshold(spark):
    pairs = spark.createDataFrame([("a", "a", 1.0), ("a", "b", 0.5), ("a", "c", -0.9), ("b", "c", None)],
                                  "feature_a string, feature_b string, corr double")
    assert [r["corr"] for r in movies.strong_pairs_of(pairs).collect()] == [1.0]


def test_linear_fit(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    r = linear_fit(df, "x", "y").first()
    assert (r["slope"], r["intercept"], r["r2"], r["n"]) == (2.0, 1.0, 1.0, 3)


def test_scatter_bins_cover_every_row(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(100)], "x long, y long")
    bins = scatter_bins(df, "x", "y", 10).collect()
    assert sum(r["films"] for r in bins) == 100 and max(r["bx"] for r in bins) == 9


def test_update_where_leaves_unknown_rows(spark):
    from tablework.operators.reshape import add_columns, update_where

    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, "c")], "k int, v string")
    out = update_where(add_columns(df, {"d": "date"}), {"v": F.lit("z")}, F.col("k") > 2)
    assert [r["v"] for r in out.collect()] == ["a", "b", "z"] and dict(out.dtypes)["d"] == "date"


def test_select_by_type_counts_booleans_as_numeric(spark):
    from tablework.operators.profile import select_by_type

    df = spark.createDataFrame([(1, "a", True, 1.5)], "i int, t string, b boolean, d double")
    assert select_by_type(df, "numeric").columns == ["i", "b", "d"]
    assert select_by_type(df, "text").columns == ["t"]


def test_csv_load_by_position_round_trips(spark, small, tmp_path):
    from tablework.sources.csv import load_csv, write_csv
    from tablework.sources.schemas import RAW_DDL
    from tablework.sources.tables import read_table
    from tests.duckdb_check import rows_of_spark

    raw = read_table(spark, small, "housing_sales")
    write_csv(raw, str(tmp_path / "extract"))
    loaded = load_csv(spark, str(tmp_path / "extract"), RAW_DDL["housing_sales"])
    assert rows_of_spark(loaded) == rows_of_spark(raw)
