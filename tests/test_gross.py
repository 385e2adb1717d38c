"""Gross estimates: their error, and that no film's own figure reaches its estimate."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablework.operators.crossfit import RIDGE, cross_fitted
from tablework.plans.gross import gross_estimate, gross_estimate_of
from tablework.sources.schemas import raw_schema
from tablework.sources.tables import read_table
from tests.duckdb_check import data_dir


def estimates(df):
    return [(r.name, r.year, r.director, r.gross_estimate) for r in df.collect()]


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_error_is_within_seven_tenths_of_the_spread(spark, tables):
    rows = gross_estimate(spark, data_dir(tables)).collect()
    assert len(rows) == read_table(spark, data_dir(tables), "movies").count()
    assert all(r.gross_estimate is not None and 0 < r.gross_estimate < math.inf for r in rows)
    pairs = np.log([(r.gross_estimate, r.gross) for r in rows if r.gross is not None and r.gross > 0])
    assert np.sqrt(np.mean((pairs[:, 0] - pairs[:, 1]) ** 2)) <= 0.7 * np.std(pairs[:, 1])


def test_own_gross_and_that_of_repeated_rows_never_count(spark, small):
    films = read_table(spark, small, "movies")
    first = films.where("gross > 0 AND NOT isnan(gross)").first()
    copies = spark.createDataFrame([first] * 3, films.schema)

    def own(gross):
        changed = films.union(copies.withColumn("gross", gross))
        return [x[3] for x in estimates(gross_estimate_of(changed)) if x[:3] == (first.name, first.year, first.director)]

    low, high = own(F.lit(1.0)), own(F.lit(1e12) * (F.monotonically_increasing_id() + 1))
    assert len(low) >= 4 and np.allclose(low, high, rtol=1e-9) and np.allclose(low, low[0], rtol=1e-9)


def test_missing_values_in_every_column_and_nothing_to_learn_from(spark):
    schema = raw_schema("movies")
    empty = tuple(None for _ in schema)
    nan = tuple(math.nan if f.dataType.simpleString() == "double" else None for f in schema)
    odd = spark.createDataFrame([empty, nan, nan], schema)
    assert [r.gross_estimate for r in gross_estimate_of(odd).collect()] == [1.0, 1.0, 1.0]
    assert gross_estimate_of(odd.limit(0)).count() == 0


def test_each_fold_is_predicted_by_all_others(spark):
    draw = np.random.default_rng(4)
    x = draw.normal(size=(90, 2))
    y = 3 + x @ [2, -1] + draw.normal(size=90)
    rows = [(n % 3, float(a), float(b), None if n % 7 == 0 else float(t)) for n, ((a, b), t) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "fold int, a double, b double, y double").repartition(4)
    got = df.withColumn("p", cross_fitted(df, [F.col("a"), F.col("b")], F.col("y"), F.col("fold"), 3)).collect()
    full = np.c_[np.ones(90), x]
    for fold in range(3):
        use = np.array([r[0] != fold and r[3] is not None for r in rows])
        pull = np.diag([0, RIDGE, RIDGE])
        w = np.linalg.solve(full[use].T @ full[use] + pull, full[use].T @ y[use])
        assert all(math.isclose(r.p, w @ [1, r.a, r.b], rel_tol=1e-9) for r in got if r.fold == fold)
