"""Every job with a SQL statement of its result is compared with DuckDB."""

import pytest

from tablework.plans import  movies


def test_approximate_spearman_is_within_bound(spark, base):
    exact = {(r[0], r[1]): r[2] for r in movies.spearman(spark, base).collect()}
    approx = {(r[0], r[1]): r[2] for r in movies.spearman_approx(spark, base).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None) == (approx[k] is None)
        if v is not None:
            assert abs(v - approx[k]) <= 0.01


def test_approximate_company_count_is_within_bound(spark, base):
    exact = read_raw(spark, base).where("company IS NOT NULL").select("company").distinct().count()
    approx = movies.company_count_approx(spark, base).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


def read_raw(spark, base):
    from tablework.sources.tables import read_table

    return read_table(spark, base, "movies")
