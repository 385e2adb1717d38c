"""The repeat-sales index against least squares over every single pair."""

import datetime as dt
import math
from itertools import pairwise

import numpy as np
import pytest
from tablework.plans.price_index import price_index, price_index_of

SCHEMA = "UniqueID long, ParcelID string, SaleDateConverted date, SalePrice int"


def quarter(day):
    return dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)


def plain_index(sales):
    """``{quarter: (sales, index)}`` from a matrix with one line per pair of sales."""
    kept = sorted((p, day, i, price) for i, p, day, price in sales if day and price and price > 0)
    quarters = sorted({quarter(s[1]) for s in kept})
    pairs = [(quarter(a[1]), quarter(b[1]), math.log(b[3] / a[3])) for a, b in pairwise(kept) if a[0] == b[0]]
    pairs = [p for p in pairs if p[0] != p[1]]
    linked = {quarters[0]}
    for _ in quarters:
        linked |= {q for a, b, _ in pairs for q in (a, b) if a in linked or b in linked}
    known = sorted(linked)
    lines, change = np.zeros((len(pairs) + 1, len(known))), np.zeros(len(pairs) + 1)
    for n, (a, b, growth) in enumerate(pairs):
        if a in linked:
            lines[n, known.index(a)], lines[n, known.index(b)], change[n] = -1, 1, growth
    lines[-1, 0] = 1
    levels = dict(zip(known, 100 * np.exp(np.linalg.lstsq(lines, change, rcond=None)[0])))
    return {q: (sum(quarter(s[1]) == q for s in kept), levels.get(q)) for q in quarters}


def assert_index(df, want):
    got = {r.quarter_start: (r.sales, r.price_index) for r in df.collect()}
    assert got.keys() == want.keys()
    for q, (n, level) in want.items():
        assert got[q][0] == n and (got[q][1] is None) == (level is None)
        assert level is None or math.isclose(got[q][1], level, rel_tol=1e-8)


def test_one_pair_unlinked_quarters_and_rows_without_a_price(spark):
    day = dt.date
    rows = [
        (1, "a", day(2013, 1, 5), 200), (2, "a", day(2013, 4, 1), 300), (3, "a", day(2013, 6, 30), 900),  # the last two within a quarter
        (4, "b", day(2014, 2, 1), 100), (5, "b", day(2014, 8, 1), 150),  # linked only to each other
        (6, "c", day(2012, 1, 1), 0), (7, "c", None, 5), (8, "c", day(2015, 1, 1), None), (9, "d", day(2013, 2, 2), 70),
    ]
    got = {r.quarter_start: (r.sales, r.price_index and round(r.price_index, 9)) for r in price_index_of(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {
        day(2013, 1, 1): (2, 100.0), day(2013, 4, 1): (2, 150.0), day(2014, 1, 1): (1, None), day(2014, 7, 1): (1, None),
    }
    assert price_index_of(spark.createDataFrame([], SCHEMA)).count() == 0
