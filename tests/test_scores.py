"""Customer scores, assessment ratios and the lag of deaths: worked examples and the same statements in SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from tablework.plans import assessment, customer_scores, death_lag
from tablework.sources.schemas import raw_schema
from tests.duckdb_check import assert_same, data_dir, duck

DAY = dt.date(2024, 12, 31)
JOBS = [
    (customer_scores.customer_scores, customer_scores.CUSTOMER_SCORES_SQL),
    (assessment.assessment_ratios, assessment.ASSESSMENT_RATIOS_SQL),
    (death_lag.death_lag, death_lag.DEATH_LAG_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_sql(spark, tables, job, sql):
    folder = data_dir(tables)
    assert_same(job(spark, folder), duck(folder), sql)


def scores(spark, ordered):
    """Rows by customer for ``(customer, age in days, value)`` of one order each."""
    heads = [(n, DAY - dt.timedelta(age), DAY, None, "Shipped", None, customer) for n, (customer, age, _) in enumerate(ordered)]
    lines = [(n, "P", None if value is None else 1, Decimal(value or 0), 1) for n, (*_, value) in enumerate(ordered)]
    people = [(c, "Namesake", *[None] * 11) for c in range(1, 6)]
    frames = [spark.createDataFrame(rows, raw_schema(t)) for t, rows in (("shop_orders", heads), ("order_details", lines), ("shop_customers", people))]
    return {r.customerNumber: tuple(r)[2:] for r in customer_scores.customer_scores_of(*frames, as_of=DAY).collect()}


def test_scores_count_strictly_worse_customers(spark):
    ordered = [(1, 9, 5), (2, 9, None), (3, 0, 7), (3, 1, -2), *[(4, age, 1) for age in range(30, 35)], (4, -1, 900), (99, 0, 1)]
    assert scores(spark, ordered) == {
        1: (9, 1, 5, 2, 1, 2),
        2: (9, 1, 0, 2, 1, 1),
        3: (0, 2, 5, 4, 3, 2),
        4: (30, 5, 5, 1, 4, 2),
    }
    assert scores(spark, []) == {}


def test_assessment_example_and_scale(spark):
    rows = [(100, 100), (200, 100), (400, 400), (0, 5), (5, 0), (None, 5)]
    for factor in (1, 3):
        sales = spark.createDataFrame(
            [("D", None, price, value * factor) for price, value in rows] + [(None, DAY, 1, 1), ("D", DAY, 2, factor)],
            "TaxDistrict string, SaleDateConverted date, SalePrice long, TotalValue long",
        )
        got = {r.sale_year: tuple(r)[2:] for r in assessment.assessment_ratios_of(sales).collect()}
        assert got[None] == pytest.approx((3, factor, 100 / 6, 35 / 36))
        assert got[2024] == pytest.approx((1, factor / 2, 0, 1))


def lags(spark, series):
    """Result by location for lists of (cases, deaths) by day; None is a missing day."""
    rows = [
        ("x", None if place == "World" else "Europe", place, DAY + dt.timedelta(n), 1, None, day[0], None, day[1], dt.datetime(2025, 1, 1))
        for place, days in series.items() for n, day in enumerate(days) if day
    ]
    got = death_lag.death_lag_of(spark.createDataFrame(rows, raw_schema("epi_deaths"))).collect()
    return {r.location: tuple(r)[1:] for r in got}


def test_lag_is_found_and_ties_take_the_shortest(spark):
    cases = [1000 + (n * n * 37) % 601 for n in range(120)]
    late = [(c, cases[n - 11] // 10 if n >= 11 else None) for n, c in enumerate(cases)]
    late[50] = None
    straight = [(n, 2 * n) for n in range(100)]
    wave = [3, 9, 40, 7, 1, 0, 22, 5, 18, 60]  # repeats every ten days, so that lags 3, 13, 23 and 33 are equally good
    waves = [(wave[n % 10], wave[(n - 3) % 10] if n >= 60 else None) for n in range(120)]
    got = lags(spark, {"waves": waves, "late": late, "more": [d and (d[0], d[1] and 10 * d[1]) for d in late], "straight": straight,
                       "flat": [(5, n) for n in range(100)], "short": straight[:29], "silent": [(None, None)] * 50, "World": straight})
    assert got["late"][0] == got["more"][0] == 11 and got["late"][2] == pytest.approx(10, rel=0.01)
    assert got["waves"][0] == 3 and got["straight"][1] > 0.99
    assert got["flat"] == got["short"] == got["silent"] == (None, None, None) and "World" not in got
