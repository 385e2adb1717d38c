"""The gap-free panel and the audit: small panels worked out by hand, and the same in SQL."""

import datetime as dt

import pytest

from tablework.plans import panel_quality
from tablework.sources.schemas import raw_schema
from tests.duckdb_check import assert_same, data_dir, duck


def day(n):
    return dt.date(2021, 1, 1) + dt.timedelta(n)


def deaths(spark, rows):
    """Rows of ``(location, day, population, total_cases, new_cases, total_deaths, new_deaths)``."""
    return spark.createDataFrame([("X", "Asia", r[0], day(r[1]), *r[2:], None) for r in rows], raw_schema("epi_deaths"))


def doses(spark, rows):
    """Rows of ``(location, day, people_vaccinated)``."""
    return spark.createDataFrame([("X", "Asia", r[0], day(r[1]), None, None, r[2], None) for r in rows], raw_schema("epi_vaccinations"))


def test_last_known_values_are_carried_over_gaps(spark):
    cases = [("A", 0, None, 5, 0, None, 0), ("A", 1, 200, None, 0, 3, 0), ("A", 3, None, 9, 0, 2, 0), ("b", 0, 0, 1, 0, 1, 0), ("C", 5, 10, None, 0, None, 0)]
    shots = [("A", -4, 10), ("A", 2, 50), ("A", 3, None), ("A", 9, 70), ("b", 0, 1), ("B", 0, 7), ("only doses", 1, 1)]
    got = panel_quality.complete_panel_of(deaths(spark, cases), doses(spark, shots)).orderBy("location", "date").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("A", day(0), None, 5, None, 10, None, True),
        ("A", day(1), 200, 5, 3, 10, 5.0, True),
        ("A", day(2), 200, 5, 3, 50, 25.0, False),
        ("A", day(3), 200, 9, 2, 50, 25.0, True),
        ("C", day(5), 10, None, None, None, None, True),
        ("b", day(0), 0, 1, 1, 1, None, True),
    ]


def test_all_issues_also_on_one_day(spark):
    rows = [
        ("A", 0, 1, 10, 10, 5, 1), ("A", 1, 1, 8, 1, 4, -1),
        ("A", 2, 1, None, 3, 4, 2), ("A", 3, 1, 9, 7, None, 1),
        ("A", 6, 1, 7, 100, 3, 100),
        ("B", 6, 1, 1, 99, 1, 99),
    ]
    got = {tuple(r) for r in panel_quality.panel_audit_of(deaths(spark, rows)).collect()}
    assert got == {
        ("A", day(1), "total_cases fell", -2), ("A", day(1), "new_cases differs", 3), ("A", day(1), "total_deaths fell", -1),
        ("A", day(2), "new_deaths differs", 2),
        ("A", day(4), "missing day", None), ("A", day(5), "missing day", None),
        ("A", day(6), "total_cases fell", -2), ("A", day(6), "total_deaths fell", -1),
    }


def test_empty_panels(spark):
    assert panel_quality.complete_panel_of(deaths(spark, []), doses(spark, [])).count() == 0
    assert panel_quality.panel_audit_of(deaths(spark, [])).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (panel_quality.complete_panel, panel_quality.COMPLETE_PANEL_SQL), (panel_quality.panel_audit, panel_quality.PANEL_AUDIT_SQL),
])
def test_matches_sql(spark, tables, job, sql):
    folder = data_dir(tables)
    assert_same(job(spark, folder), duck(folder), sql)
