"""Open amounts by age: worked examples and the same statement in SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from tablework.plans import receivables
from tablework.runtime import run_folder
from tablework.sources.schemas import raw_schema
from tests.duckdb_check import assert_same, data_dir, duck

DAY = dt.date(2024, 12, 31)


def statement(spark, orders, payments, customers=(1, 2, 3, 4, 5, 6, 7)):
    """Rows by customer for ``(customer, order, age in days, value)`` and ``(customer, check, age, amount)``."""
    lines, heads = [], []
    for customer, number, age, value in orders:
        heads.append((number, DAY - dt.timedelta(age), DAY, None, "Shipped", None, customer))
        lines.append((number, "P", None if value is None else 1, Decimal(value or 0), 1))
    checks = [(c, check, DAY - dt.timedelta(age), Decimal(amount)) for c, check, age, amount in payments]
    people = [(c, f"Customer {c}", *[None] * 11) for c in customers]
    tables = zip(("shop_orders", "order_details", "shop_customers", "payments"), (heads, lines, people, checks))
    root = run_folder(spark, "test_receivables")
    frames = [spark.createDataFrame(rows, raw_schema(name)) for name, rows in tables]
    got = receivables.receivables_ageing_of(*frames, root, as_of=DAY)
    unsettled = {(r.orderNumber, int(r.open_amount)) for r in spark.read.parquet(f"{root}/unsettled_orders").collect()}
    return {r.customerNumber: tuple(map(int, r[2:])) for r in got.collect()}, unsettled


def test_oldest_orders_are_settled_first(spark):
    orders = [
        (1, 11, 40, 100), (1, 12, 20, 50),  # 120 paid: 30 of the second are open
        (2, 21, 91, 10), (2, 22, 90, 10), (2, 23, 61, 10), (2, 24, 60, 10), (2, 25, 31, 10), (2, 26, 30, 10), (2, 27, 0, 10),
        (3, 31, 5, 100),  # paid too much
        (4, 41, 5, 100),  # more refunded than paid
        (5, 52, 9, 70), (5, 51, 9, 30), (5, 50, 100, None), (5, 53, 100, 0), (5, 54, -1, 900),  # same day; no value; tomorrow
        (99, 91, 1, 5),  # unknown customer
    ]
    payments = [
        (1, "a", 50, 150), (1, "b", 10, -30), (2, "a", 1, 15), (3, "a", 1, 130), (3, "a", 1, 130), (4, "a", 1, 20), (4, "b", 1, -50),
        (5, "a", 2, 40), (5, "b", -1, 900), (6, "a", 1, 25), (99, "a", 1, 1),
    ]
    got, unsettled = statement(spark, orders, payments)
    assert got == {
        1: (30, 0, 0, 0, 0, 30),
        2: (20, 20, 15, 0, 0, 55),
        3: (0, 0, 0, 0, 30, -30),
        4: (100, 0, 0, 0, 0, 130),
        5: (60, 0, 0, 0, 0, 60),
        6: (0, 0, 0, 0, 25, -25),
    }
    assert {(12, 30), (22, 5), (23, 10), (41, 100), (52, 60), (91, 4)} <= unsettled
    assert not {number for number, _ in unsettled} & {11, 21, 31, 50, 51, 53, 54}


def test_refunds_alone_and_no_rows(spark):
    assert statement(spark, [], [(7, "a", 3, -40)])[0] == {7: (0, 0, 0, 0, 0, 40)}
    assert statement(spark, [], []) == ({}, set())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_matches_sql(spark, tables):
    folder = data_dir(tables)
    assert_same(receivables.receivables_ageing(spark, folder), duck(folder), receivables.RECEIVABLES_AGEING_SQL)
