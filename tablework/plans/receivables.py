"""Statement of accounts: what customers owe, by the age of their unpaid orders.

Payments settle a customer's oldest orders first, whatever order they were meant for.
An order is thus open by as much as the customer's order values up to it exceed
everything paid, and by no more than its own value. The two running totals are taken in
day blocks, so a wholesale customer's history is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.sequence import cumulative_in_sequence
from tablework.plans.sales import MONEY, ORDER_TOTALS_SQL, order_totals_of
from tablework.runtime import freeze, run_folder
from tablework.sources.store import publish
from tablework.sources.tables import read_table

DEFAULT_AS_OF = "2024-12-31"
# Column and the greatest age in days of the orders in it; the last one takes all older ones.
AGES = {"days_0_30": 30, "days_31_60": 60, "days_61_90": 90, "days_over_90": None}


def _money(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def settled_orders_of(orders: DataFrame, lines: DataFrame, payments: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """``customerNumber, orderNumber, orderDate, value, open_amount, paid`` of orders and payments up to ``as_of``.

    Orders without a value above zero are left out. Each customer's payments, identical
    repeated rows once and refunds subtracted, come as one more row: without an order
    number, ``value`` and ``open_amount`` 0 and their total as ``paid``. ``as_of`` is
    today if not given.
    """
    limit = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    due = order_totals_of(orders.where(F.col("orderDate") <= limit), lines).where(F.col("sales_value") > 0)
    paid = payments.where(F.col("paymentDate") <= limit).distinct().groupBy("customerNumber").agg(F.sum("amount").cast(MONEY).alias("paid"))
    # What was paid opens the account with a negative step, before any order.
    steps = due.select(
        "customerNumber", "orderNumber", "orderDate", F.col("sales_value").alias("value"), F.lit(0).cast(MONEY).alias("paid"), F.col("sales_value").alias("step")
    ).unionByName(
        paid.select(
            "customerNumber", F.lit(None).cast("long").alias("orderNumber"), F.lit("0001-01-01").cast("date").alias("orderDate"), F.lit(0).cast(MONEY).alias("value"),
            "paid", (-F.greatest("paid", F.lit(0))).cast(MONEY).alias("step"),
        )
    )
    account = cumulative_in_sequence(freeze(steps), ["customerNumber"], "orderDate", "orderNumber", {"owed": "step"})
    open_amount = F.greatest(F.least("owed", "value"), F.lit(0)).cast(MONEY)
    return account.select("customerNumber", "orderNumber", "orderDate", "value", open_amount.alias("open_amount"), "paid")


def receivables_ageing_of(orders, lines, customers, payments, out_root: str, as_of: str | dt.date | None = None) -> DataFrame:
    """What every known customer with an order or payment up to ``as_of`` still owes, by age.

    The orders that aren't fully settled are published below ``out_root`` as
    ``unsettled_orders`` with their open amounts. ``unapplied_credit`` is what was paid
    beyond all orders, and ``balance`` is all order values minus all payments.
    """
    limit = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    account = freeze(settled_orders_of(orders, lines, payments, as_of))
    unsettled = account.where(F.col("open_amount") > 0)
    publish(unsettled.select("customerNumber", "orderNumber", "orderDate", "value", "open_amount"), out_root, "unsettled_orders")

    age, youngest, bands = F.datediff(limit, F.col("orderDate")), 0, []
    for name, oldest in AGES.items():
        inside = (age >= youngest) if oldest is None else age.between(youngest, oldest)
        bands.append(_money(F.sum(F.when(inside, F.col("open_amount")))).alias(name))
        youngest = (oldest or 0) + 1
    balance = F.sum("value") - F.sum("paid")
    totals = account.groupBy("customerNumber").agg(
        *bands, _money(F.greatest(-balance, F.lit(0))).alias("unapplied_credit"), balance.cast(MONEY).alias("balance")
    )
    return customers.select("customerNumber", "customerName").join(totals, "customerNumber")


def receivables_ageing(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open amounts of all customers by age, and the list of unsettled orders as a stored table."""
    tables = (read_table(spark, base, name) for name in ("shop_orders", "order_details", "shop_customers", "payments"))
    return receivables_ageing_of(*tables, run_folder(spark, "receivables"), as_of)


RECEIVABLES_AGEING_SQL = f"""
WITH due AS (
  SELECT customerNumber, orderDate, sales_value AS value,
         SUM(sales_value) OVER (PARTITION BY customerNumber ORDER BY orderDate, orderNumber
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS so_far
  FROM ({ORDER_TOTALS_SQL}) WHERE sales_value > 0 AND orderDate <= DATE '{DEFAULT_AS_OF}'
),
paid AS (
  SELECT customerNumber, SUM(amount) AS paid
  FROM (SELECT DISTINCT * FROM payments WHERE paymentDate <= DATE '{DEFAULT_AS_OF}') GROUP BY 1
),
still_open AS (
  SELECT d.customerNumber, d.value, DATE '{DEFAULT_AS_OF}' - d.orderDate AS age,
         CASE WHEN d.so_far <= COALESCE(p.paid, 0) THEN 0
              WHEN d.so_far - d.value >= GREATEST(COALESCE(p.paid, 0), 0) THEN d.value
              ELSE d.so_far - p.paid END AS amount
  FROM due d LEFT JOIN paid p USING (customerNumber)
),
owed AS (
  SELECT customerNumber, SUM(value) AS value,
         SUM(amount) FILTER (WHERE age <= 30) AS a, SUM(amount) FILTER (WHERE age BETWEEN 31 AND 60) AS b,
         SUM(amount) FILTER (WHERE age BETWEEN 61 AND 90) AS c, SUM(amount) FILTER (WHERE age > 90) AS d
  FROM still_open GROUP BY 1
)
SELECT k.customerNumber, k.customerName, COALESCE(a, 0)::DECIMAL(38,2), COALESCE(b, 0)::DECIMAL(38,2),
       COALESCE(c, 0)::DECIMAL(38,2), COALESCE(d, 0)::DECIMAL(38,2),
       GREATEST(GREATEST(COALESCE(paid, 0), 0) - COALESCE(value, 0), 0)::DECIMAL(38,2),
       (COALESCE(value, 0) - COALESCE(paid, 0))::DECIMAL(38,2)
FROM shop_customers k LEFT JOIN owed USING (customerNumber) LEFT JOIN paid USING (customerNumber)
WHERE value IS NOT NULL OR paid IS NOT NULL
"""
