"""Forecasts of demand: better than repeating the last quarter, and blind to what came after."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablework.plans.forecast import CUTOFF, HORIZON, dated_lines_of, stock_forecast, stock_forecast_of
from tablework.sources.schemas import raw_schema
from tests.duckdb_check import data_dir, duck

DEMAND_SQL = f"""
SELECT p.productCode,
       COALESCE(SUM(quantityOrdered) FILTER (WHERE orderDate > DATE '{CUTOFF}' AND orderDate <= DATE '{CUTOFF}' + {HORIZON}), 0) AS next,
       COALESCE(SUM(quantityOrdered) FILTER (WHERE orderDate <= DATE '{CUTOFF}' AND orderDate > DATE '{CUTOFF}' - {HORIZON}), 0) AS last
FROM products p LEFT JOIN (SELECT DISTINCT * FROM order_details) USING (productCode) LEFT JOIN shop_orders USING (orderNumber)
GROUP BY 1
"""


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_beats_repeating_the_last_quarter(spark, tables):
    folder = data_dir(tables)
    forecast = {r.productCode: r.forecast for r in stock_forecast(spark, folder).collect()}
    demand = duck(folder).execute(DEMAND_SQL).fetchall()
    assert len(forecast) == len(demand) and min(forecast.values()) >= 0
    missed = sum((forecast[code] - after) ** 2 for code, after, _ in demand)
    repeated = sum((before - after) ** 2 for _, after, before in demand)
    assert missed <= 0.9**2 * repeated


def shop(spark, sold, products=("steady", "new", "unsold")):
    """Orders of ``(product, days before the cutoff, quantity)`` with one line each, delivered twice."""
    cutoff = dt.date.fromisoformat(CUTOFF)
    heads = [(n, cutoff - dt.timedelta(age), cutoff, None, "Shipped", None, 1) for n, (_, age, _) in enumerate(sold)]
    lines = 2 * [(n, code, quantity, 1, 1) for n, (code, _, quantity) in enumerate(sold)]
    stock = [(code, code, "", "", "", "", 5, 1, 1) for code in products]
    lines = [(*line[:3], None, line[4]) for line in lines]
    stock = [(*row[:7], None, None) for row in stock]
    frames = [spark.createDataFrame(rows, raw_schema(t)) for t, rows in (("shop_orders", heads), ("order_details", lines), ("products", stock))]
    return {r.productCode: (r.forecast, r.shortfall) for r in stock_forecast_of(*frames).collect()}


def test_small_shop(spark):
    steady = [("steady", age, 8) for age in range(10, 6 * HORIZON, HORIZON)]
    got = shop(spark, [*steady, ("new", 3, None)])
    assert got == {"steady": (8.0, 3.0), "new": (0.0, 0.0), "unsold": (0.0, 0.0)}
    assert shop(spark, [*steady, ("new", 3, None), ("new", -1, 700), ("steady", -40, 9)]) == got
    assert shop(spark, [("new", 3, 7)])["new"] == (7.0, 2.0)
    assert shop(spark, []) == {"steady": (0.0, 0.0), "new": (0.0, 0.0), "unsold": (0.0, 0.0)}


def test_later_orders_change_nothing(spark, small):
    orders, lines, products = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("shop_orders", "order_details", "products"))
    before = orders.where(F.col("orderDate") <= CUTOFF)
    assert stock_forecast_of(before, lines, products).exceptAll(stock_forecast_of(orders, lines, products)).count() == 0


def test_more_lines_make_more_tasks_and_not_larger_ones(spark):
    orders = spark.range(1000).select(F.col("id").alias("orderNumber"), F.lit(CUTOFF).cast("date").alias("orderDate"))
    lines = spark.range(8000).select((F.col("id") % 1000).alias("orderNumber"), (F.col("id") % 4000).cast("string").alias("productCode"), F.lit(1).alias("quantityOrdered"))
    dated = dated_lines_of(orders, lines, CUTOFF, HORIZON, rows_per_task=300)
    tasks = [r["count"] for r in dated.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 4000 and max(tasks) <= 600
