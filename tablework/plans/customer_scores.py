"""Customer scores by recency, frequency and value of their orders.

A score says which fifth of all customers lies behind a customer. Customers are never
sorted in one task: equal figures are counted first, a distributed prefix sum places
them, and at most four limits for each score come back to label the customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.ranking import prefix_before
from tablework.plans.sales import MONEY, ORDER_TOTALS_SQL, order_totals_of
from tablework.runtime import freeze
from tablework.sources.tables import read_table

SCORES = 5
DEFAULT_AS_OF = "2024-12-31"


def customer_scores_of(orders: DataFrame, lines: DataFrame, customers: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Every known customer with an order up to ``as_of`` (today if not given), scored from 1 to 5.

    The score of a figure is ``1 + floor(5 * worse / all)``, where ``worse`` counts the
    customers with a strictly worse one, so equal customers get equal scores. Orders
    without any value count as orders worth 0.
    """
    limit = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    bought = order_totals_of(orders.where(F.col("orderDate") <= limit), lines).groupBy("customerNumber").agg(
        F.datediff(limit, F.max("orderDate")).alias("recency_days"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("sales_value"), F.lit(0)).cast(MONEY).alias("sales_value"),
    )
    scored = freeze(customers.select("customerNumber", "customerName").join(bought, "customerNumber"))
    total = scored.count()
    # More is better in each of these.
    figures = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("orders"), "value_score": F.col("sales_value")}
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("score"), x.cast(MONEY).alias("figure")) for name, x in figures.items()]))
    counts = scored.select(each.alias("one")).groupBy("one.score", "one.figure").agg(F.count(F.lit(1)).alias("n"))
    reached = (1 + F.floor(SCORES * F.col("before") / F.lit(total))).cast("int")
    limits = prefix_before(counts, ["score"], "figure", weight="n").groupBy("score", reached.alias("reached")).agg(F.min("figure").alias("least")).collect()
    labels = [
        F.greatest(F.lit(1), F.lit(1), *[F.when(x >= F.lit(r.least), F.lit(r.reached)) for r in limits if r.score == name]).alias(name)
        for name, x in figures.items()
    ]
    return scored.select("*", *labels)


def customer_scores(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Whom to keep and whom to win back: scores of all customers who ever ordered."""
    return customer_scores_of(*(read_table(spark, base, t) for t in ("shop_orders", "order_details", "shop_customers")), as_of)


CUSTOMER_SCORES_SQL = f"""
WITH bought AS (
  SELECT c.customerNumber, c.customerName, DATE '{DEFAULT_AS_OF}' - MAX(t.orderDate) AS recency_days,
         COUNT(*) AS orders, COALESCE(SUM(t.sales_value), 0)::DECIMAL(38,2) AS sales_value
  FROM ({ORDER_TOTALS_SQL}) t JOIN shop_customers c ON c.customerNumber = t.customerNumber
  WHERE t.orderDate <= DATE '{DEFAULT_AS_OF}' GROUP BY 1, 2
)
SELECT *, 1 + (5 * (RANK() OVER (ORDER BY recency_days DESC) - 1)) // COUNT(*) OVER (),
       1 + (5 * (RANK() OVER (ORDER BY orders) - 1)) // COUNT(*) OVER (),
       1 + (5 * (RANK() OVER (ORDER BY sales_value) - 1)) // COUNT(*) OVER ()
FROM bought
"""
