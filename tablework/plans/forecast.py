"""What each product will sell next, compared with the stock.

A product's past is cut into periods as long as the one to forecast, and the forecast is
a mean of them in which each period counts less than the one after it. How fast the past
should fade is not guessed: several rates forecast every past period from those before
it, over all products, and the one that did best is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.runtime import freeze
from tablework.sources.tables import read_table

CUTOFF = "2024-09-30"
HORIZON = 92
# Weight of a period relative to the next one; 1 is the plain mean.
FADING = (0.3, 0.5, 0.7, 0.8, 0.9, 1.0)
# Orders and lines that one task joins, some 100 MB in memory.
ROWS_PER_TASK = 1 << 18


def dated_lines_of(orders: DataFrame, lines: DataFrame, cutoff: str | dt.date, horizon: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Lines ordered up to ``cutoff`` with their ``period``, identical repeats once; period 0 are the last ``horizon`` days.

    Orders are joined first, which leaves a task all copies of a line, so that dropping
    them needs no further shuffle. Rows are counted for the number of tasks, as each task
    holds its lines in memory: more rows make more tasks and not larger ones.
    """
    parts = 1 + (orders.count() + lines.count()) // rows_per_task
    age = F.datediff(F.lit(cutoff).cast("date"), "orderDate")
    dated = orders.where(F.col("orderDate") <= F.lit(cutoff).cast("date")).select("orderNumber", F.floor(age / horizon).cast("int").alias("period"))
    return lines.repartition(parts, "orderNumber").join(dated.repartition(parts, "orderNumber"), "orderNumber").distinct()


def product_demand_of(orders: DataFrame, lines: DataFrame, cutoff: str | dt.date, horizon: int) -> DataFrame:
    """``productCode, period, demand``: quantities ordered up to ``cutoff`` in each period."""
    dated = dated_lines_of(orders, lines, cutoff, horizon)
    return dated.groupBy("productCode", "period").agg(F.coalesce(F.sum("quantityOrdered"), F.lit(0)).cast("double").alias("demand"))


def _faded(demand: Column, rate: float) -> Column:
    """``forecast`` after all of ``demand``, oldest first, and ``error``: squared misses on the way."""
    start = F.struct(*[F.lit(0.0).alias(c) for c in ("total", "weight", "error")])

    def forecast(state: Column) -> Column:
        return F.when(state.weight > 0, state.total / state.weight)

    def step(state: Column, x: Column) -> Column:
        miss = F.coalesce(x - forecast(state), F.lit(0.0))
        return F.struct(
            (state.total * rate + x).alias("total"), (state.weight * rate + 1.0).alias("weight"), (state.error + miss * miss).alias("error")
        )

    return F.aggregate(demand, start, step, lambda s: F.struct(forecast(s).alias("forecast"), s.error.alias("error")))


def stock_forecast_of(orders, lines, products, cutoff: str | dt.date = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """``productCode, quantityInStock, forecast, shortfall`` for every product, sold or not.

    ``forecast`` is the demand expected in the ``horizon`` days after ``cutoff``, learned
    from earlier orders only, and ``shortfall`` what the stock lacks for it. The oldest
    period is left out unless it is the only one, as the records may begin within it.
    """
    demand = freeze(product_demand_of(orders, lines, cutoff, horizon))
    oldest = max((demand.agg(F.max("period")).first()[0] or 0) - 1, 0)
    per_product = demand.where(F.col("period") <= oldest).groupBy("productCode").agg(F.map_from_entries(F.collect_list(F.struct("period", "demand"))).alias("sold"))
    periods = F.sequence(F.lit(oldest), F.lit(0), F.lit(-1))
    history = F.transform(periods, lambda p: F.coalesce(F.try_element_at("sold", p), F.lit(0.0)))
    tried = freeze(
        products.select("productCode", "quantityInStock").join(per_product, "productCode", "left")
        .select("productCode", "quantityInStock", *[_faded(history, rate).alias(f"rate_{n}") for n, rate in enumerate(FADING)])
    )
    errors = tried.agg(*[F.coalesce(F.sum(f"rate_{n}.error"), F.lit(0.0)) for n in range(len(FADING))]).first()
    best = errors.index(min(errors))
    forecast = F.greatest(F.coalesce(F.col(f"rate_{best}.forecast"), F.lit(0.0)), F.lit(0.0))
    return tried.select(
        "productCode", "quantityInStock", forecast.alias("forecast"),
        F.greatest(forecast - F.coalesce("quantityInStock", F.lit(0)), F.lit(0.0)).alias("shortfall"),
    )


def stock_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Products that will run short in the quarter after the cutoff, over all orders before it."""
    return stock_forecast_of(*(read_table(spark, base, t) for t in ("shop_orders", "order_details", "products")))
