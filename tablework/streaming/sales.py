"""Flagging late orders continuously as order records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablework.plans.sales import LATE_ORDERS_SQL, late_orders_of
from tablework.runtime import run_folder
from tablework.streaming.common import collected, table_stream


def late_orders_stream(spark: SparkSession, folder: str, root: str, glob: str | None = None,
                       transit_days: int = 3) -> DataFrame:
    """Append each arriving late order once to a table below ``root``; return the table.

    Flagging is stateless, so the stream is a filter, and every order appears once
    even when the stream is stopped and restarted from its checkpoint.
    """
    stream = table_stream(spark, folder, "shop_orders", glob)
    return collected(late_orders_of(stream, transit_days), root)


def late_orders(spark: SparkSession, base: str) -> DataFrame:
    """Late orders flagged by a stream over the delivered order records."""
    return late_orders_stream(spark, base, run_folder(spark, "late_orders_stream"))


LATE_ORDERS_STREAM_SQL = LATE_ORDERS_SQL
