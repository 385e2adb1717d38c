"""Association rules of the shop: which products lead customers to add another one.

A basket is the set of products of one order. Sets of products that enough baskets
hold are found by Spark's parallel FP-growth, which groups baskets by their items and
so spreads a best-seller over many tasks. All thresholds are compared as whole numbers
of baskets, so a set exactly on the limit is never lost to rounding.
"""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.runtime import freeze
from tablework.sources.tables import read_table

MIN_SUPPORT = "0.002"
MIN_CONFIDENCE = "0.1"


def baskets_of(lines: DataFrame) -> DataFrame:
    """``orderNumber, items``: the distinct products of each order, repeated lines once.

    Lines without an order number belong to no basket. A missing product is no item,
    but its order still counts as a basket.
    """
    return lines.where(F.col("orderNumber").isNotNull()).groupBy("orderNumber").agg(F.collect_set("productCode").alias("items"))


def frequent_sets_of(baskets: DataFrame, least: int, total: int) -> DataFrame:
    """``items, orders``: every set of products that at least ``least`` of ``total`` baskets hold, items ascending."""
    # The library takes a share and rounds its product with the number of baskets up, so it
    # is given one that lies safely between two counts.
    growth = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total)
    found = growth.fit(baskets.select("items")).freqItemsets
    return found.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"))


def basket_rules_of(lines: DataFrame, min_support: str = MIN_SUPPORT, min_confidence: str = MIN_CONFIDENCE) -> DataFrame:
    """``antecedent, consequent, orders, support, confidence, lift`` of every rule.

    A rule leads from a set of products to one more product. ``orders`` counts baskets
    with all of them. It has to reach ``min_support`` of all baskets and
    ``min_confidence`` of those with the antecedent; both are decimal numbers given as
    text. ``lift`` compares the confidence with the share of all baskets that hold the
    consequent.
    """
    baskets = freeze(baskets_of(lines))
    total = baskets.count()
    least = max(1, ceil(Decimal(min_support) * total))
    if not total:
        found = baskets.select("items", F.lit(0).cast("long").alias("orders"))
    else:
        found = freeze(frequent_sets_of(baskets, least, total))
    # Every part of a frequent set is frequent too, so both joins find their counts.
    rules = found.where(F.size("items") > 1).select("items", "orders", F.explode("items").alias("consequent"))
    rules = rules.select(F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "orders")
    before = found.select(F.col("items").alias("antecedent"), F.col("orders").alias("with_antecedent"))
    after = found.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("orders").alias("with_consequent"))
    confidence = F.col("orders") / F.col("with_antecedent")
    return (
        rules.join(before, "antecedent").join(after, "consequent")
        .where(F.col("orders") >= F.lit(Decimal(min_confidence)) * F.col("with_antecedent"))
        .select(
            "antecedent", "consequent", "orders",
            (F.col("orders") / F.lit(total)).alias("support"),
            confidence.alias("confidence"),
            (confidence * F.lit(total) / F.col("with_consequent")).alias("lift"),
        )
    )


def basket_rules(spark: SparkSession, base: str) -> DataFrame:
    """Which products lead to another one in the same order, over all order lines."""
    return basket_rules_of(read_table(spark, base, "order_details"))
