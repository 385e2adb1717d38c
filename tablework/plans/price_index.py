"""A quarterly house price index from repeat sales.

Average prices move with the mix of houses sold. An index of properties sold more than
once doesn't: each pair of sales of one parcel says how prices changed between two
quarters, and the index is what agrees best with all pairs. The pairs are added up in
Spark for each two quarters. What is left to solve on the driver has one unknown per
quarter, however many sales there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.sequence import sequence_within
from tablework.plans.housing import finish_clean_of, first_sales_of, prepared_of
from tablework.runtime import freeze
from tablework.sources.tables import read_table


def quarter_pairs_of(sold: DataFrame) -> DataFrame:
    """``earlier, later, pairs, growth``: sums over sales that follow each other on a parcel.

    ``growth`` adds up the natural logarithms of the price ratios. Sales of one day
    follow in the order of their ids. Pairs within one quarter say nothing and are left
    out, as are sales without a parcel.
    """
    sale = F.struct(F.col("quarter"), F.ln("SalePrice").alias("price"))
    parcels = freeze(sold.where(F.col("ParcelID").isNotNull()).select("ParcelID", "SaleDateConverted", "UniqueID", sale.alias("sale")))
    follow = sequence_within(parcels, ["ParcelID"], "SaleDateConverted", "UniqueID", value="sale")
    pairs = follow.where(F.col("previous_value.quarter") != F.col("sale.quarter"))
    return pairs.groupBy(F.col("previous_value.quarter").alias("earlier"), F.col("sale.quarter").alias("later")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.col("sale.price") - F.col("previous_value.price")).alias("growth")
    )


def fitted_levels(quarters: list, pairs: list) -> dict:
    """The least-squares level of each quarter that pairs link to the first one, which is 0.

    ``pairs`` holds ``(earlier, later, pairs, growth)``.
    """
    linked, waiting = {quarters[0]}, [quarters[0]]
    neighbours: dict = {q: set() for q in quarters}
    for earlier, later, *_ in pairs:
        neighbours[earlier].add(later)
        neighbours[later].add(earlier)
    while waiting:
        new = neighbours[waiting.pop()] - linked
        linked |= new
        waiting += new
    place = {q: n for n, q in enumerate(sorted(linked))}
    weights, growth = np.zeros((len(place), len(place))), np.zeros(len(place))
    for earlier, later, count, total in pairs:
        if earlier in linked:
            a, b = place[earlier], place[later]
            weights[[a, b], [a, b]] += count
            weights[[a, b], [b, a]] -= count
            growth[[a, b]] += -total, total
    levels = np.append(0.0, np.linalg.solve(weights[1:, 1:], growth[1:]))
    return {q: float(levels[n]) for q, n in place.items()}


def price_index_of(cleaned: DataFrame) -> DataFrame:
    """``quarter_start, sales, price_index`` for every quarter with a dated sale above zero.

    The first quarter stands at 100. A quarter that no chain of repeat sales links to it
    has no index.
    """
    dated = cleaned.where(F.col("SaleDateConverted").isNotNull() & (F.col("SalePrice") > 0))
    sold = freeze(
        dated.select("ParcelID", "UniqueID", "SaleDateConverted", "SalePrice", F.trunc("SaleDateConverted", "quarter").alias("quarter"))
    )
    counts = dict(sold.groupBy("quarter").count().orderBy("quarter").collect())
    levels = fitted_levels(list(counts), [tuple(r) for r in quarter_pairs_of(sold).collect()]) if counts else {}
    rows = [(q, n, 100 * float(np.exp(levels[q])) if q in levels else None) for q, n in counts.items()]
    return cleaned.sparkSession.createDataFrame(rows, "quarter_start date, sales long, price_index double")


def price_index(spark: SparkSession, base: str) -> DataFrame:
    """The index over all recorded sales, each repeated entry counted once."""
    return price_index_of(finish_clean_of(first_sales_of(prepared_of(read_table(spark, base, "housing_sales")))))
