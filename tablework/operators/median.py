"""Exact grouped medians without sorting a group inside one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.keys import join_on
from tablework.operators.ranking import prefix_before


def grouped_median(df: DataFrame, group: Sequence[str], value: str, count: str = "n", out: str = "median") -> DataFrame:
    """``group..., count, out``: the number of non-NULL ``value`` rows and their exact median.

    For an even count the median is the mean of the two middle values.
    Values are collapsed to (group, value) counts and positioned with the
    distributed prefix sum, so a group holding a large share of the rows is
    never sorted inside one task.
    """
    group = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("__c"))
    sizes = counts.groupBy(*group).agg(F.sum("__c").alias(count))
    placed = join_on(prefix_before(counts, group, value, weight="__c"), sizes, group)
    lo = F.floor((F.col(count) - 1) / 2)
    hi = F.floor(F.col(count) / 2)

    def covers(k):
        return (F.col("before") <= k) & (k < F.col("before") + F.col("__c"))

    middles = placed.groupBy(*group, count).agg(
        F.max(F.when(covers(lo), F.col(value))).alias("__lo"),
        F.max(F.when(covers(hi), F.col(value))).alias("__hi"),
    )
    return middles.select(
        *group, count, ((F.col("__lo").cast("double") + F.col("__hi").cast("double")) / 2).alias(out)
    )
