"""Positions in a global order without gathering a group in one task.

``prefix_before`` is the distributed prefix sum behind dictionary codes,
row numbers and medians. Rows are range-partitioned
on (group, order) so that a group larger than one task spreads over several
contiguous partitions; the split is materialised once, so the sampled
boundaries are fixed. Each partition sums its own rows, a small table of
per-(partition, group) totals gives every partition its offset, and a window
within each (partition, group) finishes the count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablework.operators.keys import join_on
from tablework.runtime import freeze


def _parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def prefix_before(df: DataFrame, group: Sequence[str], order: str, weight: str | None = None, parts: int | None = None) -> DataFrame:
    """Add ``before``: the summed ``weight`` of rows of the same group with a smaller ``order``.

    ``(group, order)`` must be unique and ``order`` not NULL. With no
    ``weight`` every row counts 1, so ``before`` is the 0-based position. The
    input is computed once.
    """
    group = list(group)
    w_col = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    staged = freeze(
        df.withColumn("__w", w_col)
        .repartitionByRange(_parts(df, parts), *[F.col(g) for g in group], F.col(order))
        .withColumn("__pid", F.spark_partition_id())
    )
    totals = staged.groupBy("__pid", *group).agg(F.sum("__w").alias("__ptot"))
    w_off = Window.partitionBy(*group).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *group, F.coalesce(F.sum("__ptot").over(w_off), F.lit(0)).alias("__off"))
    w_loc = Window.partitionBy("__pid", *group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = staged.withColumn("__loc", F.coalesce(F.sum("__w").over(w_loc), F.lit(0)))
    out = join_on(local, offsets, ["__pid", *group])
    return out.select(*df.columns, (F.col("__off") + F.col("__loc")).cast("long").alias("before"))


def dense_codes(
    values: DataFrame, group: Sequence[str], value: str, parts: int | None = None
) -> DataFrame:
    """0-based position ``code`` of each distinct non-NULL ``value`` within its group.

    Values are compared by Spark's binary string order, i.e. by code point.
    """
    distinct = values.select(*group, value).where(F.col(value).isNotNull()).distinct()
    ranked = prefix_before(distinct, group, value, parts=parts)
    return ranked.withColumnRenamed("before", "code")
