"""Row numbers within groups, safe for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.keys import join_on
from tablework.operators.ranking import prefix_before


def number_within(df: DataFrame, keys: Sequence[str], order: str, out: str = "row_num") -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group ordered by ``order``.

    NULL keys form one group. ``order`` must be unique within a group. The
    positions come from the distributed prefix sum, so no task holds a whole
    group and ``df`` is computed once.
    """
    return prefix_before(df, keys, order).withColumn(out, (F.col("before") + 1).cast("int")).drop("before")


def number_repeats(df: DataFrame, keys: Sequence[str], order: str, out: str = "row_num") -> DataFrame:
    """The rows of groups with more than one row, numbered as ``number_within`` does.

    Groups are counted first, with partial sums on each task, so only rows that have a
    repeat are put in order.
    """
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").drop("__n")
    return number_within(join_on(df, repeated, keys, "left_semi"), keys, order, out)
