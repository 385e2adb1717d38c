"""Per-group sequences and running totals that stay parallel on hot groups.

A window partitioned by customer sends every row of a customer to one task,
and one wholesale customer can hold a large share of all orders. These
operators split each group's history into day blocks instead:

* a day-level table, one row per (group, day), carries counts, block totals
  and the last value of each block. Its windows run per group over at most
  one row per distinct day, so their size is bounded by the time span;
* row-level windows run per (group, day), i.e. over one group's rows of one
  day only.

The two are joined back on (group, day). The results equal those of a single
window over the group ordered by (day, tie-break), but no task ever holds a
whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablework.operators.keys import join_on

_UNBOUNDED = Window.unboundedPreceding


def sequence_within(
    df: DataFrame,
    group: Sequence[str],
    day: str,
    tie: str,
    value: str | None = None,
) -> DataFrame:
    """Number each group's rows in (``day``, ``tie``) order.

    Adds ``position`` (1-based), ``next_day`` (``day`` of the next row in the
    sequence, NULL on the last) and, when ``value`` is given,
    ``previous_value`` (``value`` of the previous row, NULL on the first).
    ``tie`` must be unique within a group and day.
    """
    group = list(group)
    aggs = [F.count(F.lit(1)).alias("__n")]
    if value is not None:
        aggs.append(F.max(F.struct(F.col(tie), F.col(value).alias("v"))).alias("__last"))
    days = df.groupBy(*group, day).agg(*aggs)
    w_days = Window.partitionBy(*group).orderBy(day)
    days = days.select(
        *group,
        day,
        F.coalesce(F.sum("__n").over(w_days.rowsBetween(_UNBOUNDED, -1)), F.lit(0)).alias("__before"),
        F.lead(day).over(w_days).alias("__next_day"),
        *([F.lag(F.col("__last.v")).over(w_days).alias("__prev_last")] if value is not None else []),
    )
    w_in = Window.partitionBy(*group, day).orderBy(tie)
    rows = df.select(
        "*",
        F.row_number().over(w_in).alias("__pos"),
        F.lead(F.col(tie)).over(w_in).isNull().alias("__is_last"),
        *([F.lag(F.col(value)).over(w_in).alias("__prev_in")] if value is not None else []),
    )
    out = join_on(rows, days, [*group, day])
    extra: list[Column] = [
        (F.col("__before") + F.col("__pos")).cast("int").alias("position"),
        F.when(F.col("__is_last"), F.col("__next_day")).otherwise(F.col(day)).alias("next_day"),
    ]
    if value is not None:
        extra.append(
            F.when(F.col("__pos") == 1, F.col("__prev_last"))
            .otherwise(F.col("__prev_in"))
            .alias("previous_value")
        )
    return out.select(*df.columns, *extra)


def running_by_day(df: DataFrame, group: Sequence[str], day: str, values: dict[str, str]) -> DataFrame:
    """Running sums over each group's rows with ``day`` up to this row's day.

    ``values`` maps an output name to the column summed. Rows on the same day
    share one total (the SQL default RANGE frame); NULLs are skipped and a
    total is NULL until the group's first non-NULL value.
    """
    group = list(group)
    days = df.groupBy(*group, day).agg(*[F.sum(src).alias(f"__d_{out}") for out, src in values.items()])
    w = Window.partitionBy(*group).orderBy(day).rowsBetween(_UNBOUNDED, Window.currentRow)
    days = days.select(*group, day, *[F.sum(f"__d_{out}").over(w).alias(out) for out in values])
    return join_on(df, days, [*group, day])


def cumulative_in_sequence(
    df: DataFrame, group: Sequence[str], day: str, tie: str, values: dict[str, str]
) -> DataFrame:
    """Running sums in (``day``, ``tie``) order, one step per row.

    Each row's total is the sum over earlier days (from the day-level table)
    plus the sum over the same day's rows up to this one. NULLs are skipped;
    a total is NULL until the first non-NULL value.
    """
    group = list(group)
    days = df.groupBy(*group, day).agg(*[F.sum(src).alias(f"__d_{out}") for out, src in values.items()])
    w_days = Window.partitionBy(*group).orderBy(day).rowsBetween(_UNBOUNDED, -1)
    days = days.select(*group, day, *[F.sum(f"__d_{out}").over(w_days).alias(f"__p_{out}") for out in values])
    w_in = Window.partitionBy(*group, day).orderBy(tie).rowsBetween(_UNBOUNDED, Window.currentRow)
    rows = df.select("*", *[F.sum(src).over(w_in).alias(f"__w_{out}") for out, src in values.items()])
    out = join_on(rows, days, [*group, day])
    totals = []
    for name in values:
        p, w = F.col(f"__p_{name}"), F.col(f"__w_{name}")
        totals.append(
            F.when(p.isNull() & w.isNull(), F.lit(None))
            .otherwise(F.coalesce(p, F.lit(0)) + F.coalesce(w, F.lit(0)))
            .alias(name)
        )
    return out.select(*df.columns, *totals)
