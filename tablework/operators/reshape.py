"""Row updates and column changes as transformations that return new DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(df: DataFrame, assignments: Mapping[str, Column], cond: Column | None = None) -> DataFrame:
    """Rewrite columns on rows where ``cond`` holds (all rows without one).

    A NULL condition leaves the row as it is, as an SQL ``UPDATE ... WHERE``
    does. All assignments read the row before any of them applies.
    """
    if cond is None:
        return df.withColumns(dict(assignments))
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def add_columns(df: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Append typed columns holding NULL, e.g. ``{"SaleDateConverted": "date"}``."""
    return df.withColumns({name: F.lit(None).cast(t) for name, t in fields.items()})


def drop_columns(df: DataFrame, *cols: str) -> DataFrame:
    """Remove columns; names that are absent are ignored."""
    return df.drop(*cols)
