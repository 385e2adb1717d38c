"""Column profiles: missing-value percentages and type listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.functions.scalar import round_half_even

NUMERIC_TYPES = (T.NumericType, T.BooleanType)


def is_missing(df: DataFrame, name: str, nan_is_missing: bool):
    c = F.col(f"`{name}`")
    missing = c.isNull()
    if nan_is_missing and isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        missing = missing | F.isnan(c)
    return missing


def null_profile(df: DataFrame, nan_is_missing: bool = True) -> DataFrame:
    """``column_name, position, pct_missing`` for every column of ``df``, in order.

    All columns are profiled in one aggregate (one pass over the data). The
    percentage is the share of missing rows times 100, rounded half to even;
    empty text is not missing.
    """
    n = F.count(F.lit(1))
    shares = [
        round_half_even(F.sum(is_missing(df, c, nan_is_missing).cast("long")) * F.lit(100) / n).cast("int").alias(f"p{i}")
        for i, c in enumerate(df.columns)
    ]
    one = df.agg(*shares)
    cells = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"p{i}").alias("pct_missing"))
            for i, c in enumerate(df.columns)
        ]
    )
    return one.select(F.inline(cells))


def kind_of(data_type: T.DataType) -> str:
    """``numeric`` for integer, decimal, floating and boolean types, else ``text``."""
    return "numeric" if isinstance(data_type, NUMERIC_TYPES) else "text"


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Only the ``numeric`` (integer, decimal, floating, boolean) or ``text`` columns of ``df``."""
    if kind not in ("numeric", "text"):
        raise ValueError(f"kind must be 'numeric' or 'text', not {kind!r}")
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields if kind_of(f.dataType) == kind])


def describe_columns(spark: SparkSession, df: DataFrame, with_kind: bool = False) -> DataFrame:
    """One row per column of ``df``: ``position, col_name, data_type`` (and ``kind``)."""
    rows = []
    for i, f in enumerate(df.schema.fields):
        row = [i + 1, f.name, f.dataType.simpleString()]
        if with_kind:
            row.append(kind_of(f.dataType))
        rows.append(tuple(row))
    ddl = "position int, col_name string, data_type string" + (", kind string" if with_kind else "")
    return spark.createDataFrame(rows, ddl).coalesce(1)


def null_profile_sql(table: str, columns: list[str], nan_columns: tuple[str, ...] = ()) -> str:
    """DuckDB SQL computing ``null_profile`` of ``table`` for comparison in tests."""
    parts = []
    for i, c in enumerate(columns):
        missing = f"{c} IS NULL" + (f" OR isnan({c})" if c in nan_columns else "")
        parts.append(
            f"SELECT '{c}' AS column_name, {i + 1} AS position, "
            f"CAST(round_even(CAST(100 * count(*) FILTER (WHERE {missing}) AS DOUBLE) / count(*), 0) AS INTEGER)"
            f" AS pct_missing FROM {table}"
        )
    return " UNION ALL ".join(parts)
