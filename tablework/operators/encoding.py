"""Replacing text values by their position in sorted order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.operators.ranking import dense_codes
from tablework.runtime import freeze


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def category_dictionaries(df: DataFrame, cols: Sequence[str], parts: int | None = None) -> DataFrame:
    """``column, value, code``: 0-based code of each distinct non-NULL value per column.

    All dictionaries are built together from an unpivot of the text columns;
    the codes come from a distributed rank, so a column with as many distinct
    values as rows never sits in one task.
    """
    values = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("value")) for c in cols])).alias("s")
    ).select("s.*")
    return dense_codes(values, ["column"], "value", parts=parts)


def encode_categories(df: DataFrame, cols: Sequence[str] | None = None, parts: int | None = None) -> DataFrame:
    """Replace each text column by the code of its value in sorted order; NULL becomes -1.

    Values are ordered by code point (case-sensitive, untrimmed). The codes
    are category positions, not quantities; correlating them is only as
    meaningful as the alphabetical order.
    """
    cols = list(cols) if cols is not None else text_columns(df)
    dictionaries = freeze(category_dictionaries(df, cols, parts))
    out = df
    for c in cols:
        d = dictionaries.where(F.col("column") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").cast("int").alias(f"__code_{c}")
        )
        out = out.join(d, out[f"`{c}`"] == d[f"__v_{c}"], "left")
    return out.select(
        *[
            F.coalesce(F.col(f"__code_{c}"), F.lit(-1)).alias(c) if c in cols else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
