"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.sources.schemas import raw_schema


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` below ``base`` with its declared schema.

    The schema is given rather than inferred, so the scan needs no footer pass
    and Catalyst still prunes columns and pushes filters into Parquet.
    """
    return spark.read.schema(raw_schema(name)).parquet(table_path(base, name))


def read_by_position(df: DataFrame, name: str) -> DataFrame:
    """Rename and cast ``df``'s columns, by position, to ``name``'s declared schema."""
    fields = raw_schema(name).fields
    if len(df.columns) != len(fields):
        raise ValueError(f"{name}: expected {len(fields)} columns, got {len(df.columns)}")
    return df.select(
        *[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, fields)]
    )
