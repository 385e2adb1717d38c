"""One row per key: the current version in a delivery log, or the first record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``.

    Rows that share keys and version are taken to be identical copies, so any
    one of them stands for all. The pick is a max over a struct led by the
    version, which Spark aggregates partially on each task before the shuffle;
    a key delivered many times therefore never gathers its copies in one task.
    Column order is kept.
    """
    rest = [c for c in df.columns if c not in keys and c != version]
    packed = F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("__v")
    return (
        df.groupBy(*keys)
        .agg(packed)
        .select(*keys, *[F.col(f"__v.{c}").alias(c) for c in [version, *rest]])
        .select(*df.columns)
    )


def first_record(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per ``keys`` (NULLs are equal): the row with the smallest ``order``.

    The pick is aggregated partially on each task, so a key repeated without end costs
    no task more than others. Column order is kept.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    packed = F.min(F.struct(order, *rest)).alias("__v")
    return df.groupBy(*keys).agg(packed).select(*keys, "__v.*").select(*df.columns)
