"""Connected components of an edge table, without holding the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.runtime import freeze


def connected_components(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in an edge; ``component`` is the smallest id reachable.

    ``edges`` holds the ids ``a`` and ``b``. Each turn links every id's larger
    neighbours to its smallest neighbour, then every id and its smaller
    neighbours to the smallest of them, until the edges stay the same and each
    component is a star around its smallest id. Neighbours are reduced to a
    minimum by partial aggregation and never gathered, and each turn is written
    to the shared folder, so a lost executor costs one turn at most.
    """
    edges = freeze(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select("b", "low").where("b <> low").union(lowest.select("a", "low"))
        edges = freeze(small.toDF("a", "b").distinct())
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        before = state
