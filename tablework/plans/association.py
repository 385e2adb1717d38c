"""How strongly any two film attributes are related, whatever their names sort like.

Correlating codes of texts measures their alphabetical order. Here texts are categories:

* two numbers: the absolute correlation;
* a text and a number: how much better the mean of the other films with the same text
  estimates the number than the mean of all others;
* two texts: Cramer's V with the correction for chance.

Every measure is made of counts and sums that are added up on each task first, so a text
that a third of all films share costs no more than any other.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablework.functions.scalar import nan_to_null, safe_ratio
from tablework.runtime import freeze
from tablework.sources.tables import read_table


def _sides(rows: DataFrame, pairs: dict[int, tuple[str, str]]) -> DataFrame:
    """``pair, a, b`` for each of ``pairs`` and each row that has both attributes."""
    both = F.explode(F.array(*[F.struct(F.lit(n).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b")) for n, (a, b) in pairs.items()]))
    return rows.select(both.alias("one")).select("one.*").where(F.col("a").isNotNull() & F.col("b").isNotNull())


def _between_numbers(sides: DataFrame) -> DataFrame:
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    strength = safe_ratio(F.abs(F.covar_pop("a", "b")), F.stddev_pop("a") * F.stddev_pop("b"))
    return sides.groupBy("pair").agg(F.count(F.lit(1)).alias("films"), F.when(varied, strength).alias("association"))


def _text_and_number(sides: DataFrame) -> DataFrame:
    """``a`` is the text. Leaving a film out of the mean of n stretches its distance from it by n / (n - 1)."""
    n = F.col("n")
    groups = sides.groupBy("pair", "a").agg(F.count(F.lit(1)).alias("n"), F.avg("b").alias("mean"), F.var_pop("b").alias("spread"))
    single = F.when(n == 1, F.col("mean"))
    parts = groups.groupBy("pair").agg(
        F.coalesce(F.sum(F.when(n > 1, n * F.col("spread") * F.pow(safe_ratio(n, n - 1), F.lit(2)))), F.lit(0.0)).alias("within"),
        F.count(single).alias("singles"), F.avg(single).alias("single_mean"), F.var_pop(single).alias("single_spread"),
    )
    totals = sides.groupBy("pair").agg(
        F.count(F.lit(1)).alias("films"), F.avg("b").alias("total_mean"), F.var_pop("b").alias("total_spread"), (F.min("b") < F.max("b")).alias("varied")
    )
    films = F.col("films")
    stretch = F.pow(safe_ratio(films, films - 1), F.lit(2))
    off = F.col("single_mean") - F.col("total_mean")
    alone = F.coalesce(F.col("singles") * (F.col("single_spread") + off * off), F.lit(0.0))
    left_over = safe_ratio(F.col("within") + stretch * alone, stretch * films * F.col("total_spread"))
    return totals.join(parts, "pair").select("pair", "films", F.when(F.col("varied"), F.sqrt(F.greatest(1 - left_over, F.lit(0.0)))).alias("association"))


def _between_texts(sides: DataFrame) -> DataFrame:
    cells = freeze(sides.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("n")))
    of_a = cells.groupBy("pair", "a").agg(F.sum("n").alias("n_a"))
    of_b = cells.groupBy("pair", "b").agg(F.sum("n").alias("n_b"))
    chance = cells.join(of_a, ["pair", "a"]).join(of_b, ["pair", "b"]).groupBy("pair").agg(
        F.sum("n").alias("films"), (F.sum(F.col("n") / F.col("n_a") * F.col("n") / F.col("n_b")) - 1).alias("square")
    )
    sizes = of_a.groupBy("pair").agg(F.count(F.lit(1)).alias("k")).join(of_b.groupBy("pair").agg(F.count(F.lit(1)).alias("m")), "pair")
    n, k, m = (F.col(c).cast("double") for c in ("films", "k", "m"))
    most = F.least(safe_ratio((k - 1) * (n - k), n - 1), safe_ratio((m - 1) * (n - m), n - 1))
    share = safe_ratio(F.greatest(F.col("square") - safe_ratio((k - 1) * (m - 1), n - 1), F.lit(0.0)), most)
    return chance.join(sizes, "pair").select("pair", "films", F.sqrt(share).alias("association"))


def association_of(films: DataFrame) -> DataFrame:
    """``feature_a, feature_b, films, association`` for each two columns, in the order of the columns.

    Repeated rows count once. ``films`` have both attributes; ``association`` lies
    from 0 to 1 and is NULL where an attribute doesn't vary or no text of a column repeats.
    """
    texts = {f.name for f in films.schema.fields if isinstance(f.dataType, StringType)}
    rows = freeze(films.select(*[F.col(c) if c in texts else nan_to_null(F.col(c).cast("double")).alias(c) for c in films.columns]).distinct())
    pairs = dict(enumerate(combinations(films.columns, 2)))

    def with_texts(count: int) -> dict[int, tuple[str, str]]:
        return {n: tuple(sorted(p, key=lambda c: c not in texts)) for n, p in pairs.items() if len(texts & set(p)) == count}

    found = _between_numbers(_sides(rows, with_texts(0))).union(_text_and_number(_sides(rows, with_texts(1)))).union(_between_texts(_sides(rows, with_texts(2))))
    names = films.sparkSession.createDataFrame([(n, a, b) for n, (a, b) in pairs.items()], "pair int, feature_a string, feature_b string")
    return names.join(found, "pair", "left").select(
        "feature_a", "feature_b", F.coalesce("films", F.lit(0)).cast("long").alias("films"), F.round("association", 6).alias("association")
    )


def association(spark: SparkSession, base: str) -> DataFrame:
    """The strength of every relation in the whole film catalogue."""
    return association_of(read_table(spark, base, "movies"))
