"""Estimates of what a film earned, for the many films without a figure.

The estimate comes from votes, budget, score, running time and year. Their effects
multiply, so the model is linear in logarithms, with curves for votes and budget. The
model of a film has seen neither its own gross nor that of repeated rows of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.operators.crossfit import cross_fitted
from tablework.sources.tables import read_table

FOLDS = 10
AMOUNTS = ("budget", "votes")
NUMBERS = ("score", "runtime", "year")
# Standardised values are held within this range, where the curves were learned.
WIDEST = 4.0
# The greatest natural logarithm of an estimate; its power of e is still a finite number.
LARGEST = 700.0


def _known_amount(name: str) -> Column:
    """The logarithm of a finite amount above zero, else NULL."""
    x = F.col(name).cast("double")
    return F.when((x > 0) & (x < float("inf")), F.ln(x))


def _known_number(name: str) -> Column:
    x = F.col(name).cast("double")
    return F.when(F.abs(x) < float("inf"), x)


def film_fold() -> Column:
    """The fold of a film by all columns but ``gross``, so that repeated rows share it."""
    texts = ("name", "rating", "genre", "released", "director", "writer", "star", "country", "company")
    numbers = [F.col(c).cast("double") + 0.0 for c in (*AMOUNTS, *NUMBERS)]  # -0.0 equals 0.0
    return F.pmod(F.xxhash64(*texts, *numbers), F.lit(FOLDS)).cast("int")


def gross_estimate_of(films: DataFrame) -> DataFrame:
    """``name, year, director, gross, gross_estimate`` for every row, repeated ones too.

    A gross is known if it is a number above zero. Missing attributes count as average
    ones, with an effect of their own for a missing budget. The estimate is a finite
    number above zero; without any known gross to learn from it is 1.
    """
    known = {c: _known_amount(c) for c in AMOUNTS} | {c: _known_number(c) for c in NUMBERS}
    spread = films.agg(*[f(x).alias(f"{f.__name__}_{c}") for c, x in known.items() for f in (F.avg, F.stddev_pop)]).first()
    z = {}
    for c, x in known.items():
        scaled = (x - F.lit(spread[f"avg_{c}"])) / F.lit(spread[f"stddev_pop_{c}"] or 1.0)
        z[c] = F.coalesce(F.least(F.greatest(scaled, F.lit(-WIDEST)), F.lit(WIDEST)), F.lit(0.0))
    unbudgeted = F.when(known["budget"].isNull(), 1.0).otherwise(0.0)
    curves = [z[c] * z[c] * power for c in AMOUNTS for power in (F.lit(1.0), z[c])]
    features = [*z.values(), *curves, z["budget"] * z["votes"], unbudgeted, unbudgeted * z["votes"]]
    estimate = cross_fitted(films, features, _known_amount("gross"), film_fold(), FOLDS)
    bounded = F.least(F.greatest(estimate, F.lit(-LARGEST)), F.lit(LARGEST))
    return films.select("name", "year", "director", "gross", F.exp(bounded).alias("gross_estimate"))


def gross_estimate(spark: SparkSession, base: str) -> DataFrame:
    """An estimated gross beside the reported one for the whole catalogue."""
    return gross_estimate_of(read_table(spark, base, "movies"))
