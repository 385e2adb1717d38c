"""Linear predictions for every row by a model that never saw the row.

Rows are dealt into folds, and each fold is predicted by a ridge regression over all
others. One pass is enough for all models: the normal equations are sums over rows,
so each fold's sums are added up once, and a model's equations are the total less its own
fold. Only these small sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weight of the pull towards zero, in rows.
RIDGE = 1.0


def _fold_sums(width: int):
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = batch.to_numpy("float64")
            for fold in np.unique(rows[:, 0]):
                part = rows[rows[:, 0] == fold, 1:]
                total[int(fold)] = total.get(int(fold), np.zeros((width, width))) + part.T @ part
        i, j = np.indices((width, width))
        for fold, sums_of_fold in total.items():
            yield pd.DataFrame({"fold": fold, "i": i.ravel(), "j": j.ravel(), "value": sums_of_fold.ravel()})

    return sums


def cross_fitted(df: DataFrame, features: Sequence[Column], target: Column, fold: Column, folds: int) -> Column:
    """A column for ``df``: ``target`` as predicted from ``features`` by the rows of other folds.

    ``features`` are never NULL and of similar spread around zero; ``fold`` lies from 0
    to ``folds`` - 1. Rows with a NULL ``target`` teach nothing but are predicted too.
    Without any other fold to learn from the prediction is 0.
    """
    inputs = [F.lit(1.0), *features]
    width = len(inputs) + 1
    known = df.where(target.isNotNull()).select(fold.alias("fold"), *[c.alias(f"x{n}") for n, c in enumerate([*inputs, target])])
    parts = known.mapInPandas(_fold_sums(width), "fold int, i int, j int, value double")
    sums = np.zeros((folds, width, width))
    for r in parts.groupBy("fold", "i", "j").agg(F.sum("value").alias("value")).collect():
        sums[r.fold, r.i, r.j] = r.value
    # The sums of the other folds are added up, not subtracted from a total, so that no trace of a fold's own rows is left.
    others = np.array([np.delete(sums, f, axis=0).sum(axis=0) for f in range(folds)])
    pull = RIDGE * np.eye(width - 1)
    pull[0, 0] = 0.0
    weights = np.array([np.linalg.lstsq(o[:-1, :-1] + pull, o[:-1, -1], rcond=None)[0] for o in others])
    terms = [x * F.element_at(F.array(*[F.lit(float(w)) for w in weights[:, n]]), fold + 1) for n, x in enumerate(inputs)]
    return reduce(Column.__add__, terms)
