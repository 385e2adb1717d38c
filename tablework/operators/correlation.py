"""Correlation matrices and pair lists: Pearson, Spearman and Kendall.

All three use pairwise-complete rows: for each pair of columns only rows
where both values are present count (NaN is treated as missing by the
callers). An undefined coefficient, from fewer than two rows or a constant
column, is NULL.

* Pearson is one aggregate over every distinct pair, using the centred
  ``regr_*`` sums that Spark computes in one pass with partial aggregation.
* Spearman ranks each side within each pair's complete rows. Rows are first
  collapsed to distinct (pair, x, y) with counts, average ranks come from the
  distributed prefix sum, and Pearson of the ranks is taken from weighted
  centred sums.
* Kendall's tau-b counts discordant pairs as inversions: once the distinct (x, y)
  are in order, a pair is discordant if the earlier y is the greater one. The order is
  cut into blocks. Each is counted in one task with NumPy. Between blocks, every bit of
  the block number pairs earlier blocks with later ones through a prefix sum over y. Tie
  counts come from grouped counts, so no pair of rows is ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablework.operators.ranking import prefix_before
from tablework.runtime import freeze


def _pairs(cols: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]


_GRAM_SCHEMA = (
    "i int, j int, n double, sa double, sb double, saa double, sbb double, sab double, "
    "la double, ha double, lb double, hb double"
)


def _gram_partials(k: int, shifts: list[float]):
    """A ``mapInPandas`` function emitting each partition's masked Gram sums.

    For every ordered pair (i, j) it sums, over rows where both columns are
    present, the count, the shifted values of each side, their squares and
    their product, as k × k matrix products per Arrow batch, and takes the
    smallest and largest value of each side.
    """
    import numpy as np
    import pandas as pd

    shift = np.asarray(shifts, dtype="float64")

    def run(batches):
        acc = None
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype="float64", na_value=np.nan) - shift
            m = (~np.isnan(x)).astype("float64")
            z = np.where(m > 0, x, 0.0)
            part = (m.T @ m, z.T @ m, m.T @ z, (z * z).T @ m, m.T @ (z * z), z.T @ z)
            acc = part if acc is None else tuple(a + b for a, b in zip(acc, part))
            for j in range(k):
                both = (m > 0) & (m[:, j : j + 1] > 0)
                low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(axis=0, initial=-np.inf))
        if acc is None:
            return
        ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame(
            {
                "i": ii.ravel().astype("int32"), "j": jj.ravel().astype("int32"),
                "n": acc[0].ravel(), "sa": acc[1].ravel(), "sb": acc[2].ravel(),
                "saa": acc[3].ravel(), "sbb": acc[4].ravel(), "sab": acc[5].ravel(),
                "la": low.ravel(), "ha": high.ravel(), "lb": low.T.ravel(), "hb": high.T.ravel(),
            }
        )

    return run


def pearson_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature_a, feature_b, corr`` for every ordered pair of ``cols``.

    Two passes over the data: one aggregate for the column means, then each
    task folds its Arrow batches into masked Gram sums with NumPy (values
    shifted by the means, which keeps the sums of squares well conditioned)
    and Spark adds the k² partial sums of all tasks together. r is NULL with
    fewer than two complete rows or if either side is constant over them.
    """
    cols = list(cols)
    x = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{n}") for n, c in enumerate(cols)])
    means = x.agg(*[F.avg(c) for c in x.columns]).first()
    shifts = [float(m) if m is not None else 0.0 for m in means]
    partial = x.mapInPandas(_gram_partials(len(cols), shifts), _GRAM_SCHEMA)
    sums = partial.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")],
        *[F.min(c).alias(c) for c in ("la", "lb")], *[F.max(c).alias(c) for c in ("ha", "hb")],
    )
    n = F.col("n")
    sxx = F.col("saa") - F.col("sa") * F.col("sa") / n
    syy = F.col("sbb") - F.col("sb") * F.col("sb") / n
    sxy = F.col("sab") - F.col("sa") * F.col("sb") / n
    raw = F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0))
    r = F.when((n >= 2) & (F.col("la") < F.col("ha")) & (F.col("lb") < F.col("hb")) & (sxx > 0) & (syy > 0), raw)
    labels = df.sparkSession.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)],
        "i int, j int, feature_a string, feature_b string",
    )
    return (
        F.broadcast(labels)
        .join(sums.select("i", "j", r.alias("corr")), ["i", "j"], "left")
        .select("feature_a", "feature_b", "corr")
    )


def matrix_of(pairs: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``feature`` plus one double column per feature, from the k² pairs."""
    wide = pairs.groupBy("feature_a").pivot("feature_b", list(cols)).agg(F.first("corr"))
    return wide.select(F.col("feature_a").alias("feature"), *[F.col(f"`{c}`").cast("double") for c in cols])


def pearson_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The Pearson correlation matrix of ``cols``, one row per feature."""
    return matrix_of(pearson_long(df, cols), cols)


def _pair_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``pair, x, y``: the complete (x, y) values of every unordered pair, a row each."""
    cells = []
    for p, (i, j) in enumerate(_pairs(cols)):
        a, b = F.col(f"`{cols[i]}`"), F.col(f"`{cols[j]}`")
        cells.append(
            F.when(
                a.isNotNull() & b.isNotNull(),
                F.struct(F.lit(p).alias("pair"), a.cast("double").alias("x"), b.cast("double").alias("y")),
            )
        )
    return df.select(F.explode(F.filter(F.array(*cells), lambda s: s.isNotNull())).alias("s")).select("s.*")


def _complete_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``pair, x, y, c``: distinct complete (x, y) values per unordered pair with counts."""
    return _pair_values(df, cols).groupBy("pair", "x", "y").agg(F.count(F.lit(1)).alias("c"))


def _expand_pairs(per_pair: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Unordered-pair results to all ordered pairs ``feature_a, feature_b, corr``."""
    names = []
    for p, (i, j) in enumerate(_pairs(cols)):
        names.append((p, cols[i], cols[j]))
        if i != j:
            names.append((p, cols[j], cols[i]))
    spark = per_pair.sparkSession
    labels = spark.createDataFrame(names, "pair int, feature_a string, feature_b string")
    return F.broadcast(labels).join(per_pair, "pair", "left").select("feature_a", "feature_b", "corr")


def _weighted_rank_corr(combos: DataFrame, parts: int | None) -> DataFrame:
    """Pearson of average ranks per pair from ``pair, x, y, c``."""
    sides = (
        combos.groupBy("pair", "x").agg(F.sum("c").alias("count")).select(
            "pair", F.lit(0).alias("side"), F.col("x").alias("v"), "count")
        .unionByName(
            combos.groupBy("pair", "y").agg(F.sum("c").alias("count")).select(
                "pair", F.lit(1).alias("side"), F.col("y").alias("v"), "count")
        )
    )
    ranked = prefix_before(sides, ["pair", "side"], "v", weight="count", parts=parts).select(
        "pair", "side", "v", (F.col("before") + (F.col("count") + F.lit(1)) / F.lit(2.0)).alias("r")
    )
    rx = ranked.where(F.col("side") == 0).select("pair", F.col("v").alias("x"), F.col("r").alias("rx"))
    ry = ranked.where(F.col("side") == 1).select("pair", F.col("v").alias("y"), F.col("r").alias("ry"))
    n = combos.groupBy("pair").agg(F.sum("c").alias("n"))
    joined = combos.join(rx, ["pair", "x"]).join(ry, ["pair", "y"]).join(F.broadcast(n), "pair")
    m = (F.col("n") + F.lit(1)) / F.lit(2.0)
    dx, dy, c = F.col("rx") - m, F.col("ry") - m, F.col("c")
    sums = joined.groupBy("pair").agg(
        F.first("n").alias("n"),
        F.sum(c * dx * dy).alias("sxy"),
        F.sum(c * dx * dx).alias("sxx"),
        F.sum(c * dy * dy).alias("syy"),
    )
    corr = F.when(F.col("n") >= 2, F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy"))))
    return sums.select("pair", corr.alias("corr"))


def spearman_pairs(df: DataFrame, cols: Sequence[str], parts: int | None = None) -> DataFrame:
    """Spearman rho for every ordered pair of ``cols`` (ranks taken within complete rows)."""
    return _expand_pairs(_weighted_rank_corr(freeze(_complete_pairs(df, cols)), parts), cols)


def spearman_pairs_approx(
    df: DataFrame, cols: Sequence[str], bins: int = 2000, relative_error: float = 1e-4
) -> DataFrame:
    """Spearman rho from values replaced by their approximate quantile bin.

    Each column is cut at about ``bins`` approximate quantiles (plus its
    exact minimum and maximum), so every pair is ranked over at most
    (bins + 2)² distinct cells whatever the table size. Ties inside a bin
    are what makes it approximate. Pairs whose exact coefficient is undefined
    (fewer than two complete rows, or a side constant over them) are NULL.
    """
    from pyspark.ml.feature import Bucketizer

    probs = [i / bins for i in range(1, bins)]
    quantiles = df.approxQuantile(list(cols), probs, relative_error)
    bounds = df.agg(*[F.min(c).cast("double") for c in cols], *[F.max(c).cast("double") for c in cols]).first()
    k = len(cols)
    splits = []
    for i in range(k):
        lo, hi = bounds[i], bounds[k + i]
        pts = sorted({q for q in quantiles[i] if q is not None} | ({lo, hi} if lo is not None else set()))
        splits.append([float("-inf"), *pts, float("inf")])
    binned_cols = [f"__b{i}" for i in range(k)]
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in cols])
    binned = Bucketizer(splitsArray=splits, inputCols=list(cols), outputCols=binned_cols, handleInvalid="keep")
    coded = binned.transform(filled).select(
        *[
            F.when(F.isnan(F.col(c)), F.lit(None).cast("double")).otherwise(F.col(b)).alias(c)
            for c, b in zip(cols, binned_cols)
        ]
    )
    combos = _complete_pairs(coded, cols)
    approx = _weighted_rank_corr(combos, None)
    exact_defined = _pair_values(df, cols).groupBy("pair").agg(
        ((F.count(F.lit(1)) >= 2) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("ok")
    )
    per_pair = approx.join(exact_defined, "pair").select(
        "pair", F.when(F.col("ok"), F.col("corr")).alias("corr")
    )
    return _expand_pairs(per_pair, cols)


def _inversions(y: np.ndarray, count: np.ndarray) -> int:
    """Pairs of counted values in which the earlier one is strictly greater.

    Each bit of the position splits ever smaller stretches into two halves. Values are
    kept in descending order within a stretch, so that a running sum over it tells
    each value of the later half how many greater ones the earlier half has.
    """
    # Of equal values the later one comes first, so that they don't count.
    place = np.argsort(y, kind="stable")[::-1].astype("int32")
    found = 0
    for bit in reversed(range(max(len(y) - 1, 0).bit_length())):
        weight, late = count[place], (place >> bit) & 1 == 1
        greater = np.cumsum(np.where(late, 0, weight))
        stretch = place >> (bit + 1)
        first = np.flatnonzero(np.append(True, stretch[1:] != stretch[:-1]))
        before = np.append(0, greater)[first]
        greater -= np.repeat(before, np.diff(np.append(first, len(place))))
        found += int((weight * greater)[late].sum())
        place = place[np.argsort(place >> bit, kind="stable")]
    return found


def _block_inversions(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
    """``pair, d`` of one block, whose cells come in any order with their position ``at``."""
    at = cells["at"].to_numpy()
    y, count = np.empty(len(at)), np.empty(len(at), "int64")
    y[at], count[at] = cells["y"].to_numpy(), cells["c"].to_numpy()
    del at
    return pa.table({"pair": pa.array([key[0].as_py()], "int32"), "d": pa.array([_inversions(y, count)], "int64")})


def kendall_pairs(df: DataFrame, cols: Sequence[str], parts: int | None = None, block: int = 1 << 20) -> DataFrame:
    """Kendall tau-b for every ordered pair of ``cols`` over complete rows.

    Distinct values are cut into blocks of ``block``, each small enough for one task.
    """
    combos = freeze(_complete_pairs(df, cols))
    xs = combos.groupBy("pair", "x").agg(F.sum("c").alias("cx"))
    ys = combos.groupBy("pair", "y").agg(F.sum("c").alias("cy"))
    def half(c):
        return F.sum(c * (c - F.lit(1)) / F.lit(2))

    n1 = xs.groupBy("pair").agg(half(F.col("cx")).cast("long").alias("n1"))
    n2 = ys.groupBy("pair").agg(half(F.col("cy")).cast("long").alias("n2"))
    n3 = combos.groupBy("pair").agg(half(F.col("c")).cast("long").alias("n3"), F.sum("c").alias("n"))
    placed = prefix_before(combos.withColumn("xy", F.struct("x", "y")), ["pair"], "xy", parts=parts).drop("xy")
    blocks = freeze(placed.withColumn("block", F.floor(F.col("before") / block)))
    cells = blocks.select("pair", "block", (F.col("before") % block).cast("int").alias("at"), "y", "c")
    disc = cells.groupBy("pair", "block").applyInArrow(_block_inversions, "pair int, d long")
    last = blocks.agg(F.max("block")).first()[0] or 0
    if last:
        disc = disc.union(_between_blocks(blocks, last.bit_length(), parts))
    return _tau_b(n1, n2, n3, disc.groupBy("pair").agg(F.sum(F.col("d").cast("decimal(38,0)")).alias("d")), cols)


def _between_blocks(blocks: DataFrame, bits: int, parts: int | None) -> DataFrame:
    """``pair, d``: discordant pairs whose two sides lie in different blocks."""
    per_bit = blocks.select("pair", "y", "c", "block", F.explode(F.sequence(F.lit(0), F.lit(bits - 1))).alias("b")).select(
        "pair", "b", F.expr("shiftright(block, b + 1)").alias("g"), F.expr("shiftright(block, b) & 1").alias("bit"), "y", "c"
    )
    cells = per_bit.groupBy("pair", "b", "g", "y").agg(
        F.sum(F.when(F.col("bit") == 0, F.col("c")).otherwise(F.lit(0))).alias("c0"),
        F.sum(F.when(F.col("bit") == 1, F.col("c")).otherwise(F.lit(0))).alias("c1"),
    ).withColumn("neg_y", -F.col("y"))
    above = prefix_before(cells, ["pair", "b", "g"], "neg_y", weight="c0", parts=parts)
    return above.select("pair", (F.col("c1") * F.col("before")).alias("d"))


def _tau_b(n1: DataFrame, n2: DataFrame, n3: DataFrame, disc: DataFrame, cols: Sequence[str]) -> DataFrame:
    stats = n3.join(n1, "pair").join(n2, "pair").join(disc, "pair", "left")
    n0 = F.col("n") * (F.col("n") - F.lit(1)) / F.lit(2)
    num = n0 - F.col("n1") - F.col("n2") + F.col("n3") - F.lit(2) * F.coalesce(F.col("d"), F.lit(0))
    den = F.sqrt((n0 - F.col("n1")).cast("double") * (n0 - F.col("n2")).cast("double"))
    tau = F.when(F.col("n") >= 2, F.try_divide(num.cast("double"), den))
    return _expand_pairs(stats.select("pair", tau.alias("corr")), cols)
