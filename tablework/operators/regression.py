"""The numbers behind a regression plot: the least-squares line, its band and a binned scatter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Two-sided 95% normal quantile used for the band.
Z_95 = 1.96


def _moments(df: DataFrame, x: str, y: str) -> list:
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    return [
        F.regr_count(yc, xc).alias("n"),
        F.regr_avgx(yc, xc).alias("mx"),
        F.regr_avgy(yc, xc).alias("my"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_syy(yc, xc).alias("syy"),
        F.regr_sxy(yc, xc).alias("sxy"),
        F.min(F.when(both, xc)).alias("xmin"),
        F.max(F.when(both, xc)).alias("xmax"),
    ]


def _line(sxx, syy, sxy, mx, my):
    slope = F.when(sxx != 0, sxy / sxx)
    intercept = my - slope * mx
    r2 = F.when((sxx != 0) & (syy != 0), (sxy * sxy) / (sxx * syy))
    return slope, intercept, r2


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """``slope, intercept, r2, n`` of the least-squares line of ``y`` on ``x``.

    Rows with either value NULL are skipped; slope and intercept are NULL
    when x is constant, r2 when either side is.
    """
    m = df.agg(*_moments(df, x, y))
    slope, intercept, r2 = _line(F.col("sxx"), F.col("syy"), F.col("sxy"), F.col("mx"), F.col("my"))
    return m.select(slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"), F.col("n").cast("long").alias("n"))


def fit_band(df: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """Fitted values and a 95% band on ``points`` evenly spaced x values.

    The band is ``fit ± 1.96 * s * sqrt(1/n + (x - mean x)² / Sxx)`` with
    ``s² = (Syy - Sxy²/Sxx) / (n - 2)``: a deterministic large-sample band,
    undefined (NULL) when x is constant or fewer than three rows are used.
    """
    m = df.agg(*_moments(df, x, y))
    step = (F.col("xmax") - F.col("xmin")) / F.lit(max(points - 1, 1))
    grid = m.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    xg = F.col("xmin") + F.col("point") * step
    slope, intercept, _ = _line(F.col("sxx"), F.col("syy"), F.col("sxy"), F.col("mx"), F.col("my"))
    ok = (F.col("sxx") != 0) & (F.col("n") >= 3)
    fit = F.when(ok, intercept + slope * xg)
    s2 = (F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - F.lit(2))
    half = F.lit(Z_95) * F.sqrt(F.greatest(s2, F.lit(0.0))) * F.sqrt(F.lit(1.0) / F.col("n") + (xg - F.col("mx")) ** 2 / F.col("sxx"))
    return grid.select(
        F.col("point").cast("int").alias("point"),
        xg.alias("x"),
        fit.alias("fit"),
        F.when(ok, fit - half).alias("lower"),
        F.when(ok, fit + half).alias("upper"),
    )


def scatter_bins(df: DataFrame, x: str, y: str, bins: int = 50) -> DataFrame:
    """``bx, by, films``: counts of rows on a ``bins`` × ``bins`` grid over the value ranges.

    The ranges come from one small aggregate; each row's cell is then a plain
    projection and the counts one grouped aggregate, partial on every task.
    """
    r = df.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()

    def cell(col: str, lo, hi):
        if lo is None or hi is None or lo == hi:
            return F.when(F.col(col).isNotNull(), F.lit(0))
        raw = F.floor((F.col(col) - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins))
        return F.least(raw, F.lit(bins - 1))

    return (
        df.select(cell(x, r[0], r[1]).cast("int").alias("bx"), cell(y, r[2], r[3]).cast("int").alias("by"))
        .groupBy("bx", "by")
        .agg(F.count(F.lit(1)).alias("films"))
    )
