"""The film catalogue study: profiling, preparation, regression and correlation.

The catalogue has no key; titles and whole rows repeat, budgets and grosses
are often missing, and the release text carries a country. Preparation
zero-fills budget and gross as whole numbers and adds ``yearcorrect``, the
first four characters of the release text. The statistics run as Spark
aggregates over the whole table: one pass for every Pearson pair, grouped
counts and distributed prefix sums for the rank correlations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablework.functions.scalar import fill_missing, nan_to_null, text_prefix, to_int64
from tablework.operators.correlation import (
    kendall_pairs,
    matrix_of,
    pearson_long,
    pearson_matrix,
    spearman_pairs,
    spearman_pairs_approx,
)
from tablework.operators.encoding import encode_categories
from tablework.operators.keys import join_on
from tablework.operators.median import grouped_median
from tablework.operators.profile import describe_columns, null_profile, null_profile_sql, select_by_type
from tablework.operators.regression import fit_band, linear_fit, scatter_bins
from tablework.runtime import run_folder
from tablework.sources.csv import read_csv_inferred
from tablework.sources.schemas import RAW_DDL, column_names
from tablework.sources.store import publish
from tablework.sources.tables import read_table, table_path

RAW = "movies"
RAW_COLUMNS = column_names(RAW_DDL[RAW])
PREPARED_COLUMNS = [*RAW_COLUMNS, "yearcorrect"]
NUMERIC_FEATURES = ["year", "score", "votes", "budget", "gross", "runtime"]
TEXT_FEATURES = ["name", "rating", "genre", "released", "director", "writer", "star", "country", "company",
                 "yearcorrect"]


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, RAW)


def _floats_to_null(df: DataFrame) -> DataFrame:
    """NaN in floating columns becomes NULL, so statistics treat it as missing."""
    return df.select(
        *[
            nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def prepare_of(df: DataFrame) -> DataFrame:
    """Zero-fill budget and gross as 64-bit whole numbers and add ``yearcorrect``.

    NULL or NaN become 0 and values are truncated toward zero. ``yearcorrect``
    is the first four characters of ``released`` (``nan`` when it is NULL), a
    year only when the text starts with one. Rows are kept, repeats included.
    """
    return df.select(
        *[
            to_int64(fill_missing(c, 0.0)).alias(c) if c in ("budget", "gross") else F.col(c)
            for c in df.columns
        ],
        text_prefix("released", 4).alias("yearcorrect"),
    )


def prepared(spark: SparkSession, base: str) -> DataFrame:
    return prepare_of(_raw(spark, base))


def prepare(spark: SparkSession, base: str) -> DataFrame:
    """The prepared catalogue, highest gross first."""
    return prepared(spark, base).orderBy(F.desc("gross"))


def companies(spark: SparkSession, base: str) -> DataFrame:
    """Distinct production companies in descending code-point order, NULL last."""
    return _raw(spark, base).select("company").distinct().orderBy(F.desc_nulls_last("company"))


def company_count_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the number of distinct non-NULL companies."""
    return _raw(spark, base).agg(F.approx_count_distinct("company", rsd).cast("double").alias("distinct_companies"))


def top_grossing(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-grossing prepared films, ties broken by name, year and director."""
    order = [F.desc("gross"), F.asc("name"), F.asc("year"), F.asc("director")]
    top = prepared(spark, base).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "name", "year", "director", "company", "budget", "gross",
    )


def null_profile_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Percentage of NULL or NaN values in each catalogue column."""
    return null_profile(_raw(spark, base), nan_is_missing=True)


def describe_types(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue columns with their type names and kind (numeric or text)."""
    return describe_columns(spark, spark.read.parquet(table_path(base, RAW)), with_kind=True).withColumnRenamed("col_name", "column_name")


def budget_gross_fit(spark: SparkSession, base: str) -> DataFrame:
    """The least-squares line of gross on budget over the prepared catalogue."""
    return linear_fit(prepared(spark, base), "budget", "gross")


def fit_band_job(spark: SparkSession, base: str, points: int = 100) -> DataFrame:
    """Fitted gross and its 95% band on an even grid of budgets."""
    return fit_band(prepared(spark, base), "budget", "gross", points)


def scatter_bins_job(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """Budget against gross as counts on a ``bins`` × ``bins`` grid."""
    return scatter_bins(prepared(spark, base), "budget", "gross", bins)


def numeric_corr_of(prep: DataFrame) -> DataFrame:
    """Pearson correlations between all numeric columns."""
    numbers = select_by_type(_floats_to_null(prep), "numeric")
    return pearson_matrix(numbers, numbers.columns)


def numeric_corr(spark: SparkSession, base: str) -> DataFrame:
    """Pearson matrix of the prepared catalogue's numeric columns."""
    return numeric_corr_of(prepared(spark, base))


def encode_of(prep: DataFrame) -> DataFrame:
    return encode_categories(prep, TEXT_FEATURES)


def encode(spark: SparkSession, base: str) -> DataFrame:
    """The prepared catalogue with every text column replaced by its sorted code."""
    return encode_of(prepared(spark, base))


def _encoded_pairs(prep: DataFrame) -> DataFrame:
    return pearson_long(_floats_to_null(encode_of(prep)), PREPARED_COLUMNS)


def encoded_corr(spark: SparkSession, base: str) -> DataFrame:
    """Pearson matrix of all prepared columns, text replaced by sorted codes."""
    return matrix_of(_encoded_pairs(prepared(spark, base)), PREPARED_COLUMNS)


def corr_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The encoded matrix as feature pairs in ascending order of correlation."""
    return _encoded_pairs(prepared(spark, base)).orderBy(F.asc_nulls_last("corr"))


def strong_pairs_of(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs with a correlation strictly above ``threshold`` (the diagonal included)."""
    return pairs.where(F.col("corr") > F.lit(threshold)).orderBy(F.asc("corr"))


def strong_pairs(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Encoded feature pairs correlated above one half."""
    return strong_pairs_of(_encoded_pairs(prepared(spark, base)), threshold)


def spearman(spark: SparkSession, base: str) -> DataFrame:
    """Spearman rho between each pair of numeric columns."""
    return spearman_pairs(_floats_to_null(prepared(spark, base)), NUMERIC_FEATURES)


def spearman_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate Spearman rho between numeric columns from quantile bins."""
    return spearman_pairs_approx(_floats_to_null(prepared(spark, base)), NUMERIC_FEATURES)


def kendall(spark: SparkSession, base: str) -> DataFrame:
    """Kendall tau-b between each pair of numeric columns."""
    return kendall_pairs(_floats_to_null(prepared(spark, base)), NUMERIC_FEATURES)


def genre_profile_of(prep: DataFrame) -> DataFrame:
    """``genre, films, mean_score, median_gross`` per genre of the prepared catalogue.

    ``films`` counts all rows, repeats included; the mean skips missing
    scores; the median of the zero-filled gross is exact.
    """
    films = prep.groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"), F.avg(nan_to_null("score")).alias("mean_score")
    )
    median = grouped_median(prep, ["genre"], "gross", out="median_gross").drop("n")
    return join_on(films, median, ["genre"], "left").select("genre", "films", "mean_score", "median_gross")


def genre_profile(spark: SparkSession, base: str) -> DataFrame:
    """Films, mean score and median gross per genre."""
    return genre_profile_of(prepared(spark, base)).orderBy("genre")


def catalogue_load_of(spark: SparkSession, csv_path: str, out_root: str) -> DataFrame:
    """Read a catalogue export (header, inferred types) and publish it as a table."""
    return publish(read_csv_inferred(spark, csv_path), out_root, "catalogue")


def correlation_study_of(catalogue: DataFrame, out_root: str, threshold: float = 0.5) -> DataFrame:
    """The whole study on one read of the catalogue; returns the strong pairs.

    Writes the catalogue, the null profile, the prepared table, the fit line,
    the numeric and encoded matrices and the strong pairs. All later steps read
    published tables, so the delivered catalogue itself is read once.
    """
    catalogue = publish(catalogue, out_root, "catalogue")
    publish(null_profile(catalogue, nan_is_missing=True), out_root, "null_profile")
    prep = publish(prepare_of(catalogue), out_root, "prepared")
    publish(linear_fit(prep, "budget", "gross"), out_root, "fit_line")
    publish(numeric_corr_of(prep), out_root, "numeric_matrix")
    pairs = publish(_encoded_pairs(prep), out_root, "encoded_pairs")
    publish(matrix_of(pairs, PREPARED_COLUMNS), out_root, "encoded_matrix")
    strong = publish(strong_pairs_of(pairs, threshold), out_root, "strong_pairs")
    return strong.orderBy(F.asc("corr"))


def correlation_study(spark: SparkSession, base: str) -> DataFrame:
    """Load, profile, prepare, fit and correlate the catalogue; report strong pairs."""
    return correlation_study_of(_raw(spark, base), run_folder(spark, "movie_study"))


# ---------------------------------------------------------------- DuckDB statements of the results

_PREP_SQL = """
(SELECT name, rating, genre, year, released, score, votes, director, writer, star, country,
        CAST(trunc(COALESCE(CASE WHEN isnan(budget) THEN NULL ELSE budget END, 0)) AS BIGINT) AS budget,
        CAST(trunc(COALESCE(CASE WHEN isnan(gross) THEN NULL ELSE gross END, 0)) AS BIGINT) AS gross,
        company, runtime, COALESCE(substring(released, 1, 4), 'nan') AS yearcorrect
 FROM movies)
"""
PREPARE_SQL = f"SELECT * FROM {_PREP_SQL}"
COMPANIES_SQL = "SELECT DISTINCT company FROM movies"
TOP_GROSSING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gross DESC, name, year, director) AS INTEGER) AS rank,
       name, year, director, company, budget, gross
FROM {_PREP_SQL} ORDER BY gross DESC, name, year, director LIMIT 10
"""
NULL_PROFILE_SQL = null_profile_sql("movies", RAW_COLUMNS, ("score", "votes", "budget", "gross", "runtime"))
BUDGET_GROSS_FIT_SQL = f"""
SELECT regr_sxy(gross, budget) / NULLIF(regr_sxx(gross, budget), 0) AS slope,
       regr_avgy(gross, budget) - regr_sxy(gross, budget) / NULLIF(regr_sxx(gross, budget), 0)
         * regr_avgx(gross, budget) AS intercept,
       CASE WHEN regr_sxx(gross, budget) <> 0 AND regr_syy(gross, budget) <> 0 THEN
         regr_sxy(gross, budget) * regr_sxy(gross, budget) / (regr_sxx(gross, budget) * regr_syy(gross, budget))
       END AS r2,
       regr_count(gross, budget) AS n
FROM {_PREP_SQL}
"""
SCATTER_BINS_SQL = f"""
WITH p AS {_PREP_SQL}, r AS (SELECT min(budget) AS x0, max(budget) AS x1, min(gross) AS y0, max(gross) AS y1 FROM p)
SELECT CAST(CASE WHEN x1 = x0 THEN 0 ELSE least(floor((budget - x0) / (x1 - x0) * 50), 49) END AS INTEGER) AS bx,
       CAST(CASE WHEN y1 = y0 THEN 0 ELSE least(floor((gross - y0) / (y1 - y0) * 50), 49) END AS INTEGER) AS by,
       COUNT(*) AS films
FROM p, r GROUP BY 1, 2
"""
FIT_BAND_SQL = f"""
WITH m AS (
  SELECT regr_count(gross, budget) AS n, regr_avgx(gross, budget) AS mx, regr_avgy(gross, budget) AS my,
         regr_sxx(gross, budget) AS sxx, regr_syy(gross, budget) AS syy, regr_sxy(gross, budget) AS sxy,
         CAST(min(budget) AS DOUBLE) AS x0, CAST(max(budget) AS DOUBLE) AS x1
  FROM {_PREP_SQL}
), g AS (
  SELECT *, CAST(i AS INTEGER) AS point, x0 + i * (x1 - x0) / 99 AS x FROM m, range(100) t(i)
), f AS (
  SELECT *, CASE WHEN sxx <> 0 AND n >= 3 THEN (my - sxy / sxx * mx) + sxy / sxx * x END AS fit,
         1.96 * sqrt((syy - sxy * sxy / sxx) / (n - 2)) * sqrt(1.0 / n + (x - mx) * (x - mx) / sxx) AS half
  FROM g
)
SELECT point, x, fit, fit - half AS lower, fit + half AS upper FROM f
"""


def _pearson_sql(a: str, b: str) -> str:
    return (
        f"CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 THEN "
        f"regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
    )


def _matrix_sql(source: str, cols: list[str]) -> str:
    rows = []
    for a in cols:
        cells = ", ".join(f"{_pearson_sql(a, b)} AS {b}" for b in cols)
        rows.append(f"SELECT '{a}' AS feature, {cells} FROM src")
    return f"WITH src AS MATERIALIZED ({source}) " + " UNION ALL ".join(rows)


def _pairs_sql(source: str, cols: list[str]) -> str:
    body = " UNION ALL ".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_pearson_sql(a, b)} AS corr FROM src"
        for a in cols
        for b in cols
    )
    return f"WITH src AS MATERIALIZED ({source}) {body}"


_NUM_SQL = f"""
(SELECT year, CASE WHEN isnan(score) THEN NULL ELSE score END AS score,
        CASE WHEN isnan(votes) THEN NULL ELSE votes END AS votes, budget, gross,
        CASE WHEN isnan(runtime) THEN NULL ELSE runtime END AS runtime FROM {_PREP_SQL})
"""
NUMERIC_CORR_SQL = _matrix_sql(f"SELECT * FROM {_NUM_SQL}", NUMERIC_FEATURES)


def _dictionary_sql(c: str) -> str:
    return (
        f"(SELECT v, row_number() OVER (ORDER BY v) - 1 AS k "
        f"FROM (SELECT DISTINCT {c} AS v FROM {_PREP_SQL} WHERE {c} IS NOT NULL)) d_{c}"
    )


ENCODE_SQL = (
    "SELECT "
    + ", ".join(
        f"CAST(COALESCE(d_{c}.k, -1) AS INTEGER) AS {c}" if c in TEXT_FEATURES else f"p.{c}"
        for c in PREPARED_COLUMNS
    )
    + f" FROM {_PREP_SQL} p "
    + " ".join(f"LEFT JOIN {_dictionary_sql(c)} ON d_{c}.v = p.{c}" for c in TEXT_FEATURES)
)
_ENC_SQL = (
    "SELECT * REPLACE (CASE WHEN isnan(score) THEN NULL ELSE score END AS score, "
    "CASE WHEN isnan(votes) THEN NULL ELSE votes END AS votes, "
    f"CASE WHEN isnan(runtime) THEN NULL ELSE runtime END AS runtime) FROM ({ENCODE_SQL})"
)
ENCODED_CORR_SQL = _matrix_sql(_ENC_SQL, PREPARED_COLUMNS)
CORR_PAIRS_SQL = _pairs_sql(_ENC_SQL, PREPARED_COLUMNS)
STRONG_PAIRS_SQL = f"SELECT * FROM ({CORR_PAIRS_SQL}) WHERE corr > 0.5"
CORRELATION_STUDY_SQL = STRONG_PAIRS_SQL


def _spearman_pair_sql(a: str, b: str) -> str:
    return f"""
SELECT '{a}' AS feature_a, '{b}' AS feature_b,
  (SELECT CASE WHEN count(*) >= 2 AND regr_sxx(ry, rx) * regr_syy(ry, rx) > 0 THEN
            regr_sxy(ry, rx) / sqrt(regr_sxx(ry, rx) * regr_syy(ry, rx)) END
   FROM (SELECT rank() OVER (ORDER BY {a}) + (count(*) OVER (PARTITION BY {a}) - 1) / 2.0 AS rx,
                rank() OVER (ORDER BY {b}) + (count(*) OVER (PARTITION BY {b}) - 1) / 2.0 AS ry
         FROM {_NUM_SQL} WHERE {a} IS NOT NULL AND {b} IS NOT NULL)) AS corr
"""


SPEARMAN_SQL = " UNION ALL ".join(_spearman_pair_sql(a, b) for a in NUMERIC_FEATURES for b in NUMERIC_FEATURES)


def _kendall_pair_sql(a: str, b: str) -> str:
    return f"""
SELECT '{a}' AS feature_a, '{b}' AS feature_b,
  (WITH t AS (SELECT {a} AS x, {b} AS y FROM {_NUM_SQL} WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
        s AS (SELECT count(*) AS n,
                     (SELECT sum(c * (c - 1) / 2) FROM (SELECT count(*) AS c FROM t GROUP BY x)) AS n1,
                     (SELECT sum(c * (c - 1) / 2) FROM (SELECT count(*) AS c FROM t GROUP BY y)) AS n2,
                     (SELECT sum(sign(q.y - p.y)) FROM t p, t q WHERE p.x < q.x) AS cd
              FROM t)
   SELECT CASE WHEN n >= 2 AND (n * (n - 1) / 2 - n1) * (n * (n - 1) / 2 - n2) > 0 THEN
            cd / sqrt((n * (n - 1) / 2 - n1) * (n * (n - 1) / 2 - n2)) END FROM s) AS corr
"""


KENDALL_SQL = " UNION ALL ".join(_kendall_pair_sql(a, b) for a in NUMERIC_FEATURES for b in NUMERIC_FEATURES)
GENRE_PROFILE_SQL = f"""
SELECT genre, COUNT(*) AS films, AVG(CASE WHEN isnan(score) THEN NULL ELSE score END) AS mean_score,
       quantile_cont(gross, 0.5) AS median_gross
FROM {_PREP_SQL} GROUP BY genre
"""
