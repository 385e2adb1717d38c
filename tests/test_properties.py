"""Random tied data: correlations against brute force, encoding against pandas."""

import math

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablework.operators.correlation import kendall_pairs, pearson_long, spearman_pairs
from tablework.operators.encoding import encode_categories

values = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
pairs = st.lists(st.tuples(values, values), min_size=0, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _brute_kendall(rows):
    rows = [(x, y) for x, y in rows if x is not None and y is not None]
    n = len(rows)
    tx = ty = 0
    for i in range(n):
        for j in range(i + 1, n):
            dx, dy = rows[i][0] - rows[j][0], rows[i][1] - rows[j][1]
            tx += dx == 0
            ty += dy == 0
    s = sum(
        ((rows[i][0] - rows[j][0]) * (rows[i][1] - rows[j][1]) > 0)
        - ((rows[i][0] - rows[j][0]) * (rows[i][1] - rows[j][1]) < 0)
        for i in range(n) for j in range(i + 1, n)
    )
    n0 = n * (n - 1) / 2
    den = math.sqrt((n0 - tx) * (n0 - ty)) if n >= 2 else 0
    return s / den if den > 0 else None


def _corr(df):
    return {(r["feature_a"], r["feature_b"]): r["corr"] for r in df.collect()}[("x", "y")]


def _same(a, b):
    if a is None or b is None or (isinstance(b, float) and math.isnan(b)):
        return a is None and (b is None or math.isnan(b))
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@SETTINGS
@given(pairs)
def test_kendall_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "x long, y long")
    assert _same(_corr(kendall_pairs(df, ["x", "y"])), _brute_kendall(rows))


@SETTINGS
@given(pairs)
def test_spearman_and_pearson_match_pandas(spark, rows):
    df = spark.createDataFrame(rows, "x long, y long")
    pdf = pd.DataFrame(rows, columns=["x", "y"], dtype="float64")
    complete = pdf.dropna()
    exp_s = complete["x"].rank().corr(complete["y"].rank()) if len(complete) >= 2 else None
    exp_p = complete["x"].corr(complete["y"]) if len(complete) >= 2 else None
    assert _same(_corr(spearman_pairs(df, ["x", "y"])), exp_s)
    assert _same(_corr(pearson_long(df, ["x", "y"])), exp_p)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.sampled_from(["b", "B", "a", "ä", " a", "a "])), max_size=20))
def test_codes_match_pandas_categories(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in encode_categories(df, ["t"]).collect()]
    cats = sorted({t for t in texts if t is not None})
    assert got == [cats.index(t) if t is not None else -1 for t in texts]
