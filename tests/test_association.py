"""Relations between film attributes against the definitions, computed film by film."""

from itertools import combinations
from math import isnan, sqrt

import pytest

from tablework.plans.association import association, association_of
from tablework.sources.tables import read_table


def mean(xs):
    return sum(xs) / len(xs)


def by_definition(a, b):
    """The association of two lists of equal length without missing values."""
    n = len(a)
    if n < 2:
        return None
    if isinstance(b[0], str) and not isinstance(a[0], str):
        a, b = b, a
    if not isinstance(a[0], str):
        da, db = [x - mean(a) for x in a], [x - mean(b) for x in b]
        below = sum(x * x for x in da) * sum(x * x for x in db)
        return abs(sum(x * y for x, y in zip(da, db))) / sqrt(below) if below else None
    if not isinstance(b[0], str):
        own = every = 0.0
        for i in range(n):
            others = [b[j] for j in range(n) if j != i]
            alike = [b[j] for j in range(n) if j != i and a[j] == a[i]]
            every += (b[i] - mean(others)) ** 2
            own += (b[i] - mean(alike or others)) ** 2
        return sqrt(max(0, 1 - own / every)) if every else None
    k, m = len(set(a)), len(set(b))
    square = sum((list(zip(a, b)).count((x, y)) - a.count(x) * b.count(y) / n) ** 2 / (a.count(x) * b.count(y) / n) for x in set(a) for y in set(b))
    most = min((k - 1) * (n - k), (m - 1) * (n - m)) / (n - 1)
    return sqrt(max(0, square / n - (k - 1) * (m - 1) / (n - 1)) / most) if most else None


def check(df):
    rows = {tuple(None if isinstance(v, float) and isnan(v) else v for v in r) for r in df.collect()}
    got = {(r.feature_a, r.feature_b): (r.films, r.association) for r in association_of(df).collect()}
    assert len(got) == len(df.columns) * (len(df.columns) - 1) // 2
    for (i, a), (j, b) in combinations(enumerate(df.columns), 2):
        both = [(r[i], r[j]) for r in rows if r[i] is not None and r[j] is not None]
        want = by_definition([x for x, _ in both], [y for _, y in both])
        assert got[a, b] == (len(both), None if want is None else pytest.approx(want, abs=2e-6)), (a, b)
    return got


def test_small_table_with_odd_columns(spark):
    rows = [
        ("a", "x", "one", "u1", 1.0, 5.0, 7), ("a", "x", "one", "u2", 2.0, 5.0, None), ("b", "y", "one", "u3", 9.0, 5.0, None),
        ("b", "y", "one", "u4", 8.0, 5.0, None), ("c", "x", "one", "u5", 4.0, 5.0, None), (None, "", "one", "u6", float("nan"), 5.0, None),
        ("a", "y", "one", "u7", 3.0, 5.0, None), ("a", "y", "one", "u7", 3.0, 5.0, None),
    ]
    schema = "text string, other string, constant string, unique string, x double, same double, rare int"
    got = check(spark.createDataFrame(rows, schema))
    assert got["text", "x"][0] == 6 and got["text", "constant"][1] is None
    assert set(check(spark.createDataFrame([], schema)).values()) == {(0, None)}


def test_catalogue_matches_definition_and_ignores_names(spark, small):
    films = read_table(spark, small, "movies")
    check(films)
    renamed = films.selectExpr("* except (genre, rating)", "reverse(genre) || '!' as genre", "md5(rating) as rating").select(*films.columns)
    assert association_of(renamed).exceptAll(association(spark, small)).count() == 0
