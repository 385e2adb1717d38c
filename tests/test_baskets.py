"""Basket rules against a listing of every subset of every basket."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import chain, combinations

import pytest

from tablework.plans import baskets


def listed_rules(lines, min_support, min_confidence):
    """``{(antecedent, consequent): (orders, support, confidence, lift)}`` by counting all subsets."""
    held = defaultdict(set)
    for order, product in lines:
        if order is not None:
            held[order] |= {product} - {None}
    subsets = Counter(chain.from_iterable(combinations(sorted(b), n) for b in held.values() for n in range(1, len(b) + 1)))
    out = {}
    for items, n in subsets.items():
        if len(items) < 2 or Fraction(n, len(held)) < Fraction(min_support):
            continue
        for product in items:
            rest = tuple(i for i in items if i != product)
            if Fraction(n, subsets[rest]) >= Fraction(min_confidence):
                share = n / subsets[rest]
                out[rest, product] = (n, n / len(held), share, share / (subsets[product,] / len(held)))
    return out


def assert_rules(df, want):
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in df.collect()}
    assert got.keys() == want.keys() and df.count() == len(want)
    for rule, values in want.items():
        assert got[rule][0] == values[0]
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(got[rule], values))


def lines_of(spark, rows):
    return spark.createDataFrame(rows, "orderNumber long, productCode string")


def test_stated_example(spark):
    rows = [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "B"), (3, "A"), (4, "C")]
    got = {(tuple(r.antecedent), r.consequent): r for r in baskets.basket_rules_of(lines_of(spark, rows)).collect()}
    rule = got[("A",), "B"]
    assert (rule.orders, rule.support) == (2, 0.5)
    assert math.isclose(rule.confidence, 2 / 3) and math.isclose(rule.lift, 4 / 3)
    assert set(got) == {(("A",), "B"), (("B",), "A")}


@pytest.mark.parametrize("min_support,min_confidence", [("0.03", "0.1"), ("0.07", "0.5"), ("0.29", "0.6")])
def test_sets_of_every_size_and_exact_limits(spark, min_support, min_confidence):
    draw = random.Random(11)
    # 100 baskets, so that many sets lie exactly on the limits; one product is in a third of them.
    rows = [(o, p) for o in range(100) for p in "aBcdé" if draw.random() < (0.33 if p == "a" else 0.6)]
    rows += [(o, "z") for o in range(100)] + rows[:50] + [(None, "a"), (3, None)]
    assert_rules(baskets.basket_rules_of(lines_of(spark, rows), min_support, min_confidence), listed_rules(rows, min_support, min_confidence))


def test_no_lines_and_no_products(spark):
    assert baskets.basket_rules_of(lines_of(spark, [])).count() == 0
    assert baskets.basket_rules_of(lines_of(spark, [(1, None), (2, None)])).count() == 0


def test_order_lines(spark, base, con):
    rows = con.execute("SELECT DISTINCT orderNumber, productCode FROM order_details").fetchall()
    want = listed_rules(rows, baskets.MIN_SUPPORT, baskets.MIN_CONFIDENCE)
    assert want
    assert_rules(baskets.basket_rules(spark, base), want)
