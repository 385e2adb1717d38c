"""Jobs whose results are stated in a line or two of SQL, and exact halves in profiles."""

import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tablework.operators.correlation import _block_inversions, kendall_pairs
from tablework.operators.profile import null_profile

FILL_CANDIDATES = """
SELECT a.UniqueID, a.ParcelID, a.PropertyAddress, b.UniqueID, b.ParcelID, b.PropertyAddress
FROM housing_sales a JOIN housing_sales b ON a.ParcelID = b.ParcelID AND a.UniqueID <> b.UniqueID
WHERE a.PropertyAddress IS NULL AND b.PropertyAddress IS NOT NULL
"""
LINE_PAIR_COUNTS = """
WITH held AS (SELECT DISTINCT orderNumber, productLine FROM order_details JOIN products USING (productCode))
SELECT a.productLine, b.productLine, COUNT(*) FROM held a JOIN held b USING (orderNumber)
WHERE a.productLine <> b.productLine GROUP BY 1, 2
"""


@pytest.mark.parametrize("missing,percent", [(109, 54), (115, 58), (1, 0), (3, 2), (200, 100)])
def test_exact_halves_round_to_even(spark, missing, percent):
    df = spark.range(200).selectExpr(f"IF(id < {missing}, NULL, id) AS x")
    assert null_profile(df).first().pct_missing == percent


@pytest.mark.parametrize("block", [1, 7, 64])
def test_kendall_over_many_blocks(spark, block):
    draw = random.Random(block)
    rows = [(draw.randint(0, 12), draw.choice([None, draw.randint(0, 9)]), draw.random()) for _ in range(150)]
    df = spark.createDataFrame(rows, "x int, y int, z double")
    whole = {(r.feature_a, r.feature_b): r["corr"] for r in kendall_pairs(df, ["x", "y", "z"]).collect()}
    cut = {(r.feature_a, r.feature_b): r["corr"] for r in kendall_pairs(df, ["x", "y", "z"], block=block).collect()}
    assert whole.keys() == cut.keys() and all(math.isclose(whole[k], cut[k], rel_tol=1e-12) for k in whole)


def test_kendall_block_takes_little_memory_per_row():
    n = 1 << 18
    at = np.random.default_rng(0).permutation(n).astype("int32")
    cells = pa.table({"at": at, "y": (n - at) // 2.0, "c": np.full(n, 2)})
    tracemalloc.start()
    found = _block_inversions((pa.scalar(4), pa.scalar(0)), cells)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Falling values, each twice but for the ends, and each row counted double.
    ties = n // 2 - 1
    assert found.to_pydict() == {"pair": [4], "d": [4 * (n * (n - 1) // 2 - ties)]}
    assert most < 80 * n
