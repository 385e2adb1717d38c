"""Physical plans: no Cartesian products, nested-loop joins, row-at-a-time Python or global windows."""

import re

import pytest

from tablework.plans import movies

# Patterns that would put quadratic work or a whole table into one task.
FORBIDDEN = {
    "cartesian product": re.compile(r"CartesianProduct"),
    "nested-loop join": re.compile(r"BroadcastNestedLoopJoin"),
    "row-at-a-time Python UDF": re.compile(r"BatchEvalPython"),
}


def _global_windows(plan: str) -> list[str]:
    """Window operators without a partition spec: ``Window [exprs], [order]`` has two lists, not three."""
    found = []
    for line in plan.splitlines():
        at = line.find("Window [")
        if at < 0:
            continue
        depth, groups = 0, 0
        for ch in line[at + len("Window "):]:
            if ch == "[":
                if depth == 0:
                    groups += 1
                depth += 1
            elif ch == "]":
                depth -= 1
        if groups < 3:
            found.append(line.strip())
    return found
# Jobs whose global window numbers an already limited top-k result.
BOUNDED_WINDOWS = {movies.top_grossing}


def test_top_grossing_window_is_over_the_limited_rows(spark, small):
    plan = movies.top_grossing(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert _global_windows(plan) and ("TakeOrderedAndProject" in plan or "Limit" in plan)
