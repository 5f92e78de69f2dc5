"""Many-to-one left joins that keep every row of the left side.

Keys match null-safely (a null key joins the null group), because the lookups
built here treat null as its own value. Lookup keys are renamed before the join
and dropped after it, so lookups derived from the same table as the left side
never make column references ambiguous.

Spark chooses the strategy: sort-merge, or broadcast where it measures a small side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with null equal to null; the right side's keys are dropped."""
    tagged = {k: f"__rk_{k}" for k in keys}
    r = right.withColumnsRenamed(tagged)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[v]) for k, v in tagged.items()])
    out = left.join(r, cond, how)
    return out if how in ("left_anti", "left_semi", "anti", "semi") else out.drop(*tagged.values())


def left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Many-to-one left outer join that keeps every left row."""
    return null_safe_join(left, right, keys, "left")
