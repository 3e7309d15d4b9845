"""Nearest-rank percentiles, and sums that don't overflow.

The nearest-rank p-th percentile is the smallest value v such that at least
p of the values are at most v.  Spark's ``percentile_disc`` computes exactly
that.  It aggregates a value-to-count map, so it combines map-side before
the shuffle and its memory grows with distinct values, not rows; a hot group
therefore never holds all of its rows in one task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nearest_rank(column: str, q: float, cast: str = "bigint") -> Column:
    """Aggregate expression: the nearest-rank ``q`` percentile of column ``column``."""
    return F.expr(f"percentile_disc({float(q)!r}) within group (order by `{column}`)").cast(cast)


def exact_sum(column: str) -> Column:
    """Aggregate expression: the sum of a column of integers as a decimal, however large it gets."""
    return F.sum(F.col(f"`{column}`").cast("decimal(38,0)"))
