"""Aggregates and arithmetic with explicit missing-value rules.

Spark's ``sum`` and ``avg`` skip NULLs.  The research treats a missing input
as contaminating: a portfolio with one missing member value has a missing
total.  These helpers express that rule with built-in aggregates, so they keep
partial (map-side) aggregation and code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_sum(c: Column | str) -> Column:
    """Sum that is NULL as soon as one input is NULL (or the group is empty)."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def strict_mean(c: Column | str) -> Column:
    """Mean that is NULL as soon as one input is NULL."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def strict_running_sum(c: Column | str, window) -> Column:
    """Running sum over ``window`` that stays NULL from the first NULL on."""
    c = _col(c)
    return F.when(F.count(c).over(window) == F.count(F.lit(1)).over(window), F.sum(c).over(window))


# Fixed-point type used to add doubles exactly: 20 integer and 18 fractional
# digits.  Exact addition does not depend on the order of the terms, so a
# total is the same whatever order a shuffle delivers the rows in, and two
# portfolios with the same members have bit-identical totals.
EXACT = "decimal(38,18)"


def exact_sum(c: Column | str) -> Column:
    """Order-independent sum of doubles (NULL as soon as one input is NULL)."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c.cast(EXACT)).cast("double"))


def exact_mean(c: Column | str) -> Column:
    """Order-independent mean of doubles (NULL as soon as one input is NULL)."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c.cast(EXACT)).cast("double"))


def exact_running_sum(c: Column | str, window) -> Column:
    """Running sum over ``window`` added exactly; NULL from the first NULL on."""
    c = _col(c)
    return F.when(
        F.count(c).over(window) == F.count(F.lit(1)).over(window), F.sum(c.cast(EXACT)).over(window).cast("double")
    )


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` with NULL instead of an error when ``den`` is zero."""
    return F.try_divide(_col(num), _col(den))


def floor_zero(c: Column | str) -> Column:
    """``max(c, 0)`` that keeps NULL as NULL (``greatest`` would not)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN and infinities, which mark undefined results, into NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on key columns of both sides where NULL equals NULL; the keys come from ``left``."""
    other = {k: f"__other_{k}" for k in keys}
    matches = [F.col(k).eqNullSafe(F.col(o)) for k, o in other.items()]
    return left.join(right.withColumnsRenamed(other), matches, how).drop(*other.values())
