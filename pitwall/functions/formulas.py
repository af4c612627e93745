"""Small numeric helpers shared by features, labels and heuristics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Limit ``x`` to ``[lo, hi]``; NULL stays NULL (``least``/``greatest`` skip NULLs)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))


def share(cond: Column) -> Column:
    """Aggregate: fraction of rows where ``cond`` is true (NULL counts as false)."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def slope_or_zero_floor(y: str, x: str) -> Column:
    """Aggregate: ``max(0, least-squares slope of y on x)``; NULL when x is constant."""
    return F.greatest(F.regr_slope(F.col(y), F.col(x)), F.lit(0.0))
