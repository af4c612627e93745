"""Per-group aggregates attached to every row of the group.

A window aggregate (``min(t) OVER (PARTITION BY car)``) shuffles every row
by the group key and holds a whole group in one task.  Here the aggregate is
computed with map-side partial aggregation, so only one small row per group
and task crosses the network, and is joined back.  Adaptive execution
broadcasts the per-group side after measuring it; when it is too large the
join is a sort-merge join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_group_aggregates(rows: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """``rows`` with the columns of ``rows.groupBy(keys).agg(*aggs)`` added to each row.

    NULL keys form their own group, as in a window partition.
    """
    per_group = rows.groupBy(*keys).agg(*aggs)
    renamed = per_group.select(*[F.col(k).alias(f"_g_{k}") for k in keys], *[c for c in per_group.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond, "left").drop(*[f"_g_{k}" for k in keys])
