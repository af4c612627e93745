"""Joins of rows with figures of their groups, where a single group may hold most rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with at least one row in so many is hot; there are never more hot groups than this.
HOT = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of ``groups``, which has each key once and the number of its rows in ``size``.

    Rows of hot groups stay where they are and meet a table of at most
    :data:`HOT` rows; only the others are shuffled by key.  NULL is a key like
    any other.  Both tables are read more than once and should be stored.
    ``size`` isn't returned.  ``how`` is ``inner`` or ``left``.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    named = groups.withColumnsRenamed({k: f"_group_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys])
    hot = named.where(F.col(size) * HOT >= total)
    few = named.where(F.col(size) * HOT < total)
    others = rows.join(F.broadcast(hot.select(*[f"_group_{k}" for k in keys])), same, "left_anti")
    joined = rows.join(F.broadcast(hot), same).unionByName(others.join(few, same, how))
    return joined.drop(size, *[f"_group_{k}" for k in keys])
