"""Whether tables hold the same rows as before, without keeping a copy of them.

A state has one row per track and doesn't depend on the order of rows.  That
of a raw table is a hash of all its columns.  That of a computed table allows
for the last digits of sums, which change with the order of additions: numbers
are compared by sums in which each row has a weight of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a column's total by which two weighted sums of the same rows may differ.
ROUNDING = 1e-11


def track_states(table: DataFrame) -> DataFrame:
    """Per track, the number of rows and an order-free hash of all their columns (``state``)."""
    digest = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(table.columns)])
    rows = table.select("track", digest.alias("h"))
    sums = [F.count("*").alias("rows"), F.bit_xor("h").alias("x"), F.sum(F.pmod("h", F.lit(1_000_003))).alias("s")]
    return rows.groupBy("track").agg(*sums).select("track", "rows", F.xxhash64("rows", "x", "s").alias("state"))


def data_version(tables: dict[str, DataFrame], known: dict[str, DataFrame] = {}) -> str:
    """One text for the rows of several tables: equal while no row of any of them changes.

    ``known`` has the :func:`track_states` of tables for which they were found before.
    """
    states = None
    for name, table in tables.items():
        state = (known[name] if name in known else track_states(table)).withColumn("name", F.lit(name))
        states = state if states is None else states.unionByName(state)
    all_of_them = states.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("name", "track", "rows", "state")).alias("x")).first()
    return f"{all_of_them.n}:{all_of_them.x}"


def row_states(table: DataFrame, key: list[str], numbers: list[str], texts: list[str] = []) -> DataFrame:
    """Per track, the number of rows, a hash of their keys and texts, and two sums of each number column."""
    weight = lambda i: 1 + F.pmod(F.xxhash64(F.lit(i), *key), F.lit(1000)) / 1000
    value = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    return table.groupBy("track").agg(
        F.count("*").alias("rows"),
        F.bit_xor(F.xxhash64(*key, *texts)).alias("keys"),
        F.array(*[F.sum(value(c) * weight(i)) for i, c in enumerate(numbers)]).alias("sums"),
        F.array(*[F.sum(F.abs(value(c))) for c in numbers]).alias("sizes"),
    )


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two results of :func:`row_states` describe the same rows."""
    both = a.alias("a").join(b.alias("b"), F.col("a.track").eqNullSafe(F.col("b.track")), "full")
    apart = F.exists(
        F.arrays_zip(F.col("a.sums").alias("x"), F.col("b.sums").alias("y"), F.col("a.sizes").alias("size")),
        lambda c: F.abs(c["x"] - c["y"]) > ROUNDING * c["size"],
    )
    same = F.col("a.rows").eqNullSafe(F.col("b.rows")) & F.col("a.keys").eqNullSafe(F.col("b.keys"))
    return both.where(~same | F.coalesce(apart, F.lit(True))).isEmpty()
