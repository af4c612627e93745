"""Position of a row among the rows of its group, without a per-group task.

``row_number() OVER (PARTITION BY group ORDER BY key)`` sends every row of a
group to one task and sorts it there; a track holding a third of all rows
would then be sorted by one core.  Here the rows are range-partitioned on
(group, key) instead, so a large group is cut into many evenly sized
partitions.  Each partition numbers its rows in sort order, a small table
with one row per (partition, group) piece gives the number of the group's
rows in earlier partitions, and the two are added.

The piece table has at most ``partitions + groups - 1`` rows; it is joined
back on (partition, group), which spreads a large group over as many join
keys as it has partitions, and adaptive execution broadcasts it only after
measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import materialize

_PID = "_pos_pid"
_MID = "_pos_mid"


def group_position(
    df: DataFrame, group: list[str], key: str | list[str], name: str, partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 0-based position of each row among its group's rows ordered by ``key``.

    ``key`` (one column or several) should be unique within a group; tied
    rows are numbered in an arbitrary order.  NULL group values form their
    own group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *group, *keys).sortWithinPartitions(*group, *keys)
    # the low 33 bits of the id count rows in partition order; the partition id is the range slice
    # Stored once: planned anew for each branch, the range slices would be sampled anew and disagree.
    tagged = materialize(ranged.withColumns({_PID: F.spark_partition_id(), _MID: F.monotonically_increasing_id()}))
    pieces = tagged.groupBy(_PID, *group).agg(F.count("*").alias("_pos_n"), F.min(_MID).alias("_pos_first"))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        F.col(_PID).alias("_o_pid"),
        *[F.col(g).alias(f"_o_{g}") for g in group],
        "_pos_first",
        F.coalesce(F.sum("_pos_n").over(earlier), F.lit(0)).alias("_pos_before"),
    )
    cond = F.col(_PID) == F.col("_o_pid")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{g}"))
    joined = tagged.join(offsets, cond, "inner")
    position = F.col("_pos_before") + F.col(_MID) - F.col("_pos_first")
    return joined.withColumn(name, position).drop(_PID, _MID, "_o_pid", "_pos_first", "_pos_before", *[f"_o_{g}" for g in group])
