"""Nearest-neighbour joins without pairing rows inside a large group.

Lap matching probes the neighbouring lap numbers with an equi-join after the
timing side is folded to one row per (car, lap); weather matching is an
as-of join over range partitions.  Candidates are reduced with a ``min``
over a (distance, tie-breakers) struct, so the work is linear in the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.timestamps import micros_between
from pitwall.functions.vehicles import vehicle_number
from pitwall.operators.telemetry import VEHICLE_LAP, vehicle_lap_partials
from pitwall.session import materialize


def telemetry_vehicle_laps(partials: DataFrame, suffix: str = "-000") -> DataFrame:
    """The vehicle laps of ``partials`` that have a lap and the canonical suffix, with their car number."""
    laps = partials.where(F.col("lap").isNotNull() & F.col("vehicle_id").endswith(suffix)).select(*VEHICLE_LAP)
    return laps.withColumn("number", vehicle_number("vehicle_id"))


def nearest_lap(laps: DataFrame, telemetry: DataFrame, max_distance: int = 2, *, partials: DataFrame | None = None) -> DataFrame:
    """Each telemetry vehicle lap matched to the same car's timing row with the closest lap number.

    At most ``max_distance`` laps away; ties go to the first row in file
    order; unmatched vehicle laps give no row.  ``partials`` (see
    :func:`vehicle_lap_partials`) can be passed when already computed.
    """
    vlaps = telemetry_vehicle_laps(vehicle_lap_partials(telemetry) if partials is None else partials)
    probes = vlaps.withColumn(
        "lap_number", F.explode(F.sequence(F.col("lap") - max_distance, F.col("lap") + max_distance))
    )
    # only the first row in file order of a (car, lap) can win, so repeated rows are folded
    # by a partial aggregate before the join and never meet a probe
    timing = (
        laps.where(F.col("lap_number").isNotNull())
        .select(
            "track",
            F.coalesce(F.col("number"), F.col("driver_number")).alias("number"),
            "lap_number",
            "row_ord",
        )
        .groupBy("track", "number", "lap_number")
        .agg(F.min("row_ord").alias("row_ord"))
    )
    cand = probes.join(timing, ["track", "number", "lap_number"], "inner")
    best = cand.groupBy("track", "vehicle_id", "lap").agg(
        F.min(F.struct(F.abs(F.col("lap_number") - F.col("lap")).alias("d"), "row_ord", "lap_number")).alias("_b")
    )
    return best.select(
        "track",
        "vehicle_id",
        "lap",
        F.col("_b.row_ord").alias("matched_row_ord"),
        F.col("_b.lap_number").alias("matched_lap_number"),
    )


def nearest_weather(
    lap_times: DataFrame, weather_times: DataFrame, max_seconds: int = 600, partitions: int | None = None
) -> DataFrame:
    """Each timestamped lap matched to its track's closest weather observation.

    ``lap_times`` has (row_ord, track, lap_ts_utc); ``weather_times`` has
    (row_ord, track, ts).  Candidates lie within ``max_seconds`` either way
    (inclusive); ties go to the earlier observation, then the first row.
    Laps without a candidate give no row.

    An as-of join: observations sharing a track and time are first folded to
    their first row (a partial aggregate), then laps and observations are
    range-partitioned together on (track, time), so a busy track or hour is
    spread over many tasks.  Inside a slice each lap takes the last
    observation at or before it and the first one after it; a small table of
    each slice's first and last observation carries them across slice edges.
    Only the nearer of the two can win, so no lap is ever paired with more
    than two observations.
    """
    n = partitions or int(lap_times.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    obs = (
        weather_times.where(F.col("track").isNotNull() & F.col("ts").isNotNull())
        .groupBy("track", "ts")
        .agg(F.min("row_ord").alias("_id"))
        .select("track", F.col("ts").alias("_t"), F.lit(0).alias("_kind"), "_id",
                F.struct(F.col("ts").alias("ts"), F.col("_id").alias("ro")).alias("_w"))
    )
    laps = lap_times.where(F.col("track").isNotNull() & F.col("lap_ts_utc").isNotNull()).select(
        "track", F.col("lap_ts_utc").alias("_t"), F.lit(1).alias("_kind"), F.col("row_ord").alias("_id"),
        F.lit(None).cast("struct<ts:timestamp_ntz,ro:bigint>").alias("_w"),
    )
    # an observation at the lap's own time sorts before the lap (kind 0 < 1), so it counts as earlier
    order = ["_t", "_kind", "_id"]
    # stored once, so that both branches below see the same slices
    events = materialize(
        obs.unionByName(laps)
        .repartitionByRange(n, "track", *order)
        .withColumn("_pid", F.spark_partition_id())
    )
    in_slice = Window.partitionBy("_pid", "track").orderBy(*order)
    before = F.last("_w", ignorenulls=True).over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # the next observation is the last one seen from the other end: a running value, linear in the slice
    backwards = Window.partitionBy("_pid", "track").orderBy(*[F.desc(c) for c in order])
    after = F.last("_w", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lap_rows = events.select("track", "_t", "_kind", "_id", "_pid", before.alias("_prev"), after.alias("_next")).where(
        F.col("_kind") == 1
    )
    # one row per (slice, track): at most partitions + tracks - 1 rows
    pieces = events.groupBy("_pid", "track").agg(F.max("_w").alias("_last"), F.min("_w").alias("_first"))
    by_slice = Window.partitionBy("track").orderBy("_pid")
    carries = pieces.select(
        F.col("_pid").alias("_c_pid"),
        F.col("track").alias("_c_track"),
        F.last("_last", ignorenulls=True).over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry_prev"),
        F.first("_first", ignorenulls=True).over(by_slice.rowsBetween(1, Window.unboundedFollowing)).alias("_carry_next"),
    )
    j = lap_rows.join(
        carries, (F.col("_pid") == F.col("_c_pid")) & (F.col("track") == F.col("_c_track")), "left"
    )
    prev = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    nxt = F.coalesce(F.col("_next"), F.col("_carry_next"))
    d_prev = micros_between(prev.getField("ts"), F.col("_t"))
    d_next = micros_between(F.col("_t"), nxt.getField("ts"))
    take_prev = prev.isNotNull() & (nxt.isNull() | (d_prev <= d_next))
    best = F.when(take_prev, prev).otherwise(nxt)
    d = F.when(take_prev, d_prev).otherwise(d_next)
    chosen = j.select("_id", "track", "_t", best.alias("_b"), d.alias("_d")).where(
        F.col("_b").isNotNull() & (F.col("_d") <= max_seconds * 1_000_000)
    )
    return chosen.select(
        F.col("_id").alias("row_ord"),
        "track",
        F.col("_t").alias("lap_ts_utc"),
        F.col("_b.ro").alias("weather_row_ord"),
        F.col("_b.ts").alias("weather_ts"),
        (F.col("_d") / 1_000_000.0).alias("distance_seconds"),
    )
