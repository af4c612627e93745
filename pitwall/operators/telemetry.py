"""Telemetry rollups and the joins that bring telemetry onto timing laps.

Telemetry is the largest table and one car may carry a large share of it,
so it is never windowed by car or track: every consumer first reduces it to
per-(track, vehicle, lap) partial aggregates (map-side combine), and only
those small rows are shuffled and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.timestamps import parse_iso_utc
from pitwall.functions.vehicles import canonical_vehicle_id, vehicle_number
from pitwall.operators.cleaning import car_number
from pitwall.session import store_rows

VEHICLE_LAP = ["track", "vehicle_id", "lap"]
#: The column that tells a table of vehicle laps (:func:`vehicle_lap_table`) from samples.
GEARS = "gear_changes"
SENSORS = ["gear", "speed", "accx_can", "accy_can"]


def timed_samples(telemetry: DataFrame) -> DataFrame:
    """Samples whose timestamp can be read, with the time in ``sample_time``; sensors as they were logged.

    Every job here takes either raw telemetry or this table, so a job that
    needs several figures can store it and read the timestamps once.  A table
    of vehicle laps is returned as it is.
    """
    if "sample_time" in telemetry.columns or GEARS in telemetry.columns:
        return telemetry
    return _timed(telemetry).where(F.col("sample_time").isNotNull())


def _timed(telemetry: DataFrame) -> DataFrame:
    return telemetry.select(*VEHICLE_LAP, "row_ord", *SENSORS, parse_iso_utc("timestamp").alias("sample_time"))


def stored_samples(telemetry: DataFrame) -> DataFrame:
    """:func:`timed_samples`, stored for several readers.

    Samples without a time are left out only after that; a condition on the
    time ahead of it would read every timestamp twice.
    """
    if "sample_time" in telemetry.columns or GEARS in telemetry.columns:
        return telemetry
    return store_rows(_timed(telemetry)).where(F.col("sample_time").isNotNull())


def lap_telemetry_rollup(telemetry: DataFrame, min_samples: int = 5, *, partials: DataFrame | None = None) -> DataFrame:
    """Per vehicle lap with at least ``min_samples`` samples: speed, acceleration and gear summary."""
    partials = vehicle_lap_partials(telemetry) if partials is None else partials
    n = F.col("n")
    return merge_partials(partials, VEHICLE_LAP).where(n >= min_samples).select(
        *VEHICLE_LAP,
        n.alias("samples"),
        (F.col("sum_s0") / n).alias("avg_speed"),
        F.col("max_s0").alias("max_speed"),
        (1.0 / (1.0 + F.sqrt(_sample_var("s0")))).alias("speed_consistency"),
        (F.col("sum_abs_x0") / n).alias("avg_longitudinal_accel"),
        (F.col("sum_abs_y0") / n).alias("avg_lateral_accel"),
        (F.col("sum_g0") / n).alias("avg_gear"),
    )


def gear_changes(telemetry: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per vehicle lap: total gear movement between consecutive samples in time order.

    Samples are range-partitioned on (vehicle lap, time, row), so a vehicle
    lap, or a burst of samples sharing one time, is cut into evenly sized
    slices over many tasks.  Each slice is sorted and summed in short pieces,
    and the steps between consecutive pieces come from each piece's first and
    last sample.  The result equals one ordered pass over the lap.
    """
    lap = F.coalesce(F.col("lap"), F.lit(0)).cast("bigint").alias("lap")
    if GEARS in telemetry.columns:
        return telemetry.groupBy("track", "vehicle_id", lap).agg(F.max(GEARS).alias(GEARS))
    # stored, as finding the ranges reads the samples once more
    telemetry = stored_samples(telemetry)
    names = telemetry.select("track", "vehicle_id", lap).distinct().withColumns(_lap_hashes())
    return names.join(_hashed_gear_changes(telemetry, partitions), ["_a", "_b"]).select(*VEHICLE_LAP, GEARS)


def _lap_hashes() -> dict[str, F.Column]:
    """Two hashes that stand for a vehicle lap while its samples are moved and sorted, as names are long and slow to compare."""
    named = [F.isnull("track"), "track", "vehicle_id", F.coalesce(F.col("lap"), F.lit(0)).cast("bigint")]
    return {"_a": F.xxhash64(*named), "_b": F.xxhash64(F.lit(1), *named)}


def _hashed_gear_changes(samples: DataFrame, partitions: int | None = None) -> DataFrame:
    """Gear changes of stored samples per vehicle lap, which is given by its hashes."""
    n = partitions or int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["_a", "_b", "sample_time", "row_ord"]
    gear = F.coalesce(F.col("gear"), F.lit(0)).cast("bigint").alias("gear")
    rows = samples.withColumns(_lap_hashes()).select(*order, gear)
    slices = rows.repartitionByRange(n, *order).sortWithinPartitions(*order).select("_a", "_b", "gear")
    pieces = slices.mapInArrow(_piece_steps, "_a bigint, _b bigint, _piece bigint, _inner bigint, _first bigint, _last bigint")
    # one row per (vehicle lap, piece): thousands of samples each, except at the ends of a lap
    before = F.lag("_last").over(Window.partitionBy("_a", "_b").orderBy("_piece"))
    steps = F.col("_inner") + F.coalesce(F.abs(F.col("_first") - before), F.lit(0))
    return pieces.withColumn("_steps", steps).groupBy("_a", "_b").agg(F.sum("_steps").cast("bigint").alias(GEARS))


def _piece_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch of a sorted slice and vehicle lap in it: the gear steps inside, and the first and last gear."""
    first_piece = TaskContext.get().partitionId() << 32
    for i, batch in enumerate(batches):
        if batch.num_rows == 0:
            continue
        a, b, gear = (column.to_numpy() for column in batch.columns)
        starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        ends = np.r_[starts[1:], len(a)] - 1
        steps = np.abs(np.diff(gear, prepend=gear[:1]))
        steps[starts] = 0
        columns = [a[starts], b[starts], np.full(len(starts), first_piece + i), np.add.reduceat(steps, starts), gear[starts], gear[ends]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_a", "_b", "_piece", "_inner", "_first", "_last"])


def vehicle_lap_table(telemetry: DataFrame) -> DataFrame:
    """One row per vehicle lap with all that jobs read off its samples: the partials and the gear changes.

    Every function here that takes telemetry takes this table in its place,
    so it can be kept while the samples stay the same.  Samples without a lap
    keep a row of their own; their gears count with those of lap 0, and both
    rows hold the sum.
    """
    samples = stored_samples(telemetry)
    return vehicle_lap_partials(samples).withColumns(_lap_hashes()).join(_hashed_gear_changes(samples), ["_a", "_b"]).drop("_a", "_b")


def vehicle_lap_partials(telemetry: DataFrame) -> DataFrame:
    """Per (track, vehicle_id, lap) counts, sums and spreads, the shared input of every lap join.

    Timestamps must parse.  Samples without a lap form a group of their own,
    and sensor NULLs are kept apart, so consumers can choose to skip them or
    read them as 0.  ``dev_*`` is the sum of squared deviations from the mean.
    """
    if GEARS in telemetry.columns:
        return telemetry.drop(GEARS)
    t = timed_samples(telemetry)
    zero = F.lit(0.0)
    sx = F.coalesce(F.col("accx_can"), zero)
    sy = F.coalesce(F.col("accy_can"), zero)
    sp = F.coalesce(F.col("speed"), zero)
    gr = F.coalesce(F.col("gear"), F.lit(0)).cast("double")
    return t.groupBy(*VEHICLE_LAP).agg(
        F.count("*").alias("n"),
        # sensor NULL read as 0
        F.sum(sx).alias("sum_x0"),
        F.sum(F.abs(sx)).alias("sum_abs_x0"),
        F.sum(sy).alias("sum_y0"),
        F.sum(F.abs(sy)).alias("sum_abs_y0"),
        (F.var_pop(sy) * F.count("*")).alias("dev_y0"),
        F.sum(sp).alias("sum_s0"),
        F.max(sp).alias("max_s0"),
        (F.var_pop(sp) * F.count("*")).alias("dev_s0"),
        F.sum(gr).alias("sum_g0"),
        F.count_if(sx < -0.3).alias("n_brake"),
        F.count_if(gr.between(2, 6)).alias("n_gear_mid"),
        # sensor NULL skipped
        F.count("speed").alias("n_s"),
        F.sum("speed").alias("sum_s"),
        F.count("accx_can").alias("n_x"),
        F.sum(F.abs("accx_can")).alias("sum_abs_x"),
        F.count("accy_can").alias("n_y"),
        F.sum(F.abs("accy_can")).alias("sum_abs_y"),
        F.count("gear").alias("n_g"),
        F.sum("gear").alias("sum_g"),
    )


def _merged_dev(sensor: str, count: str = "n") -> F.Column:
    """Squared deviations of several parts together: the parts' own and those of their means."""
    n, total = F.col(count), F.col(f"sum_{sensor}")
    between = F.sum(total * total / n) - F.sum(total) * F.sum(total) / F.sum(n)
    return F.sum(f"dev_{sensor}") + F.greatest(between, F.lit(0.0))


def merge_partials(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Vehicle-lap partials summed over ``keys``; a missing lap reads as lap 0."""
    rows = partials.withColumn("lap", F.coalesce(F.col("lap"), F.lit(0)).cast("bigint"))
    merged = {"dev": lambda c: _merged_dev(c[4:]), "max": F.max}
    return rows.groupBy(*keys).agg(
        *[merged.get(c[:3], F.sum)(c).alias(c) for c in partials.columns if c not in [*VEHICLE_LAP, *keys]]
    )


def _sample_var(sensor: str, count: str = "n") -> F.Column:
    """Sample variance of merged partials; NULL below 2 samples."""
    return F.when(F.col(count) >= 2, F.col(f"dev_{sensor}") / (F.col(count) - 1))


def with_car_number(partials: DataFrame) -> DataFrame:
    """Vehicle-lap partials with the car number parsed from the vehicle id (any suffix)."""
    return partials.withColumn("number", vehicle_number("vehicle_id"))


GFORCE = ["lateral_g_mean", "lateral_g_std", "longitudinal_g_mean"]
SPEED_GEAR = ["telemetry_speed_mean", "telemetry_speed_std", "avg_gear"]


def car_lap_telemetry(telemetry: DataFrame) -> DataFrame:
    """Per (track, car number, lap): g-force and speed/gear statistics.

    A missing lap is lap 0 for the g-force figures; the speed and gear
    figures leave samples without a lap out.
    """
    logged = {c: F.when(F.col("lap").isNotNull(), F.col(c)) for c in ("sum_s0", "dev_s0", "sum_g0")}
    rows = with_car_number(vehicle_lap_partials(telemetry)).withColumns(
        {**logged, "n_lap": F.when(F.col("lap").isNotNull(), F.col("n")), "lap": F.coalesce(F.col("lap"), F.lit(0))}
    )
    sums = rows.groupBy("track", "number", "lap").agg(
        *[F.sum(c).alias(c) for c in ("n", "n_lap", "sum_x0", "sum_y0", "sum_s0", "sum_g0")],
        _merged_dev("y0").alias("dev_y0"),
        _merged_dev("s0", "n_lap").alias("dev_s0"),
    )
    return sums.select(
        "track",
        "number",
        F.col("lap").alias("lap_number"),
        (F.col("sum_y0") / F.col("n")).alias("lateral_g_mean"),
        F.sqrt(_sample_var("y0")).alias("lateral_g_std"),
        (F.col("sum_x0") / F.col("n")).alias("longitudinal_g_mean"),
        (F.col("sum_s0") / F.col("n_lap")).alias("telemetry_speed_mean"),
        F.sqrt(_sample_var("s0", "n_lap")).alias("telemetry_speed_std"),
        (F.col("sum_g0") / F.col("n_lap")).alias("avg_gear"),
    )


def attach_lap_telemetry(rows: DataFrame, telemetry: DataFrame, raw_lap: str = "raw_lap_number") -> DataFrame:
    """``rows`` with the telemetry figures of their (track, number, lap_number).

    ``lap_number`` is 0 where the timing row has no lap; such a row gets the
    g-force figures of lap 0, but no speed and gear figures.
    """
    has_lap = {c: F.when(F.col(raw_lap).isNotNull(), F.col(c)) for c in SPEED_GEAR}
    return rows.join(car_lap_telemetry(telemetry), ["track", "number", "lap_number"], "left").withColumns(has_lap)


def lap_telemetry_features(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per timing row: g-force and speed/gear statistics of the same car's samples on that lap.

    One aggregate over telemetry feeds both the g-force and the speed/gear
    features; the timing table is left-joined to it by (track, number, lap).
    """
    keyed = laps.select(
        "row_ord",
        "track",
        car_number(laps).alias("number"),
        F.coalesce(F.col("lap_number"), F.lit(0)).alias("lap_number"),
        F.col("lap_number").alias("raw_lap_number"),
    )
    return attach_lap_telemetry(keyed, telemetry)


def lap_gforce(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Mean and spread of lateral and longitudinal acceleration per timing row; a missing lap is lap 0 on both sides."""
    return lap_telemetry_features(laps, telemetry).select(
        "row_ord", "track", "number", F.col("raw_lap_number").alias("lap_number"), *GFORCE
    )


def lap_speed_gear(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Telemetry speed mean, speed spread and mean gear per timing row; a missing lap matches nothing."""
    return lap_telemetry_features(laps, telemetry).select("row_ord", *SPEED_GEAR)


# Figures used when no telemetry matches a lap.
DEFAULT_DRIVING = {"avg_speed": 120.0, "avg_abs_accx": 0.3, "avg_abs_accy": 0.4, "avg_gear": 3.0}


def lap_telemetry_match(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Per timing row: driving figures by exact vehicle id, else by parsed car number, else defaults.

    Sensor NULLs are skipped.  ``match_tier`` is 1 (exact id), 2 (number) or 0.
    """
    partials = vehicle_lap_partials(telemetry)
    keep = ["n", "n_s", "sum_s", "n_x", "sum_abs_x", "n_y", "sum_abs_y", "n_g", "sum_g"]
    exact = partials.select("track", F.col("vehicle_id").alias("_vid"), F.col("lap").alias("lap_number"), *[
        F.col(c).alias(f"e_{c}") for c in keep
    ])
    logged = with_car_number(partials.where(F.col("lap").isNotNull()).select(*VEHICLE_LAP, *keep))
    loose = merge_partials(logged, ["track", "number", "lap"]).select(
        "track", "number", F.col("lap").alias("lap_number"), *[F.col(c).alias(f"l_{c}") for c in keep]
    )
    keyed = laps.select("row_ord", "track", car_number(laps).alias("number"), "lap_number").withColumn(
        "_vid", canonical_vehicle_id("number")
    )
    j = keyed.join(exact, ["track", "_vid", "lap_number"], "left").join(loose, ["track", "number", "lap_number"], "left")
    tier = F.when(F.col("e_n") > 0, 1).when(F.col("l_n") > 0, 2).otherwise(0)
    j = j.withColumn("match_tier", tier)

    def pick(c):
        return F.when(F.col("match_tier") == 1, F.col(f"e_{c}")).when(F.col("match_tier") == 2, F.col(f"l_{c}"))

    def mean(s, n, name):
        return F.coalesce(F.try_divide(pick(s), pick(n)), F.lit(DEFAULT_DRIVING[name])).alias(name)

    return j.select(
        "row_ord",
        F.col("match_tier").cast("int").alias("match_tier"),
        mean("sum_s", "n_s", "avg_speed"),
        mean("sum_abs_x", "n_x", "avg_abs_accx"),
        mean("sum_abs_y", "n_y", "avg_abs_accy"),
        mean("sum_g", "n_g", "avg_gear"),
    )
