"""Fuel proxies, the fuel-use label and heuristic fuel scoring per telemetry lap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_seconds
from pitwall.functions.formulas import clamp
from pitwall.operators.matching import nearest_lap
from pitwall.operators.telemetry import VEHICLE_LAP, lap_telemetry_rollup, vehicle_lap_partials
from pitwall.session import materialize


def fuel_proxy_columns() -> dict[str, F.Column]:
    """``1/(t + 0.1)`` efficiency (bad lap time read as 1) and ``0.02*kph`` use, from raw timing columns."""
    t = F.coalesce(duration_seconds("lap_time", None), F.lit(1.0))
    return {
        "fuel_efficiency_est": F.try_divide(F.lit(1.0), t + 0.1),
        "fuel_consumption_rate": 0.02 * F.coalesce(F.col("kph"), F.lit(0.0)),
    }


def lap_fuel_proxies(laps: DataFrame) -> DataFrame:
    """Per timing row: simple fuel efficiency and consumption proxies."""
    return laps.select("row_ord", *[c.alias(n) for n, c in fuel_proxy_columns().items()])


def matched_lap_rollup(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Telemetry lap rollups joined to the nearest timing row of the same car.

    One pass over telemetry gives both the rollups and the vehicle laps to match.
    """
    partials = materialize(vehicle_lap_partials(telemetry))
    roll = lap_telemetry_rollup(telemetry, partials=partials)
    match = nearest_lap(laps, telemetry, partials=partials)
    timing = laps.select(
        F.col("row_ord").alias("matched_row_ord"),
        "lap_time",
        "top_speed",
        "kph",
        "s1",
        "s2",
        "s3",
        "s1_seconds",
        "s2_seconds",
        "s3_seconds",
        "lap_improvement",
    )
    return roll.join(match, VEHICLE_LAP, "inner").join(timing, "matched_row_ord", "inner")


def fuel_estimate(avg_speed, abs_accx, avg_gear, top_speed) -> F.Column:
    """Litres per lap before clamping, from speed, braking, gear use and top speed."""
    p = F.when(top_speed > 0, top_speed / 250.0).otherwise(0.2)
    return (
        2.5
        * (1.0 + F.least(F.lit(1.5), avg_speed / 150.0))
        * (1.0 + 1.5 * abs_accx)
        * (1.3 - 0.15 * F.abs(avg_gear - 3.5))
        * (1.0 + p)
    )


def fuel_label(laps: DataFrame, telemetry: DataFrame, lo: float = 1.0, hi: float = 6.0) -> DataFrame:
    """Estimated litres per matched telemetry lap, clamped and unclamped."""
    return labelled_rollup(matched_lap_rollup(laps, telemetry), lo, hi).select(*VEHICLE_LAP, "raw_litres", "litres_per_lap")


def labelled_rollup(matched: DataFrame, lo: float = 1.0, hi: float = 6.0) -> DataFrame:
    """Matched lap rollups with the fuel label added (``raw_litres`` and clamped ``litres_per_lap``)."""
    raw = fuel_estimate(F.col("avg_speed"), F.col("avg_longitudinal_accel"), F.col("avg_gear"), F.col("top_speed"))
    return matched.withColumns({"raw_litres": raw, "litres_per_lap": clamp(raw, lo, hi)})


def heuristic_fuel(avg_speed, lap_time, accel) -> F.Column:
    """Fuel use per lap when no model is available (no upper bound)."""
    return F.greatest(F.lit(1.5), 2.5 + 1.2 * avg_speed / 150.0 + 0.8 * lap_time / 100.0 + 1.5 * accel)


def score_fuel(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Heuristic fuel use per matched telemetry lap."""
    m = matched_lap_rollup(laps, telemetry)
    accel = (F.col("avg_longitudinal_accel") + F.col("avg_lateral_accel")) / 2.0
    pred = heuristic_fuel(
        F.coalesce(F.col("avg_speed"), F.lit(120.0)),
        F.coalesce(duration_seconds("lap_time", 0.0), F.lit(90.0)),
        F.coalesce(accel, F.lit(0.4)),
    )
    return m.select(*VEHICLE_LAP, pred.alias("predicted_fuel"), F.lit("heuristic").alias("source"))


def fuel_range(scored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Laps of fuel left per scored lap given the race's tank capacity."""
    cap = calendar.select("track", F.col("fuel_capacity_litres").alias("_fuel"))
    j = scored.join(cap, "track", "left")
    pred = F.col("predicted_fuel")
    remaining = F.when(F.col("_fuel").isNull(), F.lit(None)).when(
        pred.isNull() | (pred <= 0), F.lit(0)
    ).otherwise(F.greatest(F.lit(0), F.floor(F.col("_fuel") / pred)))
    return j.select(*VEHICLE_LAP, remaining.cast("bigint").alias("remaining_laps"))


def fuel_rating(scored: DataFrame) -> DataFrame:
    """Efficiency rating per scored lap."""
    p = F.col("predicted_fuel")
    rating = (
        F.when(p.isNull(), "Unknown")
        .when(p < 2, "Excellent")
        .when(p < 3, "Good")
        .when(p < 4, "Average")
        .otherwise("Poor")
    )
    return scored.select(*VEHICLE_LAP, rating.alias("rating"))


def race_fuel_plan(scored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per car and race: mean fuel use per lap and the laps a full tank lasts."""
    agg = scored.groupBy("track", "vehicle_id").agg(
        F.count("*").alias("laps_scored"), F.avg("predicted_fuel").alias("mean_fuel")
    )
    cap = calendar.select("track", F.col("fuel_capacity_litres").alias("_fuel"))
    return agg.join(cap, "track", "left").select(
        "track",
        "vehicle_id",
        "laps_scored",
        "mean_fuel",
        F.floor(F.try_divide(F.col("_fuel"), F.col("mean_fuel"))).cast("bigint").alias("tank_laps"),
    )
