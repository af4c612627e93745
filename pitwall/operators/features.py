"""Lap-level features that combine several tables, and the enriched lap table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.formulas import clamp
from pitwall.functions.tracks import track_constant
from pitwall.operators.cleaning import CAR, clean_weather, lap_timestamps, prepared_laps
from pitwall.operators.matching import nearest_weather
from pitwall.operators.pace import (
    baseline_pace,
    overtaking_potential,
    strategy_summary,
    tire_degradation,
)
from pitwall.operators.weather import heuristic_weather_impact, session_weather_impact, tire_temperature_expr
from pitwall.session import materialize


@dataclass
class RaceTables:
    """The four raw race tables plus the race calendar."""

    laps: DataFrame
    results: DataFrame
    telemetry: DataFrame
    weather: DataFrame
    calendar: DataFrame | None = None


def stamped_weather(laps: DataFrame, weather: DataFrame, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cleaned weather and timestamped laps, each stored once in the shared checkpoint folder.

    Both feed several branches of the matching plans (first weather dates,
    the as-of join, baselines); stored, they are computed once and the plans
    stay small.
    """
    cw = materialize(clean_weather(weather))
    return cw, materialize(lap_timestamps(laps, calendar, cw))


def weather_matches(laps: DataFrame, weather: DataFrame, calendar: DataFrame) -> DataFrame:
    """Timing rows matched to their nearest weather observation (within 10 minutes)."""
    cw, stamped = stamped_weather(laps, weather, calendar)
    return nearest_weather(stamped, cw)


def lap_weather_impact(laps: DataFrame, weather: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per weather-matched lap: heuristic weather impact and tire temperature of the nearest observation."""
    m = weather_matches(laps, weather, calendar)
    w = weather.select(
        F.col("row_ord").alias("weather_row_ord"), "air_temp", "track_temp", "humidity", "wind_speed", "rain"
    )
    lapn = laps.select("row_ord", F.coalesce(F.col("lap_number"), F.lit(0)).alias("_lap"))
    j = m.join(w, "weather_row_ord", "inner").join(lapn, "row_ord", "inner")
    s = track_constant("weather_sensitivity")
    impact = heuristic_weather_impact(
        F.coalesce(F.col("air_temp"), F.lit(25.0)),
        F.coalesce(F.col("humidity"), F.lit(50.0)),
        F.coalesce(F.col("wind_speed"), F.lit(0.0)),
        F.coalesce(F.col("rain"), F.lit(0)).cast("double"),
        s,
    )
    tt = F.col("track_temp")
    tire = tire_temperature_expr(
        F.coalesce(F.col("air_temp"), F.lit(25.0)),
        F.when(tt.isNull() | (tt == 0), 30.0).otherwise(tt),
        F.col("_lap").cast("double"),
        s,
    )
    return j.select("row_ord", "track", "weather_row_ord", impact.alias("impact"), tire.alias("tire_temp"))


def weather_label(
    laps: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    min_laps: int = 3,
    cap: float = 8.0,
    *,
    cleaned_weather: DataFrame | None = None,
    stamped: DataFrame | None = None,
    matched: DataFrame | None = None,
) -> DataFrame:
    """Per weather-matched lap: lap-time deviation from the car's baseline beyond a threshold.

    Baselines come from the car's timestamped rows only (cars with at least
    ``min_laps`` of them).  Callers that already cleaned the weather, stamped
    the laps or matched them can pass those frames to avoid recomputing them.
    """
    if cleaned_weather is None or stamped is None:
        cleaned_weather, stamped = stamped_weather(laps, weather, calendar)
    matched = matched if matched is not None else nearest_weather(stamped, cleaned_weather)
    p = prepared_laps(laps).join(stamped.select("row_ord"), "row_ord", "inner")
    counts = p.groupBy(*CAR).agg(F.count("*").alias("_n"))
    p = p.join(counts.where(F.col("_n") >= min_laps).select(*CAR), CAR, "inner")
    base = baseline_pace(p)
    j = p.join(matched.select("row_ord"), "row_ord", "inner").join(base, CAR, "inner")
    x = F.col("t") - F.col("baseline")
    impact = F.when(F.abs(x) > F.greatest(F.lit(0.5), 0.05 * F.col("baseline")), clamp(x, -cap, cap)).otherwise(0.0)
    return j.select("row_ord", "baseline", impact.alias("weather_impact"))


def lap_feature_table(t: RaceTables) -> tuple[DataFrame, DataFrame]:
    """One wide enriched row per timing row for every track, plus the per-car strategy summary.

    All per-car statistics (degradation fits, sector slopes, lap-time spread)
    are partial aggregates, one small row per car joined back; per-lap
    telemetry statistics join on (track, number, lap); per-track summaries
    are small and joined last.  The row count equals the timing table's.
    """
    from pitwall.operators.fuel import fuel_proxy_columns
    from pitwall.operators.pace import car_statistics, tire_age_term
    from pitwall.operators.telemetry import attach_lap_telemetry

    laps = t.laps
    p = prepared_laps(laps).withColumns(fuel_proxy_columns())
    stats = car_statistics(p).withColumnsRenamed({"track": "_c_track", "number": "_c_number"})
    same_car = F.col("track").eqNullSafe(F.col("_c_track")) & F.col("number").eqNullSafe(F.col("_c_number"))
    p = p.join(stats, same_car, "left").withColumn(
        "tire_age_nonlinear", F.when(F.col("_age_ok"), tire_age_term(F.col("lap_number")))
    )
    over = overtaking_potential(laps)
    wimpact = session_weather_impact(t.weather, laps)
    timing = p.select(
        "row_ord",
        "track",
        "number",
        "lap_number",
        F.col("t").alias("lap_time_seconds"),
        F.col("sector_1").alias("s1_seconds"),
        F.col("sector_2").alias("s2_seconds"),
        F.col("sector_3").alias("s3_seconds"),
        F.coalesce(F.col("kph"), F.lit(0.0)).alias("kph"),
        F.coalesce(F.col("top_speed"), F.lit(0.0)).alias("top_speed"),
        "flag_at_fl",
        "tire_degradation_rate",
        "s1_seconds_degradation",
        "s2_seconds_degradation",
        "s3_seconds_degradation",
        "performance_consistency",
        "tire_age_nonlinear",
        "fuel_efficiency_est",
        "fuel_consumption_rate",
        F.col("raw_lap_number"),
    )
    wide = (
        attach_lap_telemetry(timing, t.telemetry)
        .drop("raw_lap_number")
        .join(over, "track", "left")
        .join(wimpact, "track", "left")
        .withColumn("track_wear_factor", track_constant("track_wear_factor"))
    )
    summary = strategy_summary(t.results, laps)
    return wide, summary
