"""Training tables for the four models, one wide row per training example.

Each builder joins already-aggregated pieces (stints, per-lap telemetry
rollups, per-car and per-track summaries) on their keys, so the only large
shuffles are the ones those pieces already needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_seconds
from pitwall.functions.tracks import track_constant
from pitwall.operators.cleaning import CAR, car_number, clean_weather, lap_timestamps
from pitwall.operators.features import weather_label
from pitwall.operators.fuel import labelled_rollup, matched_lap_rollup
from pitwall.operators.matching import nearest_weather
from pitwall.operators.pace import car_performance
from pitwall.operators.race import competitive_position, pit_patterns, strategy_label
from pitwall.operators.stints import STINT, stint_driving_style, stint_table
from pitwall.operators.telemetry import VEHICLE_LAP, gear_changes, lap_telemetry_match, stored_samples
from pitwall.operators.weather import observed_impact, track_conditions, weather_physics
from pitwall.session import materialize

TIRE_FEATURES = [
    "lap_time_degradation_slope",
    "lap_time_consistency",
    "sector_1_degradation_slope",
    "sector_2_degradation_slope",
    "sector_3_degradation_slope",
    "avg_top_speed",
    "avg_kph",
    "lap_improvement_ratio",
    "caution_flag_ratio",
    "lap_time_variance",
    "performance_consistency",
    "stint_length",
    "cumulative_laps",
    "car_number",
    "avg_track_temp",
    "track_temp_variance",
    "avg_air_temp",
    "humidity_level",
    "pressure_level",
    "estimated_lateral_force",
    "estimated_braking_force",
    "gear_usage_efficiency",
    "driving_aggressiveness",
    "track_abrasiveness",
    "track_length_factor",
]
TIRE_LABELS = ["degradation_s1", "degradation_s2", "degradation_s3", "grip_loss_rate"]

FUEL_FEATURES = [
    "avg_speed",
    "max_speed",
    "speed_consistency",
    "avg_longitudinal_accel",
    "avg_lateral_accel",
    "avg_gear",
    "gear_changes",
    "top_speed_pit",
    "kph_pit",
    "lap_time",
    "sector1_time",
    "sector2_time",
    "sector3_time",
    "lap_improvement",
    "lap_number",
    "track_fuel_factor",
    "is_high_speed_track",
    "acceleration_intensity",
]
FUEL_LABEL = "litres_per_lap"

STRATEGY_FEATURES = [
    "tire_degradation_rate",
    "sector_1_degradation",
    "sector_2_degradation",
    "sector_3_degradation",
    "lap_time_consistency",
    "avg_top_speed",
    "avg_kph",
    "lap_improvement_ratio",
    "best_lap_occurrence",
    "avg_track_temp",
    "avg_air_temp",
    "humidity_level",
    "pressure_level",
    "temp_variance",
    "track_abrasiveness",
    "total_competitors",
    "position_normalized",
    "gap_to_leader_seconds",
    "gap_to_next_seconds",
    "fastest_lap_timing",
    "fastest_lap_speed",
    "is_race_leader",
    "is_top_5",
    "is_midfield",
    "race_duration_factor",
    "stint_length_ratio",
    "caution_flag_ratio",
    "track_name_encoded",
]
STRATEGY_LABEL = "strategy"

WEATHER_FEATURES = [
    "air_temp",
    "track_temp",
    "humidity",
    "pressure",
    "wind_speed",
    "wind_direction",
    "rain",
    "temp_difference",
    "air_density",
    "heat_index",
    "dew_point",
    "wind_effect",
    "track_weather_sensitivity",
    "lap_number",
    "time_of_day",
    "is_afternoon",
    "avg_speed",
    "driving_aggressiveness",
    "gear_usage",
    "speed_normalized",
]
WEATHER_LABEL = "weather_impact"


def track_code(track: F.Column | str = "track", buckets: int = 100) -> F.Column:
    """A stable numeric code of the track name: first 8 hex digits of its MD5, modulo ``buckets``."""
    t = F.col(track) if isinstance(track, str) else track
    return (F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint") % buckets).cast("double")


def tire_training_set(laps: DataFrame, telemetry: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per stint: 25 tire features and four degradation labels."""
    # one grouped pass gives features, targets and lap sets; stored once, it feeds both branches
    table = materialize(stint_table(laps))
    style = stint_driving_style(laps, telemetry, stint_laps=table.select(*STINT, "laps"))
    cond = track_conditions(weather, laps).select(
        "track", "avg_track_temp", "track_temp_variance", "avg_air_temp", "humidity_level", "pressure_level"
    )
    return (
        table.drop("laps")
        .join(style, STINT, "inner")
        .join(cond, "track", "left")
        .withColumns(
            {
                "car_number": F.col("number").cast("double"),
                "track_abrasiveness": track_constant("tire_abrasiveness"),
                "track_length_factor": track_constant("track_length_factor"),
            }
        )
        .select(*STINT, *[F.col(c).cast("double").alias(c) for c in TIRE_FEATURES + TIRE_LABELS])
    )


def fuel_training_set(laps: DataFrame, telemetry: DataFrame) -> DataFrame:
    """One row per matched telemetry lap: 18 fuel features and the fuel-use label.

    The timestamps of telemetry are read once; all figures come from the stored samples.
    """
    telemetry = stored_samples(telemetry)
    m = labelled_rollup(matched_lap_rollup(laps, telemetry))
    gears = gear_changes(telemetry)
    t = duration_seconds("lap_time", 0.0)
    secs = [
        F.when(~F.col(f"s{i}").isNull() & (F.trim(F.col(f"s{i}")) != ""), duration_seconds(f"s{i}", None)).otherwise(
            F.col(f"s{i}_seconds")
        )
        for i in (1, 2, 3)
    ]
    any_missing = reduce(lambda a, b: a | b, [s.isNull() for s in secs])
    all_zero = reduce(lambda a, b: a & b, [s == 0 for s in secs])
    use_split = any_missing | all_zero
    cols = {
        "top_speed_pit": F.coalesce(F.col("top_speed"), F.lit(0.0)),
        "kph_pit": F.coalesce(F.col("kph"), F.lit(0.0)),
        "lap_time": t,
        **{f"sector{i}_time": F.when(use_split, t / 3.0).otherwise(secs[i - 1]) for i in (1, 2, 3)},
        "lap_improvement": F.coalesce(F.col("lap_improvement"), F.lit(0.0)),
        "lap_number": F.col("matched_lap_number"),
        "track_fuel_factor": track_constant("track_fuel_factor"),
        "is_high_speed_track": (F.col("avg_speed") > 150).cast("double"),
        "acceleration_intensity": (F.col("avg_longitudinal_accel") + F.col("avg_lateral_accel")) / 2.0,
    }
    return (
        m.withColumns(cols)
        .join(gears, VEHICLE_LAP, "left")
        .select(*VEHICLE_LAP, *[F.col(c).cast("double").alias(c) for c in FUEL_FEATURES], F.col(FUEL_LABEL).cast("double"))
    )


def strategy_training_set(results: DataFrame, laps: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per result row of a car with laps: 28 strategy features and the strategy label."""
    perf = car_performance(laps)
    cond = track_conditions(weather, laps).select(
        "track", "avg_track_temp", "avg_air_temp", "humidity_level", "pressure_level", "temp_variance"
    )
    comp = competitive_position(results)
    pats = pit_patterns(results, laps)
    labels = strategy_label(results, laps).select("row_ord", STRATEGY_LABEL)
    r = results.select("row_ord", "track", F.coalesce(F.col("number"), F.lit(0)).cast("bigint").alias("number"))
    j = (
        r.join(perf, CAR, "inner")
        .join(cond, "track", "left")
        .join(comp, "row_ord")
        .join(pats, "row_ord")
        .join(labels, "row_ord")
        .withColumns(
            {"track_abrasiveness": track_constant("strategy_abrasiveness"), "track_name_encoded": track_code("track")}
        )
    )
    return j.select("row_ord", "track", "number", *[F.col(c).cast("double").alias(c) for c in STRATEGY_FEATURES], STRATEGY_LABEL)


def weather_training_set(laps: DataFrame, weather: DataFrame, telemetry: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per weather-matched lap: 20 weather features and the weather-impact label."""
    cw = materialize(clean_weather(weather))
    stamped = materialize(lap_timestamps(laps, calendar, cw))
    nearest = materialize(nearest_weather(stamped, cw))
    labels = weather_label(laps, weather, calendar, cleaned_weather=cw, stamped=stamped, matched=nearest)
    matched = nearest.select("row_ord", "track", "lap_ts_utc", "weather_row_ord")
    obs = cw.select(
        F.col("row_ord").alias("weather_row_ord"),
        "air_temp",
        "track_temp",
        F.coalesce(F.col("humidity"), F.lit(0.0)).alias("humidity"),
        F.coalesce(F.col("pressure"), F.lit(0.0)).alias("pressure"),
        F.coalesce(F.col("wind_speed"), F.lit(0.0)).alias("wind_speed"),
        F.coalesce(F.col("wind_direction"), F.lit(0)).cast("double").alias("wind_direction"),
        F.coalesce(F.col("rain"), F.lit(0)).cast("double").alias("rain"),
    )
    offsets = calendar.select("track", F.col("utc_offset_minutes").alias("_off"))
    driving = lap_telemetry_match(laps, telemetry)
    lapn = laps.select("row_ord", F.coalesce(F.col("lap_number"), F.lit(0)).cast("double").alias("lap_number"))
    j = (
        labels.join(matched, "row_ord")
        .join(obs, "weather_row_ord")
        .join(offsets, "track", "left")
        .join(driving, "row_ord", "left")
        .join(lapn, "row_ord")
    )
    local = F.timestamp_add("MINUTE", F.coalesce(F.col("_off"), F.lit(0)).cast("bigint"), F.col("lap_ts_utc"))
    phys = weather_physics(
        F.col("air_temp"), F.col("track_temp"), F.col("humidity"), F.col("pressure"), F.col("wind_speed"), F.col("wind_direction")
    )
    hour = F.hour(local)
    cols = {
        **phys,
        "track_weather_sensitivity": track_constant("weather_sensitivity"),
        "time_of_day": hour + F.minute(local) / 60.0,
        "is_afternoon": hour.between(12, 18).cast("double"),
        "driving_aggressiveness": (F.col("avg_abs_accx") + F.col("avg_abs_accy")) / 2.0,
        "gear_usage": F.col("avg_gear"),
        "speed_normalized": F.col("avg_speed") / 200.0,
    }
    return j.withColumns(cols).select(
        "row_ord", "track", *[F.col(c).cast("double").alias(c) for c in WEATHER_FEATURES], F.col(WEATHER_LABEL).cast("double")
    )


def observation_features(weather: DataFrame) -> DataFrame:
    """The weather model's features for every weather row, as an average afternoon lap would meet it.

    The lap is the same everywhere (lap 10 at 14:00, speed 120, accelerations
    0.3 and 0.4, gear 3), so only weather and track tell rows apart.
    ``heuristic_impact`` is the impact without a model.
    """
    filled = {"air_temp": 25.0, "humidity": 50.0, "pressure": 1013.0, "wind_speed": 0.0, "wind_direction": 0.0, "rain": 0.0}
    rows = weather.withColumn("heuristic_impact", observed_impact()).withColumns(
        {
            **{c: F.coalesce(F.col(c).cast("double"), F.lit(v)) for c, v in filled.items()},
            "track_temp": F.coalesce(F.nullif(F.col("track_temp").cast("double"), F.lit(0.0)), F.lit(30.0)),
        }
    )
    lap = {
        "lap_number": 10.0,
        "time_of_day": 14.0,
        "is_afternoon": 1.0,
        "avg_speed": 120.0,
        "driving_aggressiveness": (0.3 + 0.4) / 2.0,
        "gear_usage": 3.0,
        "speed_normalized": 120.0 / 200.0,
    }
    physics = weather_physics(*[F.col(c) for c in ["air_temp", "track_temp", "humidity", "pressure", "wind_speed", "wind_direction"]])
    columns = {**physics, "track_weather_sensitivity": track_constant("weather_sensitivity"), **{c: F.lit(v) for c, v in lap.items()}}
    return rows.withColumns(columns).select(
        "row_ord", "track", *[F.col(c).cast("double").alias(c) for c in WEATHER_FEATURES], "heuristic_impact"
    )


def union_aligned(frames: list[DataFrame], expected: list[str], keys: list[str] | None = None, fill: float = 0.0) -> DataFrame:
    """Align each frame to ``expected`` (absent columns become ``fill``, extras dropped), then stack by name."""
    keys = keys or []

    def align(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(
            *keys, *[(F.col(c).cast("double") if c in present else F.lit(fill).cast("double")).alias(c) for c in expected]
        )

    return reduce(lambda a, b: a.unionByName(b), [align(f) for f in frames])
