"""Weather features: per-track summaries, derived physics and heuristic impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.formulas import clamp
from pitwall.functions.tracks import track_constant


def _track_temp_filled(fill: float) -> F.Column:
    tt = F.col("track_temp")
    return F.when(tt.isNull() | (tt == 0), F.lit(fill)).otherwise(tt)


def session_weather_impact(weather: DataFrame, laps: DataFrame) -> DataFrame:
    """Per track in the timing table: temperature, track temperature and rain impact scores.

    Weather NULLs read as 0 and a zero track temperature counts as 25.  A
    track with no weather rows has zero parts and a NULL total.
    """
    agg = weather.groupBy("track").agg(
        F.avg(F.coalesce(F.col("air_temp"), F.lit(0.0))).alias("_air"),
        F.avg(_track_temp_filled(25.0)).alias("_tt"),
        F.max(F.coalesce(F.col("rain"), F.lit(0))).alias("_rain"),
    )
    j = laps.select("track").distinct().join(agg, "track", "left")
    has = F.col("_air").isNotNull()
    temp = F.when(has, 0.03 * (F.col("_air") - 25.0)).otherwise(0.0)
    track = F.when(has, 0.02 * (F.col("_tt") - 35.0)).otherwise(0.0)
    rain = F.when(has, 1.5 * F.col("_rain")).otherwise(0.0)
    return j.select(
        "track",
        temp.alias("temp_impact"),
        track.alias("track_temp_impact"),
        rain.cast("double").alias("rain_impact"),
        F.when(has, temp + track + rain).cast("double").alias("total_weather_impact"),
    )


# Conditions assumed for a track without weather observations.
NO_WEATHER = {
    "avg_track_temp": 35.0,
    "avg_air_temp": 25.0,
    "humidity_level": 50.0,
    "pressure_level": 1013.0,
    "track_temp_variance": 5.0,
    "temp_variance": 2.0,
}


def track_conditions(weather: DataFrame, laps: DataFrame) -> DataFrame:
    """Per track in the timing table: mean conditions and track-temperature variance, with defaults."""
    agg = weather.groupBy("track").agg(
        F.count("*").alias("_n"),
        F.avg(_track_temp_filled(30.0)).alias("avg_track_temp"),
        F.avg(F.coalesce(F.col("air_temp"), F.lit(25.0))).alias("avg_air_temp"),
        F.avg("humidity").alias("humidity_level"),
        F.avg("pressure").alias("pressure_level"),
        F.var_samp(_track_temp_filled(30.0)).alias("_var"),
    )
    j = laps.select("track").distinct().join(agg, "track", "left")
    has = F.col("_n").isNotNull()

    def pick(c, default):
        return F.when(has, F.col(c)).otherwise(F.lit(default))

    return j.select(
        "track",
        pick("avg_track_temp", NO_WEATHER["avg_track_temp"]).alias("avg_track_temp"),
        pick("avg_air_temp", NO_WEATHER["avg_air_temp"]).alias("avg_air_temp"),
        pick("humidity_level", NO_WEATHER["humidity_level"]).alias("humidity_level"),
        pick("pressure_level", NO_WEATHER["pressure_level"]).alias("pressure_level"),
        pick("_var", NO_WEATHER["track_temp_variance"]).alias("track_temp_variance"),
        pick("_var", NO_WEATHER["temp_variance"]).alias("temp_variance"),
    )


def weather_physics(air: F.Column, track_temp: F.Column, humidity: F.Column, pressure: F.Column, wind_speed, wind_dir):
    """Derived air density, heat index, dew point, temperature difference and wind effect."""
    e = 0.611 * F.exp(17.27 * air / (air + 237.3)) * humidity / 100.0
    density = clamp(100.0 * (pressure - e) / (287.05 * (air + 273.15)), 1.0, 1.3)
    heat = F.when(air < 27, air).otherwise(air + 0.05 * (humidity - 50.0))
    g = 17.27 * air / (237.7 + air) + F.ln(humidity / 100.0)
    dew = F.when(humidity > 0, 237.7 * g / (17.27 - g))
    wind = 0.08 * wind_speed * (1.0 + 0.5 * F.abs(F.sin(F.radians(wind_dir))))
    return {
        "temp_difference": track_temp - air,
        "air_density": density,
        "heat_index": heat,
        "dew_point": dew,
        "wind_effect": wind,
    }


def weather_enriched(weather: DataFrame) -> DataFrame:
    """Per weather row: the derived weather quantities."""
    z = F.lit(0.0)
    cols = weather_physics(
        F.coalesce(F.col("air_temp"), F.lit(25.0)),
        _track_temp_filled(30.0),
        F.coalesce(F.col("humidity"), z),
        F.coalesce(F.col("pressure"), z),
        F.coalesce(F.col("wind_speed"), z),
        F.coalesce(F.col("wind_direction").cast("double"), z),
    )
    return weather.select("row_ord", *[v.alias(k) for k, v in cols.items()])


def heuristic_weather_impact(air, humidity, wind, rain, sensitivity) -> F.Column:
    """Lap-time impact of weather when no model is available."""
    rain_term = F.when(rain > 0, 2.5 + 0.5 * rain).otherwise(0.0)
    return sensitivity * (0.08 * F.abs(air - 22.0) + rain_term + 0.02 * F.abs(humidity - 50.0) + 0.1 * wind)


def observed_impact() -> F.Column:
    """Heuristic impact of a raw weather row."""
    return heuristic_weather_impact(
        F.coalesce(F.col("air_temp"), F.lit(25.0)),
        F.coalesce(F.col("humidity"), F.lit(50.0)),
        F.coalesce(F.col("wind_speed"), F.lit(0.0)),
        F.coalesce(F.col("rain"), F.lit(0)).cast("double"),
        track_constant("weather_sensitivity"),
    )


def score_weather(weather: DataFrame) -> DataFrame:
    """Heuristic weather impact per weather observation."""
    return weather.select("row_ord", "track", observed_impact().alias("impact"), F.lit("heuristic").alias("source"))


def tire_temperature_expr(air, track_temp, laps, sensitivity) -> F.Column:
    est = track_temp + F.least(F.lit(20.0), 0.6 * laps) + 6.0 * sensitivity - 0.15 * F.greatest(
        F.lit(0.0), track_temp - air
    )
    return F.greatest(air, F.least(F.lit(110.0), est))
