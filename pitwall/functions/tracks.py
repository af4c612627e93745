"""The track dimension: fixed per-venue constants used by features and heuristics.

The constants are a handful of literals, so they are attached as ``CASE``
expressions over the ``track`` column: no join, no shuffle, no broadcast.
Some constants match the track name exactly (case sensitive); others match
when the lower-cased name contains the venue, first venue in listed order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Known venues, in matching order.
VENUES = ["barber", "cota", "indianapolis", "road_america", "sebring", "sonoma", "virginia"]

# Per venue: wear, overtaking, tire abrasiveness, strategy abrasiveness,
# length factor, fuel factor, weather sensitivity; "other" is the default.
TRACK_CONSTANTS = {
    "barber": (0.8, 0.6, 0.8, 0.8, 0.8, 0.8, 0.8),
    "cota": (0.6, 0.8, 0.5, 0.5, 1.2, 1.2, 0.65),
    "indianapolis": (0.5, 0.9, 0.6, 0.3, 1.0, 1.0, 0.5),
    "road_america": (0.7, 0.7, 0.5, 0.5, 1.2, 1.2, 0.9),
    "sebring": (0.9, 0.5, 0.8, 0.8, 1.0, 0.8, 0.85),
    "sonoma": (0.8, 0.4, 0.8, 0.8, 0.8, 0.8, 0.75),
    "virginia": (0.75, 0.6, 0.5, 0.5, 1.0, 1.0, 0.7),
    "other": (0.7, 0.5, 0.6, 0.3, 1.0, 0.8, 0.7),
}

# Constant name -> (position in the tuples above, how the name is matched).
FIELDS = {
    "track_wear_factor": (0, "exact"),
    "overtaking_factor": (1, "exact"),
    "tire_abrasiveness": (2, "contains"),
    "strategy_abrasiveness": (3, "contains"),
    "track_length_factor": (4, "contains"),
    "track_fuel_factor": (5, "contains"),
    "weather_sensitivity": (6, "exact"),
}

# Ideal racing conditions, the same at every venue.
IDEAL_CONDITIONS = {
    "air_temp": 22.0,
    "track_temp": 30.0,
    "humidity": 50.0,
    "pressure": 1013.0,
    "wind_speed": 2.0,
    "rain": 0.0,
}


def track_constant(name: str, track: Column | str = "track") -> Column:
    """One track constant as a ``CASE`` over the track name."""
    pos, how = FIELDS[name]
    t = F.col(track) if isinstance(track, str) else track
    key = F.lower(t) if how == "contains" else t
    expr = None
    for venue in VENUES:
        cond = key.contains(venue) if how == "contains" else (key == venue)
        value = F.lit(TRACK_CONSTANTS[venue][pos])
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit(TRACK_CONSTANTS["other"][pos])).cast("double")


def with_track_constants(df, names=None, track: str = "track"):
    """Add the named track constants (all by default) as columns."""
    names = list(FIELDS) if names is None else list(names)
    return df.withColumns({n: track_constant(n, track) for n in names})
