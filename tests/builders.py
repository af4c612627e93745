"""Small raw-table builders for unit tests (rows are made up for the tests)."""

from __future__ import annotations

LAP_COLS = [
    ("row_ord", "bigint"),
    ("track", "string"),
    ("number", "bigint"),
    ("driver_number", "bigint"),
    ("lap_number", "bigint"),
    ("lap_time", "string"),
    ("s1", "string"),
    ("s2", "string"),
    ("s3", "string"),
    ("s1_seconds", "double"),
    ("s2_seconds", "double"),
    ("s3_seconds", "double"),
    ("kph", "double"),
    ("top_speed", "double"),
    ("lap_improvement", "double"),
    ("flag_at_fl", "string"),
    ("pit_time", "string"),
    ("hour", "string"),
    ("elapsed", "string"),
]
TEL_COLS = [
    ("row_ord", "bigint"),
    ("track", "string"),
    ("timestamp", "string"),
    ("vehicle_id", "string"),
    ("lap", "bigint"),
    ("gear", "bigint"),
    ("accx_can", "double"),
    ("accy_can", "double"),
    ("speed", "double"),
]
WEATHER_COLS = [
    ("row_ord", "bigint"),
    ("track", "string"),
    ("time_utc_seconds", "bigint"),
    ("time_utc_str", "string"),
    ("air_temp", "double"),
    ("track_temp", "double"),
    ("humidity", "double"),
    ("pressure", "double"),
    ("wind_speed", "double"),
    ("wind_direction", "bigint"),
    ("rain", "bigint"),
]
CAL_COLS = [("track", "string"), ("race_date", "date"), ("utc_offset_minutes", "int"), ("fuel_capacity_litres", "double")]


def _frame(spark, cols, rows):
    names = [c for c, _ in cols]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"`{c}` {t}" for c, t in cols))


def laps(spark, rows):
    return _frame(spark, LAP_COLS, rows)


def telemetry(spark, rows):
    return _frame(spark, TEL_COLS, rows)


def weather(spark, rows):
    return _frame(spark, WEATHER_COLS, rows)


def calendar(spark, rows):
    return _frame(spark, CAL_COLS, rows)


def lap_rows(track, number, times, start_ord=1, **extra):
    """Timing rows of one car: lap i has lap time ``times[i-1]`` seconds, written M:SS.mmm."""
    out = []
    for i, t in enumerate(times, 1):
        m, s = divmod(t, 60)
        out.append({"row_ord": start_ord + i - 1, "track": track, "number": number, "lap_number": i,
                    "lap_time": f"{int(m)}:{s:06.3f}", **extra})
    return out
