"""Cleaning of the four raw race tables and the keys that tie them together.

Every operator keeps one output row per kept input row (repeated lines are
separate rows) and is keyed by ``row_ord``.  Per-car and per-track
statistics are aggregated first and joined back, and file-order positions
are numbered over range partitions, so no operator holds a whole car or
track in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.durations import (
    NULL_TOKENS,
    duration_seconds,
    gap_seconds,
    is_missing_text,
    strip_ws,
)
from pitwall.functions.timestamps import (
    WEATHER_TEXT_FORMATS,
    add_seconds,
    from_epoch_seconds,
    parse_iso_utc,
    parse_weather_text,
    time_of_day_seconds,
)
from pitwall.functions.vehicles import canonical_vehicle_id, vehicle_number
from pitwall.operators.groups import attach_group_aggregates
from pitwall.operators.positions import group_position

CAR = ["track", "number"]


# ---------------------------------------------------------------- laps


def car_number(df: DataFrame) -> Column:
    """Car number of a timing row: ``number``, else ``driver_number``, else 0."""
    return F.coalesce(F.col("number"), F.col("driver_number"), F.lit(0)).cast("bigint")


def sector_seconds(i: int) -> Column:
    """Sector ``i`` seconds: parsed from the ``s<i>`` text, else the supplied number, NULL as 0."""
    text = F.col(f"s{i}")
    supplied = F.coalesce(F.col(f"s{i}_seconds"), F.lit(0.0))
    return F.when(is_missing_text(text), supplied).otherwise(duration_seconds(text, 0.0))


def prepared_laps(laps: DataFrame, lap_time_default: float | None = 0.0) -> DataFrame:
    """Timing rows with resolved car key, ``t`` (lap seconds) and sector seconds.

    ``number`` is number, else driver_number, else 0; ``lap_number`` NULL is 0.
    Extra raw columns pass through for later features.
    """
    return laps.withColumns(
        {
            "number": car_number(laps),
            "raw_lap_number": F.col("lap_number").cast("bigint"),
            "lap_number": F.coalesce(F.col("lap_number"), F.lit(0)).cast("bigint"),
            "t": duration_seconds("lap_time", lap_time_default),
            "sector_1": sector_seconds(1),
            "sector_2": sector_seconds(2),
            "sector_3": sector_seconds(3),
        }
    )


def clean_laps(laps: DataFrame) -> DataFrame:
    """Clean timing rows and add pace drop and car consistency.

    ``performance_drop`` = lap seconds minus the car's fastest lap;
    ``consistency`` = the car's sample standard deviation of lap seconds
    (0 for a single lap).  Both are partial aggregates per car joined back.
    """
    p = prepared_laps(laps)
    p = attach_group_aggregates(p, CAR, F.min("t").alias("_best"), F.stddev_samp("t").alias("_sd"))
    return p.select(
        "row_ord",
        "track",
        "number",
        "lap_number",
        F.col("t").alias("lap_time_seconds"),
        F.coalesce(F.col("kph"), F.lit(0.0)).alias("kph"),
        F.coalesce(F.col("top_speed"), F.lit(0.0)).alias("top_speed"),
        (F.col("t") - F.col("_best")).alias("performance_drop"),
        F.coalesce(F.col("_sd"), F.lit(0.0)).alias("consistency"),
    )


def parse_duration_columns(laps: DataFrame) -> DataFrame:
    """Duration texts of the timing table in seconds (bad text gives 0)."""
    return laps.select(
        "row_ord",
        duration_seconds("lap_time").alias("lap_time_seconds"),
        sector_seconds(1).alias("s1_seconds"),
        sector_seconds(2).alias("s2_seconds"),
        sector_seconds(3).alias("s3_seconds"),
        duration_seconds("pit_time").alias("pit_time_seconds"),
        duration_seconds("elapsed").alias("elapsed_seconds"),
    )


def keyed_laps(laps: DataFrame, *columns: str) -> DataFrame:
    """Car and lap keys for every timing row, with the named raw columns.

    Per track the car key column is ``number`` when any row of the track has
    it, else ``driver_number`` (missing values become 0).  A NULL
    ``lap_number`` becomes the row's 1-based position among its car's rows in
    file order.
    """
    has_number = laps.groupBy("track").agg(F.max(F.col("number").isNotNull().cast("int")).alias("_has_number"))
    rows = laps.select("row_ord", "track", "number", "driver_number", "lap_number", *columns)
    keyed = rows.join(has_number, "track", "left").withColumn(
        "number",
        F.coalesce(F.when(F.col("_has_number") == 1, F.col("number")).otherwise(F.col("driver_number")), F.lit(0)).cast(
            "bigint"
        ),
    )
    return group_position(keyed, CAR, "row_ord", "_pos").select(
        "row_ord",
        "track",
        "number",
        F.coalesce(F.col("lap_number"), F.col("_pos") + 1).cast("bigint").alias("lap_number"),
        *columns,
    )


def resolve_lap_keys(laps: DataFrame) -> DataFrame:
    """Car and lap keys for every timing row (see :func:`keyed_laps`)."""
    return keyed_laps(laps)


# ---------------------------------------------------------------- results


def result_position(c: str = "position") -> Column:
    """Finishing position read as an integer; unreadable (NULL, empty, DQ, NC) gives 999."""
    s = strip_ws(F.col(c))
    return F.coalesce(F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("bigint")), F.lit(999)).cast("bigint")


def clean_results(results: DataFrame) -> DataFrame:
    """Clean classification rows: numeric position, durations and gaps in seconds, known status."""
    status = strip_ws(F.col("status"))
    return results.select(
        "row_ord",
        "track",
        result_position().alias("position"),
        F.coalesce(F.col("number"), F.lit(0)).cast("bigint").alias("number"),
        F.coalesce(F.col("laps"), F.lit(0)).cast("bigint").alias("laps"),
        F.when(status.isNull() | (status == ""), F.lit("Unknown")).otherwise(status).alias("status"),
        duration_seconds("total_time").alias("total_time_seconds"),
        duration_seconds("fl_time").alias("fl_time_seconds"),
        gap_seconds("gap_first").alias("gap_first_seconds"),
        gap_seconds("gap_previous").alias("gap_previous_seconds"),
        F.coalesce(F.col("fl_lapnum"), F.lit(0)).cast("bigint").alias("fl_lapnum"),
        F.coalesce(F.col("fl_kph"), F.lit(0.0)).alias("fl_kph"),
    )


def parse_gap_columns(results: DataFrame) -> DataFrame:
    return results.select(
        "row_ord",
        gap_seconds("gap_first").alias("gap_first_seconds"),
        gap_seconds("gap_previous").alias("gap_previous_seconds"),
    )


NORMALIZED_RESULT_COLUMNS = [
    "position",
    "status",
    "vehicle",
    "ecm_country_id",
    "driver_extra_3",
    "driver_extra_4",
    "driver_extra_5",
]


def normalize_text(c: Column | str) -> Column:
    """Trim white space; empty values and whole null tokens become NULL."""
    s = strip_ws(F.col(c) if isinstance(c, str) else c)
    return F.when((s == "") | s.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(s)


def normalize_table(df: DataFrame, columns=None, keys=("row_ord", "track")) -> DataFrame:
    """Normalize text columns: trimmed, with empty values and null tokens made NULL."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in keys]
    return df.select(*keys, *[normalize_text(c).alias(c) for c in columns])


def normalize_column_name(name: str) -> str:
    """Lower snake case: strip a BOM, runs of non-alphanumerics become one ``_``, trim ``_``."""
    import re

    s = name.lstrip("﻿").strip()
    s = re.sub(r"[^0-9A-Za-z]+", "_", s).strip("_")
    return s.lower()


def normalize_column_names(names: list[str]) -> list[str]:
    """Normalize names and suffix duplicates ``_1``, ``_2`` in order."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        c = normalize_column_name(n)
        if c in seen:
            seen[c] += 1
            out.append(f"{c}_{seen[c]}")
        else:
            seen[c] = 0
            out.append(c)
    return out


# ---------------------------------------------------------------- telemetry


def clean_telemetry(telemetry: DataFrame) -> DataFrame:
    """Parse sample timestamps (UTC wall clock), drop bad ones, fill sensors, add total acceleration."""
    ts = parse_iso_utc("timestamp")
    return (
        telemetry.withColumn("ts", ts)
        .where(F.col("ts").isNotNull())
        .select(
            "row_ord",
            "track",
            "ts",
            "vehicle_id",
            F.coalesce(F.col("lap"), F.lit(0)).cast("bigint").alias("lap"),
            F.coalesce(F.col("gear"), F.lit(0)).cast("bigint").alias("gear"),
            F.coalesce(F.col("speed"), F.lit(0.0)).alias("speed"),
            F.coalesce(F.col("accx_can"), F.lit(0.0)).alias("accx_can"),
            F.coalesce(F.col("accy_can"), F.lit(0.0)).alias("accy_can"),
        )
        .withColumn("total_acceleration", F.hypot("accx_can", "accy_can"))
    )


def vehicle_crosswalk(telemetry: DataFrame) -> DataFrame:
    """Distinct (track, vehicle_id) with the parsed car number and canonical id."""
    ids = telemetry.where(F.col("vehicle_id").isNotNull()).select("track", "vehicle_id").distinct()
    return ids.withColumn("number", vehicle_number("vehicle_id")).withColumns(
        {
            "canonical_id": canonical_vehicle_id("number"),
        }
    ).withColumn("is_exact", F.col("vehicle_id") == F.col("canonical_id"))


# ---------------------------------------------------------------- weather

WEATHER_ANCHOR = "2024-01-01 00:00:00"


def clean_weather(weather: DataFrame, anchor: str = WEATHER_ANCHOR, spacing_seconds: int = 60) -> DataFrame:
    """One timestamp per observation, with the time source chosen per track.

    Epoch seconds when any row of the track has them; else the first text
    format any row of the track matches; else rows ``spacing_seconds`` apart
    from ``anchor`` in file order.  Rows without a value in the chosen source
    are dropped.  Missing air temperature becomes 25, missing or zero track
    temperature 30.
    """
    cand = weather.withColumns(
        {
            "_epoch": from_epoch_seconds("time_utc_seconds"),
            **{f"_{f}": parse_weather_text("time_utc_str", f) for f in WEATHER_TEXT_FORMATS},
        }
    )
    flags = cand.groupBy("track").agg(
        F.max(F.col("time_utc_seconds").isNotNull().cast("int")).alias("_has_epoch"),
        *[F.max(F.col(f"_{f}").isNotNull().cast("int")).alias(f"_has_{f}") for f in WEATHER_TEXT_FORMATS],
    )
    src = F.when(F.col("_has_epoch") == 1, F.lit("epoch"))
    for f in WEATHER_TEXT_FORMATS:
        src = src.when(F.col(f"_has_{f}") == 1, F.lit(f))
    flags = flags.select("track", src.otherwise(F.lit("position")).alias("_source"))
    joined = cand.join(flags, "track", "left")
    # only tracks without any time source need file-order positions
    timed = joined.where(F.col("_source") != "position").withColumn("_pos", F.lit(None).cast("bigint"))
    positioned = group_position(joined.where(F.col("_source") == "position"), ["track"], "row_ord", "_pos")
    joined = timed.unionByName(positioned)
    by_position = add_seconds(F.lit(anchor).cast("timestamp_ntz"), F.col("_pos") * float(spacing_seconds))
    ts = F.when(F.col("_source") == "epoch", F.col("_epoch"))
    for f in WEATHER_TEXT_FORMATS:
        ts = ts.when(F.col("_source") == f, F.col(f"_{f}"))
    ts = ts.otherwise(by_position)
    track_temp = F.col("track_temp")
    return (
        joined.withColumn("ts", ts)
        .where(F.col("ts").isNotNull())
        .select(
            "row_ord",
            "track",
            "ts",
            F.coalesce(F.col("air_temp"), F.lit(25.0)).alias("air_temp"),
            F.when(track_temp.isNull() | (track_temp == 0), F.lit(30.0)).otherwise(track_temp).alias("track_temp"),
            "humidity",
            "pressure",
            "wind_speed",
            F.col("wind_direction").cast("bigint").alias("wind_direction"),
            F.col("rain").cast("bigint").alias("rain"),
        )
    )


# ---------------------------------------------------------------- lap timestamps

RACE_START_LOCAL_SECONDS = 14 * 3600
POSITION_SPACING_SECONDS = 120


def lap_timestamps(laps: DataFrame, calendar: DataFrame, clean_weather_df: DataFrame) -> DataFrame:
    """UTC crossing time of each timing row.

    Per track the source is ``hour`` (local time of day on the race date)
    when any row has it, else ``elapsed`` seconds after 14:00 local, else
    14:00 plus 120 s per row in file order.  UTC = local - offset.  Tracks
    missing from the calendar use their first weather date and offset 0.
    Rows without a usable value in the chosen source are dropped.
    """
    sources = laps.groupBy("track").agg(
        F.max((~is_missing_text("hour")).cast("int")).alias("_has_hour"),
        F.max((~is_missing_text("elapsed")).cast("int")).alias("_has_elapsed"),
    )
    first_weather = clean_weather_df.groupBy("track").agg(F.to_date(F.min("ts")).alias("_weather_date"))
    cal = calendar.select(
        "track", F.col("race_date").alias("_race_date"), F.col("utc_offset_minutes").alias("_offset")
    )
    dates = (
        sources.join(cal, "track", "left")
        .join(first_weather, "track", "left")
        .select(
            "track",
            "_has_hour",
            "_has_elapsed",
            F.coalesce(F.col("_race_date"), F.col("_weather_date")).alias("_date"),
            F.when(F.col("_race_date").isNotNull(), F.col("_offset")).otherwise(F.lit(0)).alias("_offset"),
        )
    )
    day = F.col("_date").cast("timestamp_ntz")
    local = (
        F.when(F.col("_has_hour") == 1, add_seconds(day, time_of_day_seconds("hour")))
        .when(
            F.col("_has_elapsed") == 1,
            add_seconds(day, F.lit(float(RACE_START_LOCAL_SECONDS)) + duration_seconds("elapsed", None)),
        )
        .otherwise(
            add_seconds(day, F.lit(float(RACE_START_LOCAL_SECONDS)) + F.col("_pos") * float(POSITION_SPACING_SECONDS))
        )
    )
    utc = F.timestamp_add("MINUTE", -F.col("_offset").cast("bigint"), local)
    dated = laps.select("row_ord", "track", "hour", "elapsed").join(dates, "track", "left")
    # only tracks with neither clock column need file-order positions
    by_clock = F.coalesce((F.col("_has_hour") == 1) | (F.col("_has_elapsed") == 1), F.lit(False))
    timed = dated.where(by_clock).withColumn("_pos", F.lit(None).cast("bigint"))
    positioned = group_position(dated.where(~by_clock), ["track"], "row_ord", "_pos")
    return (
        timed.unionByName(positioned)
        .select("row_ord", "track", utc.alias("lap_ts_utc"))
        .where(F.col("lap_ts_utc").isNotNull())
    )
