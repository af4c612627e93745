"""Race classification features: competitive position, pit patterns, strategy labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.durations import gap_seconds, strip_ws
from pitwall.functions.tracks import FIELDS, track_constant
from pitwall.operators.cleaning import CAR, car_number, result_position
from pitwall.operators.pace import car_performance


def competitive_position(results: DataFrame) -> DataFrame:
    """Per result row: normalized position, gaps, fastest-lap timing and position bands.

    ``total_competitors`` counts the track's result rows with a partial
    aggregate joined back, so no window holds a whole track.
    """
    counts = results.groupBy("track").agg(F.count("*").alias("total_competitors"))
    pos = result_position()
    laps = F.col("laps")
    return (
        results.join(counts, "track", "left")
        .withColumn("_pos", pos)
        .select(
            "row_ord",
            F.col("total_competitors").cast("bigint").alias("total_competitors"),
            (F.col("_pos") / F.col("total_competitors")).alias("position_normalized"),
            gap_seconds("gap_first").alias("gap_to_leader_seconds"),
            gap_seconds("gap_previous").alias("gap_to_next_seconds"),
            F.when(laps.isNull() | (laps == 0), 0.5)
            .otherwise(F.coalesce(F.col("fl_lapnum"), F.lit(0)) / laps)
            .alias("fastest_lap_timing"),
            F.coalesce(F.col("fl_kph"), F.lit(0.0)).alias("fastest_lap_speed"),
            (F.col("_pos") == 1).cast("int").alias("is_race_leader"),
            (F.col("_pos") <= 5).cast("int").alias("is_top_5"),
            F.col("_pos").between(6, 15).cast("int").alias("is_midfield"),
        )
    )


def car_lap_patterns(laps: DataFrame) -> DataFrame:
    """Per car: timing rows, pit stops (non-empty pit text) and caution share."""
    stop = strip_ws(F.col("pit_time"))
    return laps.withColumn("number", car_number(laps)).groupBy(*CAR).agg(
        F.count("*").alias("lap_rows"),
        F.count_if(stop.isNotNull() & (stop != "")).alias("stops"),
        F.avg(F.when(F.col("flag_at_fl").rlike("FCY|SC"), 1.0).otherwise(0.0)).alias("caution"),
    )


def pit_patterns(results: DataFrame, laps: DataFrame, full_race_laps: int = 50) -> DataFrame:
    """Per result row: race length factor, stint length ratio from pit stops, caution share."""
    pats = car_lap_patterns(laps)
    r = results.select("row_ord", "track", F.coalesce(F.col("number"), F.lit(0)).cast("bigint").alias("number"), "laps")
    j = r.join(pats, CAR, "left")
    has_laps = F.col("laps").isNotNull() & (F.col("laps") > 0)
    return j.select(
        "row_ord",
        F.when(has_laps, F.least(F.lit(1.0), F.col("laps") / float(full_race_laps))).otherwise(0.5).alias(
            "race_duration_factor"
        ),
        F.when(has_laps, 1.0 / (F.coalesce(F.col("stops"), F.lit(0)) + 1.0)).otherwise(0.3).alias("stint_length_ratio"),
        F.when(has_laps, F.coalesce(F.col("caution"), F.lit(0.0))).otherwise(0.1).alias("caution_flag_ratio"),
    )


STRATEGIES = ["early", "late", "middle", "overcut", "undercut"]


def strategy_rule(d, p, g, lead, c, a):
    """Rule-based optimal pit strategy; the first matching branch wins."""
    score = (
        F.when(d > 0.15, 2).when(d > 0.08, 1).otherwise(0)
        + F.when(a > 0.7, 1).otherwise(0)
        + F.when(p <= 0.1, -2).when(p >= 0.7, 2).otherwise(0)
        + F.when(lead > 30, 1).otherwise(0)
    )
    return (
        F.when(c > 0.2, "middle")
        .when((g > 0) & (g < 5) & (p <= 0.3), F.when(d > 0.1, "undercut").otherwise("overcut"))
        .when(score >= 3, "early")
        .when(score <= -2, "late")
        .otherwise("middle")
    )


def strategy_label(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Per result row whose car has timing rows: the rule-based optimal pit strategy."""
    perf = car_performance(laps).select(*CAR, F.col("tire_degradation_rate").alias("_d"))
    comp = competitive_position(results)
    pats = pit_patterns(results, laps)
    r = results.select("row_ord", "track", F.coalesce(F.col("number"), F.lit(0)).cast("bigint").alias("number"))
    j = r.join(perf, CAR, "inner").join(comp, "row_ord").join(pats, "row_ord")
    label = strategy_rule(
        F.col("_d"),
        F.col("position_normalized"),
        F.col("gap_to_next_seconds"),
        F.col("gap_to_leader_seconds"),
        F.col("caution_flag_ratio"),
        track_constant("strategy_abrasiveness"),
    )
    return j.select("row_ord", "track", "number", label.alias("strategy"))


def all_tracks(*frames: DataFrame) -> DataFrame:
    """Distinct track names over several tables (partial distinct per table, then one union)."""
    out = None
    for f in frames:
        d = f.select("track").distinct()
        out = d if out is None else out.unionByName(d)
    return out.distinct()


def track_profile(*frames: DataFrame) -> DataFrame:
    """Track constants for every distinct track of the given tables."""
    return all_tracks(*frames).select("track", *[track_constant(n).alias(n) for n in FIELDS])


def eligible_tracks(laps, results, telemetry, weather) -> DataFrame:
    """Per track in the timing table: which models have enough raw rows to train."""

    def counts(df, name):
        return df.groupBy("track").agg(F.count("*").alias(name))

    j = (
        counts(laps, "_l")
        .join(counts(results, "_r"), "track", "left")
        .join(counts(telemetry, "_t"), "track", "left")
        .join(counts(weather, "_w"), "track", "left")
        .fillna(0, ["_r", "_t", "_w"])
    )
    return j.select(
        "track",
        (F.col("_l") >= 3).alias("tire"),
        ((F.col("_l") >= 3) & (F.col("_t") >= 5)).alias("fuel"),
        ((F.col("_l") >= 3) & (F.col("_r") >= 1)).alias("strategy"),
        ((F.col("_l") >= 5) & (F.col("_w") >= 3)).alias("weather"),
    )
