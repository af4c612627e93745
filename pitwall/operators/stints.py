"""Sliding five-lap stints per car, their features, targets and driving style.

A stint starts at every timing row (cars ordered by lap number, then file
order) that has at least six rows after it, and covers that row and the
next four; the following up-to-five rows give the degradation targets.

Each car's rows are numbered over range partitions and cut into blocks of
``BLOCK`` consecutive rows.  Every block also receives the next nine rows of
its neighbour, so ordinary row frames over one block see a whole stint and
what follows it.  Work is linear in the rows, and no task holds more than a
block at a time, however many laps one car has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.formulas import clamp
from pitwall.functions.vehicles import canonical_vehicle_id
from pitwall.operators.cleaning import CAR, prepared_laps
from pitwall.operators.positions import group_position
from pitwall.operators.telemetry import VEHICLE_LAP, merge_partials, vehicle_lap_partials

STINT = ["track", "number", "start_row_ord"]
STINT_LENGTH = 5
MIN_FOLLOWING = 2


BLOCK = 512
NEEDED = ["row_ord", *CAR, "lap_number", "t", "top_speed", "kph", "lap_improvement", "flag_at_fl", "sector_1", "sector_2", "sector_3"]


def _frames(laps: DataFrame, figures: dict[str, Column], block: int = BLOCK, length: int = STINT_LENGTH) -> DataFrame:
    """Each stint's key and ``figures``, which are aggregates over :data:`STINT_ROWS` or :data:`NEXT_ROWS`.

    A block's last rows reach ``2 * length - 1`` rows into the next block, which
    copies them back; ``block`` is at least that long.
    """
    rows = group_position(prepared_laps(laps).select(*NEEDED), CAR, ["lap_number", "row_ord"], "_i")
    own = F.floor(F.col("_i") / block)
    borrowed = (F.col("_i") % block < 2 * length - 1) & (own > 0)
    rows = rows.withColumn("_own", own).withColumn(
        "_block", F.explode(F.when(borrowed, F.array(own, own - 1)).otherwise(F.array(own)))
    )
    framed = rows.withColumns({**figures, "_rows": F.count(F.lit(1)).over(_rows(0, length + MIN_FOLLOWING - 1))})
    return framed.where((F.col("_block") == F.col("_own")) & (F.col("_rows") == length + MIN_FOLLOWING)).select(
        "track", "number", F.col("row_ord").alias("start_row_ord"), *figures
    )


def _rows(first: int, last: int):
    return Window.partitionBy(*CAR, "_block").orderBy("_i").rowsBetween(first, last)


STINT_ROWS = (0, STINT_LENGTH - 1)
NEXT_ROWS = (STINT_LENGTH, 2 * STINT_LENGTH - 1)


def _feature_figures() -> dict[str, Column]:
    w = _rows(*STINT_ROWS)
    t, x = F.col("t"), F.col("lap_number")
    figures = {
        "_y_const": F.min(t).over(w) == F.max(t).over(w),
        "_slope": F.regr_slope(t, x).over(w),
        "_r2": F.regr_r2(t, x).over(w),
        "lap_time_variance": F.var_pop(t).over(w),
        "avg_top_speed": F.avg(F.coalesce(F.col("top_speed"), F.lit(0.0))).over(w),
        "avg_kph": F.avg(F.coalesce(F.col("kph"), F.lit(0.0))).over(w),
        "lap_improvement_ratio": F.avg(F.when(F.col("lap_improvement") > 0, 1.0).otherwise(0.0)).over(w),
        "caution_flag_ratio": F.avg(F.when(F.col("flag_at_fl").rlike("FCY|SC"), 1.0).otherwise(0.0)).over(w),
        "cumulative_laps": F.max(x).over(w),
    }
    for i in (1, 2, 3):
        sector = F.col(f"sector_{i}")
        figures |= {f"_zero{i}": F.max(F.abs(sector)).over(w) == 0, f"_sl{i}": F.regr_slope(sector, x).over(w)}
    return figures


FEATURE_COLUMNS = [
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
]


def _feature_columns() -> list[F.Column]:
    var = F.col("lap_time_variance")
    return [
        F.greatest(F.coalesce(F.col("_slope"), F.lit(0.0)), F.lit(0.0)).alias("lap_time_degradation_slope"),
        F.when(F.col("_y_const"), 0.0).otherwise(F.coalesce(F.col("_r2"), F.lit(0.0))).alias("lap_time_consistency"),
        *[
            F.when(F.col(f"_zero{i}"), 0.03)
            .otherwise(F.greatest(F.coalesce(F.col(f"_sl{i}"), F.lit(0.0)), F.lit(0.0)))
            .alias(f"sector_{i}_degradation_slope")
            for i in (1, 2, 3)
        ],
        F.col("avg_top_speed"),
        F.col("avg_kph"),
        F.col("lap_improvement_ratio"),
        F.col("caution_flag_ratio"),
        var,
        (1.0 / (1.0 + var)).alias("performance_consistency"),
        F.lit(STINT_LENGTH).cast("int").alias("stint_length"),
        F.col("cumulative_laps"),
    ]


def _target_figures() -> dict[str, Column]:
    now, later = _rows(*STINT_ROWS), _rows(*NEXT_ROWS)
    figures = {"_m": F.count(F.lit(1)).over(later), "_ct": F.avg("t").over(now), "_xt": F.avg("t").over(later)}
    for i in (1, 2, 3):
        sector = F.nullif(F.col(f"sector_{i}"), F.lit(0.0))
        figures |= {f"_c{i}": F.avg(sector).over(now), f"_x{i}": F.avg(sector).over(later)}
    return figures


def _lap_figures() -> dict[str, Column]:
    """The distinct laps a stint covers: at most five."""
    return {"laps": F.collect_set("lap_number").over(_rows(*STINT_ROWS))}


TARGET_COLUMNS = ["degradation_s1", "degradation_s2", "degradation_s3", "grip_loss_rate"]


def _target_columns() -> list[F.Column]:
    m = F.col("_m")
    cols = []
    for i in (1, 2, 3):
        c_mean, n_mean = F.col(f"_c{i}"), F.col(f"_x{i}")
        ok = c_mean.isNotNull() & n_mean.isNotNull() & (c_mean > 0)
        cols.append(F.when(ok, clamp((n_mean - c_mean) / m, 0.001, 0.5)).otherwise(0.03).alias(f"degradation_s{i}"))
    c_t, n_t = F.col("_ct"), F.col("_xt")
    grip = F.when((c_t > 0) & (n_t > 0), clamp((n_t - c_t) / m, 0.001, 1.0)).otherwise(0.05)
    return cols + [grip.alias("grip_loss_rate")]


def stint_features(laps: DataFrame) -> DataFrame:
    """Per stint: degradation slopes, fit quality, speeds, improvement and caution shares."""
    return _frames(laps, _feature_figures()).select(*STINT, *_feature_columns())


def stint_targets(laps: DataFrame) -> DataFrame:
    """Per stint: change of mean sector and lap times over the following up-to-five rows, per row."""
    return _frames(laps, _target_figures()).select(*STINT, *_target_columns())


def stint_table(laps: DataFrame) -> DataFrame:
    """Per stint in one pass: its features, its targets and the distinct laps it covers (``laps``)."""
    framed = _frames(laps, _feature_figures() | _target_figures() | _lap_figures())
    return framed.select(*STINT, *_feature_columns(), *_target_columns(), "laps")


# Figures used when no sample of the stint's laps is found; a single sample has no spread of speed either.
DEFAULT_STYLE = {
    "estimated_lateral_force": 0.5,
    "estimated_braking_force": 0.3,
    "gear_usage_efficiency": 0.7,
    "driving_aggressiveness": 0.6,
}


def stint_driving_style(laps: DataFrame, telemetry: DataFrame, stint_laps: DataFrame | None = None) -> DataFrame:
    """Per stint: driving style from the car's exact-id samples on the stint's laps.

    Telemetry is first reduced to per-lap counts, sums and sums of squares;
    each stint's distinct lap numbers are exploded and joined to those
    partials, so every sample counts once per stint without re-scanning
    telemetry.  ``stint_laps`` (the stint key and its ``laps``, as in
    :func:`stint_table`) can be passed when already computed.
    """
    if stint_laps is None:
        stint_laps = _frames(laps, _lap_figures())
    stints = stint_laps.select(*STINT, F.explode("laps").alias("lap"))
    stints = stints.withColumn("vehicle_id", canonical_vehicle_id("number"))
    figures = ["n", "sum_abs_y0", "n_brake", "n_gear_mid", "sum_s0", "dev_s0"]
    parts = merge_partials(vehicle_lap_partials(telemetry).select(*VEHICLE_LAP, *figures), VEHICLE_LAP)
    j = stints.join(parts, ["track", "vehicle_id", "lap"], "left")
    n = F.col("n")
    # squared deviations from the stint's mean speed: those inside each lap and those of the laps' means
    between = F.sum(F.col("sum_s0") * F.col("sum_s0") / n) - F.sum("sum_s0") * F.sum("sum_s0") / F.sum(n)
    agg = j.groupBy(*STINT).agg(
        F.sum("sum_abs_y0").alias("ay"),
        F.sum("n_brake").alias("nb"),
        F.sum("n_gear_mid").alias("ng"),
        (F.sum("dev_s0") + F.greatest(between, F.lit(0.0))).alias("dev"),
        F.sum("n").alias("n"),
    )
    has = n > 0
    shares = {"estimated_lateral_force": "ay", "estimated_braking_force": "nb", "gear_usage_efficiency": "ng"}
    return agg.select(
        *STINT,
        *[F.when(has, F.col(c) / n).otherwise(DEFAULT_STYLE[name]).alias(name) for name, c in shares.items()],
        F.when(n >= 2, F.least(F.lit(1.0), F.col("dev") / (n - 1) / 500.0))
        .otherwise(DEFAULT_STYLE["driving_aggressiveness"])
        .alias("driving_aggressiveness"),
    )
