"""Per-car and per-track pace statistics from lap timing.

All of these are algebraic aggregates (counts, sums, regression moments)
computed with partial aggregation before the shuffle by car or track.  ``t``
is lap seconds from :func:`pitwall.operators.cleaning.prepared_laps`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.formulas import share
from pitwall.functions.tracks import track_constant
from pitwall.operators.cleaning import CAR, prepared_laps, result_position
from pitwall.operators.groups import attach_group_aggregates


def _fit_terms(y: str, x: str = "lap_number"):
    """Slope and r-squared of y on x with the degenerate cases made explicit."""
    slope = F.regr_slope(F.col(y), F.col(x))
    r2 = F.regr_r2(F.col(y), F.col(x))
    y_const = F.min(y) == F.max(y)
    return slope, r2, y_const


def tire_degradation(
    laps: DataFrame,
    min_laps: int = 8,
    window_laps: tuple[int, int] = (5, 15),
    min_window_laps: int = 5,
    min_r2: float = 0.4,
) -> DataFrame:
    """Per-car lap-time degradation slope, kept only when the fit is good enough.

    A car qualifies with at least ``min_laps`` rows of which at least
    ``min_window_laps`` are numbered within ``window_laps``; the slope is fitted
    over all its rows and replaced by 0 when r-squared is not above
    ``min_r2`` (or lap number or lap time is constant).  Other cars get NULL.
    """
    p = prepared_laps(laps)
    lo, hi = window_laps
    slope, r2, y_const = _fit_terms("t")
    agg = p.groupBy(*CAR).agg(
        F.count("*").alias("laps"),
        F.count_if(F.col("lap_number").between(lo, hi)).alias("_in_window"),
        slope.alias("_slope"),
        r2.alias("_r2"),
        y_const.alias("_y_const"),
    )
    qualifies = (F.col("laps") >= min_laps) & (F.col("_in_window") >= min_window_laps) & (F.col("laps") >= 5)
    good = F.col("_slope").isNotNull() & ~F.col("_y_const") & (F.coalesce(F.col("_r2"), F.lit(0.0)) > min_r2)
    rate = F.when(qualifies, F.when(good, F.col("_slope")).otherwise(F.lit(0.0)))
    return agg.select(*CAR, "laps", rate.cast("double").alias("tire_degradation_rate"))


def sector_degradation(laps: DataFrame, min_laps: int = 5) -> DataFrame:
    """Per-car least-squares slope of each sector time on lap number (no gate, no floor)."""
    p = prepared_laps(laps)
    agg = p.groupBy(*CAR).agg(
        F.count("*").alias("_n"),
        *[F.regr_slope(F.col(f"sector_{i}"), F.col("lap_number")).alias(f"_s{i}") for i in (1, 2, 3)],
    )
    return agg.select(
        *CAR,
        *[
            F.when(F.col("_n") >= min_laps, F.col(f"_s{i}")).cast("double").alias(f"s{i}_seconds_degradation")
            for i in (1, 2, 3)
        ],
    )


def car_performance(laps: DataFrame) -> DataFrame:
    """Per-car performance metrics: floored degradation slopes, consistency, speeds and best-lap timing."""
    return car_performance_with_laps(laps).drop("laps")


def car_performance_with_laps(laps: DataFrame) -> DataFrame:
    """:func:`car_performance` with the number of timing rows it rests on (``laps``)."""
    p = prepared_laps(laps)

    def floored_slope(y: str) -> F.Column:
        return F.greatest(F.coalesce(F.regr_slope(F.col(y), F.col("lap_number")), F.lit(0.0)), F.lit(0.0))

    agg = p.groupBy(*CAR).agg(
        F.count("*").alias("_n"),
        floored_slope("t").alias("_t_slope"),
        *[floored_slope(f"sector_{i}").alias(f"_s{i}_slope") for i in (1, 2, 3)],
        F.stddev_samp("t").alias("_sd"),
        F.avg(F.coalesce(F.col("top_speed"), F.lit(0.0))).alias("avg_top_speed"),
        F.avg(F.coalesce(F.col("kph"), F.lit(0.0))).alias("avg_kph"),
        share(F.col("lap_improvement") > 0).alias("lap_improvement_ratio"),
        F.min(F.struct("t", "lap_number")).getField("lap_number").alias("_best_lap"),
    )
    few = F.col("_n") < 3
    return agg.select(
        *CAR,
        F.when(few, 0.1).otherwise(F.col("_t_slope")).alias("tire_degradation_rate"),
        *[F.when(few, 0.05).otherwise(F.col(f"_s{i}_slope")).alias(f"sector_{i}_degradation") for i in (1, 2, 3)],
        F.when(F.col("_n") == 1, 0.5).otherwise(1.0 / (1.0 + F.col("_sd"))).alias("lap_time_consistency"),
        "avg_top_speed",
        "avg_kph",
        "lap_improvement_ratio",
        (F.col("_best_lap") / F.col("_n")).alias("best_lap_occurrence"),
        F.col("_n").alias("laps"),
    )


def car_statistics(p: DataFrame, min_fit_laps: int = 8, window_laps=(5, 15), min_window_laps: int = 5,
                   min_r2: float = 0.4, min_sector_laps: int = 5, min_age_laps: int = 5) -> DataFrame:
    """Per-car degradation fits and lap-time spread of prepared timing rows, one row per car.

    Same definitions as :func:`tire_degradation`, :func:`sector_degradation`
    and :func:`tire_age_consistency`; ``_age_ok`` says whether the car has
    enough rows for the tire-age terms.  All are partial aggregates.
    """
    t, x = F.col("t"), F.col("lap_number")
    lo, hi = window_laps
    agg = p.groupBy(*CAR).agg(
        F.count("*").alias("_n"),
        F.count_if(x.between(lo, hi)).alias("_in_window"),
        F.regr_slope(t, x).alias("_slope"),
        F.regr_r2(t, x).alias("_r2"),
        (F.min(t) == F.max(t)).alias("_y_const"),
        *[F.regr_slope(F.col(f"sector_{i}"), x).alias(f"_s{i}") for i in (1, 2, 3)],
        F.stddev_pop(t).alias("_sd_pop"),
    )
    n = F.col("_n")
    good = F.col("_slope").isNotNull() & ~F.col("_y_const") & (F.coalesce(F.col("_r2"), F.lit(0.0)) > min_r2)
    qualifies = (n >= min_fit_laps) & (F.col("_in_window") >= min_window_laps) & (n >= 5)
    return agg.select(
        *CAR,
        F.when(qualifies, F.when(good, F.col("_slope")).otherwise(F.lit(0.0))).cast("double").alias("tire_degradation_rate"),
        *[F.when(n >= min_sector_laps, F.col(f"_s{i}")).cast("double").alias(f"s{i}_seconds_degradation") for i in (1, 2, 3)],
        F.when(n >= min_age_laps, F.col("_sd_pop")).alias("performance_consistency"),
        (n >= min_age_laps).alias("_age_ok"),
    )


def tire_age_term(lap_number: F.Column) -> F.Column:
    """Nonlinear tire-age term ``0.5*ln(1 + lap_number)``."""
    return 0.5 * F.log1p(lap_number.cast("double"))


def tire_age_consistency(laps: DataFrame, min_laps: int = 5) -> DataFrame:
    """Per lap: the car's population spread of lap times and ``0.5*ln(1 + lap_number)``.

    Both are NULL for cars with fewer than ``min_laps`` rows.
    """
    p = prepared_laps(laps)
    p = attach_group_aggregates(p, CAR, F.count("*").alias("_n"), F.stddev_pop("t").alias("_sd"))
    enough = F.col("_n") >= min_laps
    return p.select(
        "row_ord",
        F.when(enough, F.col("_sd")).alias("performance_consistency"),
        F.when(enough, tire_age_term(F.col("lap_number"))).alias("tire_age_nonlinear"),
    )


def baseline_pace(laps: DataFrame, fraction: float = 0.4, min_fastest: int = 2) -> DataFrame:
    """Per-car baseline lap time: median of its fastest laps.

    With ``n`` rows: the mean when ``n < 3``, else the median of the
    ``max(min_fastest, floor(fraction*n))`` smallest lap times.  Laps are
    counted by whole seconds first, which tells the seconds that hold the
    middle laps, and then by exact time within those seconds.  So no lap time
    is sorted or moved, however many laps a car has.
    """
    p = (prepared_laps(laps) if "t" not in laps.columns else laps).select(*CAR, "t", F.floor("t").alias("_second"))
    car = Window.partitionBy(*CAR)
    fastest = F.greatest(F.lit(min_fastest), F.floor(F.col("_n") * fraction)).cast("bigint")
    seconds = (
        p.groupBy(*CAR, "_second")
        .agg(F.count("*").alias("_c"))
        .withColumns({"_n": F.sum("_c").over(car), "_upto": F.sum("_c").over(car.orderBy("_second"))})
        .withColumns({"_low": F.floor((fastest + 1) / 2), "_high": F.floor(fastest / 2) + 1})
    )
    # how many of the two middle laps are among those counted in a row
    middle = sum(F.col(m).between(F.col("_upto") - F.col("_c") + 1, F.col("_upto")).cast("int") for m in ("_low", "_high"))
    chosen = seconds.where((F.col("_n") < 3) | (middle > 0)).select(
        *[F.col(c).alias(f"_s_{c}") for c in [*CAR, "_second"]], "_n", "_low", "_high", (F.col("_upto") - F.col("_c")).alias("_before")
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in [*CAR, "_second"]])
    figures = ["_n", "_low", "_high", "_before"]
    times = p.join(chosen, same).groupBy(*CAR, "_second", *figures, "t").agg(F.count("*").alias("_c"))
    upto = F.col("_before") + F.sum("_c").over(Window.partitionBy(*CAR, "_second").orderBy("t"))
    weighed = times.withColumn("_upto", upto).withColumn("_w", F.when(F.col("_n") < 3, F.col("_c")).otherwise(middle))
    return weighed.where("_w > 0").groupBy(*CAR).agg((F.sum(F.col("t") * F.col("_w")) / F.sum("_w")).alias("baseline"))


def track_consistency(laps: DataFrame, min_times: int = 5, min_rated: int = 3) -> DataFrame:
    """Per-track lap-time mean, population spread and CV, plus a degradation summary.

    Lap times that do not parse are NULL here.  The degradation summary uses
    each row's car :func:`tire_degradation` rate (weighted by lap rows).
    """
    p = prepared_laps(laps, lap_time_default=None)
    rates = tire_degradation(laps).select(*CAR, "tire_degradation_rate")
    rated = p.join(rates, CAR, "left")
    rate = F.col("tire_degradation_rate")
    agg = rated.groupBy("track").agg(
        F.count("t").alias("_nt"),
        F.avg("t").alias("lap_time_mean"),
        F.stddev_pop("t").alias("lap_time_std"),
        F.count(rate).alias("_nr"),
        F.avg(rate).alias("_dm"),
        F.avg(F.when(rate.isNotNull(), F.when(rate > 0, 1.0).otherwise(0.0))).alias("_dp"),
    )
    enough = F.col("_nr") >= min_rated
    return agg.where(F.col("_nt") >= min_times).select(
        "track",
        "lap_time_mean",
        "lap_time_std",
        F.try_divide(F.col("lap_time_std"), F.nullif(F.col("lap_time_mean"), F.lit(0.0))).alias("lap_time_cv"),
        F.when(enough, F.col("_dm")).alias("degradation_mean"),
        F.when(enough, F.col("_dp")).alias("degradation_positive"),
    )


def cross_track_consistency(consistency: DataFrame, min_tracks: int = 2) -> DataFrame:
    """Spread of per-track lap-time means and the mean CV, over :func:`track_consistency` rows."""
    agg = consistency.agg(
        F.count("*").alias("tracks"),
        F.stddev_pop("lap_time_mean").alias("_sd"),
        F.avg("lap_time_cv").alias("_cv"),
    )
    enough = F.col("tracks") >= min_tracks
    return agg.select(
        "tracks",
        F.when(enough, F.col("_sd")).alias("lap_time_mean_std"),
        F.when(enough, F.col("_cv")).alias("lap_time_cv_mean"),
    )


def overtaking_potential(laps: DataFrame) -> DataFrame:
    """Per track: ``0.7*base + 0.3*f`` where f measures the spread of lap speeds."""
    kph = F.coalesce(F.col("kph"), F.lit(0.0))
    agg = laps.groupBy("track").agg(
        F.count("*").alias("_n"), F.avg(kph).alias("_m"), F.var_samp(kph).alias("_v")
    )
    f = (
        F.when(F.col("_n") == 1, F.lit(1.0))
        .when(F.col("_m") > 0, F.least(F.lit(1.0), 10.0 * F.col("_v") / (F.col("_m") + 1e-6)))
        .otherwise(F.lit(0.1))
    )
    return agg.select(
        "track", (0.7 * track_constant("overtaking_factor") + 0.3 * f).alias("overtaking_potential")
    )


def strategy_summary(results: DataFrame, laps: DataFrame, min_laps: int = 3) -> DataFrame:
    """Per-car strategy summary from its first result row and its laps.

    Cars with fewer than ``min_laps`` timing rows are left out (inner join).
    """
    first = (
        results.select(
            "track",
            F.coalesce(F.col("number"), F.lit(0)).cast("bigint").alias("number"),
            "row_ord",
            result_position().alias("position"),
        )
        .groupBy(*CAR)
        .agg(F.min(F.struct("row_ord", "position")).getField("position").alias("position"))
    )
    p = prepared_laps(laps)
    lap_agg = p.groupBy(*CAR).agg(
        F.count("*").alias("_n"), F.max("lap_number").alias("total_laps"), F.avg("t").alias("avg_lap_time")
    )
    rates = tire_degradation(laps).select(*CAR, F.col("tire_degradation_rate").alias("tire_degradation"))
    return (
        first.join(lap_agg.where(F.col("_n") >= min_laps), CAR, "inner")
        .join(rates, CAR, "left")
        .select(
            *CAR,
            "position",
            "total_laps",
            "avg_lap_time",
            "tire_degradation",
            (F.col("position") > 10).cast("int").alias("needs_strategy_change"),
            (F.col("position") <= 3).cast("int").alias("is_leading"),
            F.when(F.col("position") > 10, 0.3).otherwise(0.1).alias("strategy_risk"),
        )
    )
