"""Race reports: lap charts, pit windows, car rankings and stop plans.

Timing rows are first reduced to one row per car and lap with partial
aggregates; windows only ever order those rows, so a task holds the laps of
one car or the cars of one lap, never the raw rows of a track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_seconds, strip_ws
from pitwall.functions.vehicles import canonical_vehicle_id
from pitwall.operators.cleaning import CAR, keyed_laps
from pitwall.operators.groups import attach_group_aggregates
from pitwall.operators.pace import car_performance, car_performance_with_laps
from pitwall.operators.positions import group_position

# Seconds of tire wear per lap of a car without stints.
DEFAULT_WEAR = 0.09


def driver_consistency_ranking(laps: DataFrame, min_laps: int = 3) -> DataFrame:
    """Cars of each track ranked by steady lap times and low tire degradation, both weighing the same.

    Equal cars share the better rank.  Cars with fewer than ``min_laps`` rows
    keep their row without ranks, as their figures are defaults.
    """
    cars = car_performance_with_laps(laps).select(*CAR, "laps", "lap_time_consistency", "tire_degradation_rate")
    ranked = F.col("laps") >= min_laps
    peers = Window.partitionBy("track", ranked)

    def rank(order: F.Column) -> F.Column:
        return F.when(ranked, F.rank().over(peers.orderBy(order))).cast("bigint")

    return cars.withColumns(
        {
            "consistency_rank": rank(F.round("lap_time_consistency", 6).desc()),
            "degradation_rank": rank(F.round("tire_degradation_rate", 6).asc()),
        }
    ).withColumn("overall_rank", rank(F.col("consistency_rank") + F.col("degradation_rank")))


def race_lap_chart(laps: DataFrame) -> DataFrame:
    """Each car's running position, gaps and places gained at the end of every lap.

    Rows without a lap or elapsed time cannot be placed; of a car's rows for
    one lap the last in the file counts, as re-sent lines correct earlier ones.
    """
    rows = keyed_laps(laps, "elapsed").withColumn("e", duration_seconds("elapsed"))
    rows = rows.where((F.col("lap_number") >= 1) & (F.col("e") > 0))
    crossings = rows.groupBy(*CAR, "lap_number").agg(F.max_by("e", "row_ord").alias("elapsed_seconds"))
    order = Window.partitionBy("track", "lap_number").orderBy("elapsed_seconds", "number")
    e = F.col("elapsed_seconds")
    placed = crossings.withColumns(
        {
            "position": F.row_number().over(order).cast("bigint"),
            "gap_leader_seconds": e - F.first(e).over(order),
            "gap_ahead_seconds": e - F.lag(e).over(order),
        }
    )
    before = F.lag("position").over(Window.partitionBy(*CAR).orderBy("lap_number"))
    return placed.withColumn("places_gained", before - F.col("position"))


def stint_pit_windows(laps: DataFrame) -> DataFrame:
    """Each car's laps between pit stops, with the pace it loses inside each stint.

    A lap with a pit time ends its stint.  Pace is taken from rows with a lap
    time outside pit laps.
    """
    rows = keyed_laps(laps, "lap_time", "pit_time").withColumns(
        {"t": duration_seconds("lap_time"), "pit": F.coalesce(strip_ws("pit_time") != "", F.lit(False))}
    )
    timed = F.col("t") > 0
    per_lap = rows.groupBy(*CAR, "lap_number").agg(
        F.max("pit").alias("pit"),
        F.count_if(timed).alias("n"),
        F.sum(F.when(timed, F.col("t"))).alias("total"),
        F.min(F.when(timed, F.col("t"))).alias("best"),
        F.max_by(F.when(timed, F.col("t")), F.when(timed, F.col("row_ord"))).alias("last"),
    )
    earlier = Window.partitionBy(*CAR).orderBy("lap_number").rowsBetween(Window.unboundedPreceding, -1)
    stops = F.coalesce(F.sum(F.col("pit").cast("bigint")).over(earlier), F.lit(0))
    racing = ~F.col("pit") & (F.col("n") > 0)
    best = F.min(F.when(racing, F.col("best")))
    return (
        per_lap.withColumn("stint", (stops + 1).cast("bigint"))
        .groupBy(*CAR, "stint")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.count("*").alias("laps"),
            F.max("pit").alias("ends_in_pit"),
            best.alias("best_lap_seconds"),
            F.greatest(
                F.lit(0.0), F.sum(F.when(racing, F.col("total"))) / F.sum(F.when(racing, F.col("n"))) - best
            ).alias("_mean"),
            (F.max_by(F.when(racing, F.col("last")), F.when(racing, F.col("lap_number"))) - best).alias("final_pace_drop"),
        )
        .withColumn("mean_pace_drop", F.when(F.col("best_lap_seconds").isNotNull(), F.col("_mean")))
        .select(
            *CAR, "stint", "first_lap", "last_lap", "laps", "ends_in_pit", "best_lap_seconds", "mean_pace_drop", "final_pace_drop"
        )
    )


def race_stop_plan(laps: DataFrame, targets: DataFrame, tanks: DataFrame) -> DataFrame:
    """Per car, the number of stops that loses least time to tire wear and pit stops within its fuel range.

    ``targets`` are the stints' degradation targets, ``tanks`` the laps a full
    tank lasts per vehicle.  ``k`` stops cut the race into stints of near-equal
    length; a stint of ``m`` laps loses ``wear * m * (m - 1) / 2`` seconds.
    """
    wear = targets.select(*CAR, (F.col("degradation_s1") + F.col("degradation_s2") + F.col("degradation_s3")).alias("wear"))
    counted = attach_group_aggregates(wear.where("wear IS NOT NULL"), CAR, F.count("*").alias("n"))
    middle = group_position(counted, CAR, "wear", "at").where("at = (n - 1) DIV 2 OR at = n DIV 2")
    median = middle.groupBy(*CAR).agg(F.avg("wear").alias("wear"))
    pit = duration_seconds("pit_time")
    races = laps.groupBy("track").agg(
        F.max("lap_number").cast("bigint").alias("race_laps"), F.avg(F.when(pit > 0, pit)).alias("pit_loss_seconds")
    )
    cars = (
        car_performance(laps)
        .select(*CAR, canonical_vehicle_id("number").alias("vehicle_id"))
        .join(races, "track", "left")
        .join(median, CAR, "left")
        .join(tanks.select("track", "vehicle_id", "tank_laps"), ["track", "vehicle_id"], "left")
        .withColumn("wear_per_lap", F.coalesce("wear", F.lit(DEFAULT_WEAR)))
    )
    plans = F.expr(
        """transform(sequence(0L, race_laps - 1), k -> struct(
             wear_per_lap * ((k + 1 - race_laps % (k + 1)) * (race_laps DIV (k + 1)) * (race_laps DIV (k + 1) - 1)
               + (race_laps % (k + 1)) * (race_laps DIV (k + 1) + 1) * (race_laps DIV (k + 1))) / 2
               + k * pit_loss_seconds AS loss,
             k AS stops,
             (race_laps + k) DIV (k + 1) AS longest))"""
    )
    fits = F.filter(plans, lambda p: F.coalesce(F.col("tank_laps") < 1, F.lit(True)) | (p["longest"] <= F.col("tank_laps")))
    possible = F.col("pit_loss_seconds").isNotNull() & (F.col("race_laps") > 0)
    return cars.withColumn("plan", F.when(possible, F.array_min(fits))).select(
        *CAR,
        "race_laps",
        "wear_per_lap",
        "pit_loss_seconds",
        "tank_laps",
        F.col("plan.stops").alias("stops"),
        F.col("plan.longest").alias("longest_stint"),
        F.col("plan.loss").alias("predicted_loss_seconds"),
    )
