"""Telemetry summed per vehicle lap, kept between runs and renewed only for tracks whose samples changed.

Samples are by far the largest table, and most jobs need only their sums per
vehicle lap.  A refresh sums the samples of new and changed tracks into a part
of their own and then adds a list of all present tracks, each with the part
that holds its laps.  Parts are never rewritten: a refresh that is stopped
before its list is complete leaves the list before it in use, and a job that
reads while another refreshes sees one state or the other.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.telemetry import vehicle_lap_table
from pitwall.session import exists, materialize
from pitwall.sources.versions import track_states

TRACKS = "refresh string, track string, samples bigint, state bigint, part string, vehicle_laps bigint"


def refresh_vehicle_laps(telemetry: DataFrame, store: str, states: DataFrame | None = None) -> DataFrame:
    """Bring the vehicle laps of ``store`` up to date with ``telemetry``; one row per track.

    ``action`` is 'summed' for a new or changed track, 'kept' for one whose
    samples are the same as before, in any order, and 'removed' for one that
    ``telemetry`` doesn't hold any more.  Only samples of summed tracks are
    parsed.  ``samples`` and ``vehicle_laps`` count what the track has now.
    ``states`` are the :func:`track_states` of ``telemetry``, if already found.
    """
    spark = telemetry.sparkSession
    before = materialize(_tracks(spark, store))
    known = before.select("track", "state", F.col("rows").alias("_rows"), "part", "vehicle_laps").withColumnsRenamed(
        {"track": "_track", "state": "_state"}
    )
    same = F.col("track").eqNullSafe(F.col("_track"))
    unchanged = same & (F.col("state") == F.col("_state")) & (F.col("rows") == F.col("_rows"))
    now = materialize((track_states(telemetry) if states is None else states).join(known, unchanged, "left").select("track", "rows", "state", "part", "vehicle_laps"))
    removed = before.join(now.select(F.col("track").alias("_track")), same, "left_anti")
    report = lambda tracks, action: tracks.select("track", F.lit(action).alias("action"), F.col("rows").alias("samples"), "vehicle_laps")
    gone = materialize(report(removed.withColumns({"rows": F.lit(0).cast("bigint"), "vehicle_laps": F.lit(0).cast("bigint")}), "removed"))
    kept, changed = now.where("part IS NOT NULL"), now.where("part IS NULL")
    if exists(spark, f"{store}/vehicle_lap_tracks") and changed.isEmpty() and gone.isEmpty():
        return report(kept, "kept")

    refresh = f"refresh-{time.time_ns():020d}-{uuid.uuid4().hex}"
    # a short list of tracks goes to the samples, so that no sample is moved to meet it
    new = telemetry.join(F.broadcast(changed.select(F.col("track").alias("_track"))), same, "left_semi")
    vehicle_lap_table(new).write.parquet(f"{store}/vehicle_laps/part={refresh}")
    laps = spark.read.parquet(f"{store}/vehicle_laps/part={refresh}").groupBy(F.col("track").alias("_track")).agg(F.count("*").alias("_laps"))
    summed = changed.join(laps, same, "left").select(
        "track", "rows", "state", F.lit(refresh).alias("part"), F.coalesce("_laps", F.lit(0)).cast("bigint").alias("vehicle_laps")
    )
    tracks = materialize(kept.unionByName(summed))
    # one file, so that the list is there as a whole or not at all; a refresh that leaves no track lists one without a part
    listed = tracks.select(F.lit(refresh).alias("refresh"), "track", F.col("rows").alias("samples"), "state", "part", "vehicle_laps")
    if tracks.isEmpty():
        listed = spark.createDataFrame([(refresh, None, None, None, None, None)], TRACKS)
    listed.coalesce(1).write.mode("append").parquet(f"{store}/vehicle_lap_tracks")
    return report(tracks.where(F.col("part") != refresh), "kept").unionByName(report(tracks.where(F.col("part") == refresh), "summed")).unionByName(gone)


def _tracks(spark: SparkSession, store: str) -> DataFrame:
    """The tracks of the newest complete refresh; none where there was no refresh."""
    if not exists(spark, f"{store}/vehicle_lap_tracks"):
        return spark.createDataFrame([], TRACKS).withColumnRenamed("samples", "rows")
    lists = spark.read.schema(TRACKS).parquet(f"{store}/vehicle_lap_tracks")
    newest = lists.agg(F.max("refresh")).first()[0]
    return lists.where((F.col("refresh") == newest) & F.col("part").isNotNull()).withColumnRenamed("samples", "rows")


def read_vehicle_laps(spark: SparkSession, store: str) -> DataFrame:
    """The vehicle laps as of the newest refresh, to be used in place of telemetry."""
    tracks = _tracks(spark, store).select(F.col("track").alias("_track"), F.col("part").alias("_part"))
    stored = spark.read.parquet(f"{store}/vehicle_laps")
    current = (F.col("part") == F.col("_part")) & F.col("track").eqNullSafe(F.col("_track"))
    return stored.join(tracks, current, "left_semi").drop("part")
