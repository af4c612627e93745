"""Live standings from the lap feed, as a Structured Streaming job.

Each micro-batch keeps one line per car and lap, the last one sent, and
overwrites its own ``batch=<id>`` folder, so a batch replayed after a stop
counts no line twice.  The board is read from those lines at any time: it does
not depend on the order in which they arrived or on how they were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.functions.durations import duration_seconds
from pitwall.operators.cleaning import CAR, car_number

LINE = "track string, number bigint, lap_number bigint, line struct<row_ord: bigint, t: double, e: double>, best double"


def _counted(lines: DataFrame) -> DataFrame:
    """The last line of each car and lap; lines without a lap are folded into their least lap time."""
    return lines.groupBy(*CAR, "lap_number").agg(F.max("line").alias("line"), F.min("best").alias("best"))


def _timed(laps: DataFrame) -> DataFrame:
    positive = lambda c: F.when(duration_seconds(c) > 0, duration_seconds(c))
    return laps.select(
        "track",
        car_number(laps).alias("number"),
        F.col("lap_number").cast("bigint").alias("lap_number"),
        F.struct(F.col("row_ord").cast("bigint").alias("row_ord"), positive("lap_time").alias("t"), positive("elapsed").alias("e")).alias("line"),
        positive("lap_time").alias("best"),
    )


def follow_laps(spark: SparkSession, feed: str, store: str) -> None:
    """Take in the lines that arrived in ``feed`` (a folder or a file pattern) since the last run, then stop."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        _counted(_timed(batch)).write.mode("overwrite").parquet(f"{store}/lines/batch={batch_id}")

    stream = spark.readStream.schema(spark.read.parquet(feed).schema).parquet(feed)
    query = (
        stream.writeStream.foreachBatch(keep)
        .option("checkpointLocation", f"{store}/_streams/laps")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def timing_board(spark: SparkSession, store: str) -> DataFrame:
    """Each car's place, laps completed, last lap and best lap, from the lines taken in so far."""
    lines = _counted(spark.read.schema(LINE).parquet(f"{store}/lines"))
    best = F.when(F.col("lap_number").isNull(), F.col("best")).otherwise(F.col("line.t"))
    cars = lines.groupBy(*CAR).agg(
        F.coalesce(F.max("lap_number"), F.lit(0)).alias("laps_completed"),
        F.max_by("line", "lap_number").alias("last"),
        F.min(best).alias("best_lap_seconds"),
    )
    order = Window.partitionBy("track").orderBy(F.desc("laps_completed"), F.asc_nulls_last("last.e"), "number")
    return cars.select(
        *CAR,
        F.row_number().over(order).cast("bigint").alias("position"),
        "laps_completed",
        F.col("last.t").alias("last_lap_seconds"),
        F.col("last.e").alias("elapsed_seconds"),
        "best_lap_seconds",
    )
