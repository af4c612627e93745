"""Reading the raw race tables.

A dataset folder holds one Parquet table per kind (``laps``, ``results``,
``telemetry``, ``weather``) plus ``race_calendar``, ``landing_files`` and
``track_manifest``.  Readers stay lazy: Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RACE_TABLES = ["laps", "results", "telemetry", "weather"]

# Landing-file table kinds and the race table each one holds.
FILE_KINDS = {
    "pit_data": "laps",
    "race_data": "results",
    "telemetry_data": "telemetry",
    "weather_data": "weather",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one table of a dataset folder."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names=None) -> dict[str, DataFrame]:
    names = RACE_TABLES if names is None else names
    return {n: read_table(spark, root, n) for n in names}
