"""Curated storage: race tables partitioned by track, a load manifest, incremental loads.

Tables are written with dynamic partition overwrite, so rewriting a track
replaces exactly that track's partition and leaves the others.  The
manifest is an append-only table of (track, table_name, loaded_at,
row_count, status); a track counts as processed once it has a ``loaded``
row.  A load records the manifest only after its partitions are written,
so a stopped run simply reprocesses the unrecorded tracks next time.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.session import shared_dir
from pitwall.sources.catalog import track_catalog
from pitwall.sources.conform import conform
from pitwall.sources.tables import FILE_KINDS

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("track", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
KIND_TABLES = list(FILE_KINDS.items())


def write_partitions(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by track, replacing only the partitions present in ``df``.

    Rows are gathered by track first, so a track is few large files; adaptive
    execution splits a track that is too large for one task.
    """
    (
        df.hint("rebalance", "track")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("track")
        .parquet(path)
    )


def read_partitions(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a track-partitioned table back with its original column order and types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def processed_tracks(manifest: DataFrame) -> DataFrame:
    """Tracks with at least one ``loaded`` manifest row."""
    return manifest.where(F.col("status") == "loaded").select("track").distinct()


def pending_tracks(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Catalog tracks not yet processed (anti-join with the manifest)."""
    return track_catalog(listing).join(processed_tracks(manifest), "track", "left_anti")


def training_progress(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Total, processed and remaining catalog tracks, and percent complete (one aggregate)."""
    done = processed_tracks(manifest).withColumn("_done", F.lit(1))
    agg = track_catalog(listing).join(done, "track", "left").agg(
        F.count("*").alias("total_tracks"), F.count("_done").alias("processed")
    )
    return agg.select(
        "total_tracks",
        "processed",
        (F.col("total_tracks") - F.col("processed")).alias("remaining"),
        F.when(F.col("total_tracks") > 0, 100.0 * F.col("processed") / F.col("total_tracks"))
        .otherwise(0.0)
        .alias("percent_complete"),
    )


def load_counts(tracks: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per track and landing table name: rows loaded and ``loaded``/``missing`` status."""
    out = None
    for kind, name in KIND_TABLES:
        counts = tables[name].groupBy("track").agg(F.count("*").alias("rows_loaded"))
        part = (
            tracks.join(counts, "track", "left")
            .select("track", F.lit(kind).alias("table_name"), F.coalesce(F.col("rows_loaded"), F.lit(0)).alias("rows_loaded"))
        )
        out = part if out is None else out.unionByName(part)
    return out.select(
        "track",
        "table_name",
        F.when(F.col("rows_loaded") > 0, "loaded").otherwise("missing").alias("status"),
        F.col("rows_loaded").cast("bigint").alias("rows_loaded"),
    )


def ingest(
    spark: SparkSession,
    tracks: DataFrame,
    tables: dict[str, DataFrame],
    store: str,
    loaded_at: datetime.datetime | None = None,
) -> DataFrame:
    """Conform and store the given tracks' race tables, then append their manifest rows.

    ``tracks`` is a one-column (track) DataFrame; each table keeps only rows
    whose track is in it (a semi-join, so the track list is never collected).
    Returns the per-track, per-table load report as stored in the manifest.
    """
    loaded_at = loaded_at or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    for _, name in KIND_TABLES:
        part = conform(tables[name].join(tracks, "track", "left_semi"), name)
        write_partitions(part, f"{store}/curated/{name}")
    report = load_counts(tracks, tables)
    empty = report.groupBy("track").agg((F.sum("rows_loaded") == 0).alias("track_is_empty"))
    manifest_rows = report.join(empty, "track").select(
        "track",
        "table_name",
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
        F.col("rows_loaded").alias("row_count"),
        # a track without any rows is finished too, or every later run would try it again
        F.when((F.col("status") == "loaded") | F.col("track_is_empty"), "loaded").otherwise("failed").alias("status"),
    )
    manifest_rows.write.mode("append").parquet(f"{store}/manifest")
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(f"{store}/manifest")
        .where(F.col("loaded_at") == F.lit(loaded_at).cast("timestamp_ntz"))
        .join(tracks, "track", "left_semi")
        .select(
            "track",
            "table_name",
            F.when(F.col("row_count") > 0, "loaded").otherwise("missing").alias("status"),
            F.col("row_count").alias("rows_loaded"),
        )
    )


def curated_schema(name: str, raw: DataFrame) -> T.StructType:
    """Schema of a curated table: the conformed raw schema."""
    return conform(raw, name).schema


def seed_manifest(manifest: DataFrame, store: str) -> None:
    """Start a store's manifest from an existing manifest table."""
    manifest.select(*MANIFEST_SCHEMA.fieldNames()).write.mode("overwrite").parquet(f"{store}/manifest")


def read_manifest(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store}/manifest")


def incremental_refresh(
    spark: SparkSession,
    listing: DataFrame,
    tables: dict[str, DataFrame],
    store: str,
    enrich=None,
) -> DataFrame:
    """Load, clean and enrich only tracks not yet recorded, then record them.

    ``enrich`` (optional) maps the pending tracks' raw tables to named
    feature tables, which are written by track beside the curated tables.  A rerun against the updated manifest finds nothing pending,
    writes nothing and returns no rows.
    """
    manifest = read_manifest(spark, store)
    # Pin the pending set before the manifest changes: the lineage reads the manifest.
    shared_dir(spark)
    pending = pending_tracks(listing, manifest).checkpoint(eager=True)
    if pending.isEmpty():
        return spark.createDataFrame([], "track string, table_name string, rows_loaded bigint")
    if enrich is not None:
        subset = {n: df.join(pending, "track", "left_semi") for n, df in tables.items()}
        for name, table in enrich(subset).items():
            write_partitions(table, f"{store}/features/{name}")
    report = ingest(spark, pending, tables, store)
    return report.select("track", "table_name", "rows_loaded")
