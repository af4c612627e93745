"""Data quality reports over raw and cleaned tables.

Each report is one grouped aggregate per table (null and zero cells are
counted with one expression per row, summed map-side), left-joined from
the track list so absent tables show up as ``missing`` or ``empty`` rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.catalog import track_catalog
from pitwall.sources.conform import REQUIRED_AT_LOAD
from pitwall.sources.tables import FILE_KINDS

KEYS = ("track", "row_ord")
NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

# Columns a cleaned table must have to be usable.
REQUIRED_AFTER_CLEANING = {
    "laps": ["number", "lap_number", "lap_time_seconds"],
    "results": ["number", "position", "laps"],
    "telemetry": ["vehicle_id", "lap", "speed"],
    "weather": ["air_temp", "track_temp"],
}


def _sum_of(flags: list[F.Column]) -> F.Column:
    if not flags:
        return F.lit(0)
    return reduce(lambda a, b: a + b, flags)


def _null_cells(cols: list[str]) -> F.Column:
    return _sum_of([F.col(c).isNull().cast("int") for c in cols])


def _zero_cells(df: DataFrame, cols: list[str]) -> F.Column:
    numeric = [f.name for f in df.schema.fields if f.name in cols and isinstance(f.dataType, NUMERIC)]
    return _sum_of([F.coalesce((F.col(c) == 0).cast("int"), F.lit(0)) for c in numeric])


def load_profile(listing: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per catalog track and raw table: status, size, null share and required-column compliance."""
    tracks = track_catalog(listing).select("track")
    parts = []
    for kind, name in FILE_KINDS.items():
        df = tables[name]
        cols = [c for c in df.columns if c not in KEYS]
        required = sorted(REQUIRED_AT_LOAD[name])
        agg = df.groupBy("track").agg(
            F.count("*").alias("rows"),
            F.sum(_null_cells(cols)).alias("_nulls"),
            *[F.count(c).alias(f"_has_{c}") for c in required],
        )
        j = tracks.join(agg, "track", "left")
        rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
        missing = F.filter(
            F.array(*[F.when(F.coalesce(F.col(f"_has_{c}"), F.lit(0)) == 0, F.lit(c)) for c in required])
            if required
            else F.array().cast("array<string>"),
            lambda x: x.isNotNull(),
        )
        parts.append(
            j.select(
                "track",
                F.lit(kind).alias("table_name"),
                F.when(rows > 0, "loaded").otherwise("missing").alias("status"),
                rows.alias("rows"),
                F.lit(len(cols)).cast("int").alias("columns"),
                F.when(rows > 0, 100.0 * F.col("_nulls") / (rows * len(cols))).otherwise(0.0).alias("null_percent"),
                missing.cast("array<string>").alias("missing_required"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("compliant", (F.size("missing_required") == 0) & (F.col("status") == "loaded"))


def clean_profile(tracks: DataFrame, cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per track and cleaned table: status, null and zero shares of all cells, and a grade."""
    parts = []
    for name, df in cleaned.items():
        cols = df.columns
        missing_cols = [c for c in REQUIRED_AFTER_CLEANING[name] if c not in cols]
        agg = df.groupBy("track").agg(
            F.count("*").alias("rows"),
            F.sum(_null_cells(cols)).alias("_nulls"),
            F.sum(_zero_cells(df, cols)).alias("_zeros"),
        )
        j = tracks.join(agg, "track", "left")
        rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
        cells = rows * len(cols)
        status = F.when(rows == 0, "empty").when(F.lit(bool(missing_cols)), "missing_columns").otherwise("valid")
        null_pct = F.when(rows > 0, 100.0 * F.col("_nulls") / cells).otherwise(0.0)
        parts.append(
            j.select(
                "track",
                F.lit(name).alias("table_name"),
                status.alias("status"),
                rows.alias("rows"),
                F.lit(len(cols)).cast("int").alias("columns"),
                null_pct.alias("null_percent"),
                F.when(rows > 0, 100.0 * F.col("_zeros") / cells).otherwise(0.0).alias("zero_percent"),
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    grade = F.when(F.col("null_percent") < 10, "good").when(F.col("null_percent") < 30, "fair").otherwise("poor")
    return out.withColumn("grade", grade)


def quality_report(profile: DataFrame, max_null_percent: float = 20.0) -> DataFrame:
    """Overall verdict over :func:`clean_profile` rows."""
    issue = (F.col("status") != "valid") | (F.col("null_percent") > max_null_percent)
    per_track = profile.groupBy("track").agg(
        F.sum("rows").alias("_rows"), F.sum("columns").alias("_cols"), F.max(issue.cast("int")).alias("_issue")
    )
    agg = per_track.agg(
        F.count("*").alias("tracks"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum("_cols"), F.lit(0)).cast("bigint").alias("total_columns"),
        F.coalesce(F.sum("_issue"), F.lit(0)).cast("bigint").alias("tracks_with_issues"),
    )
    overall = (
        F.when(F.col("tracks_with_issues") == 0, "good")
        .when(F.col("tracks_with_issues") <= F.col("tracks") / 2.0, "fair")
        .otherwise("poor")
    )
    return agg.select(
        "tracks",
        "total_rows",
        "total_columns",
        "tracks_with_issues",
        overall.alias("overall"),
        ((F.col("tracks_with_issues") > 0) | (F.col("total_rows") == 0)).alias("needs_action"),
    )


def cleaning_audit(raw: dict[str, DataFrame], cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per track and table: rows before and after cleaning, success, and result distinct counts."""
    parts = []
    for name, df in raw.items():
        before = df.groupBy("track").agg(F.count("*").alias("rows_before"))
        c = cleaned[name]
        extra = (
            [F.count_distinct("position").alias("distinct_positions"), F.count_distinct("status").alias("distinct_statuses")]
            if name == "results"
            else [F.lit(None).cast("bigint").alias("distinct_positions"), F.lit(None).cast("bigint").alias("distinct_statuses")]
        )
        after = c.groupBy("track").agg(F.count("*").alias("rows_after"), *extra)
        j = before.join(after, "track", "left")
        rows_after = F.coalesce(F.col("rows_after"), F.lit(0)).cast("bigint")
        parts.append(
            j.select(
                "track",
                F.lit(name).alias("table_name"),
                F.col("rows_before").cast("bigint").alias("rows_before"),
                rows_after.alias("rows_after"),
                (rows_after > 0).alias("success"),
                F.col("distinct_positions").cast("bigint").alias("distinct_positions"),
                F.col("distinct_statuses").cast("bigint").alias("distinct_statuses"),
            )
        )
    return reduce(DataFrame.unionByName, parts).where(F.col("rows_before") > 0)


def feature_coverage(laps: DataFrame, enriched: DataFrame, summary: DataFrame) -> DataFrame:
    """Per track in the timing table: non-null counts of the enrichment markers and a level."""
    tracks = laps.groupBy("track").agg(F.count("*").alias("_rows"))
    lap_marks = enriched.groupBy("track").agg(
        F.count("tire_degradation_rate").alias("tire_markers"),
        F.count("fuel_efficiency_est").alias("fuel_markers"),
        F.count("track_wear_factor").alias("wear_markers"),
    )
    strat = summary.groupBy("track").agg(
        (F.count("needs_strategy_change") + F.count("strategy_risk")).alias("strategy_markers")
    )
    j = tracks.join(lap_marks, "track", "left").join(strat, "track", "left")
    marks = ["tire_markers", "fuel_markers", "wear_markers", "strategy_markers"]
    j = j.fillna(0, marks)
    every = reduce(lambda a, b: a & b, [F.col(m) > 0 for m in marks])
    level = F.when(F.col("_rows") == 0, "empty").when(every, "enhanced").otherwise("basic")
    return j.select("track", *[F.col(m).cast("bigint").alias(m) for m in marks], level.alias("level"))
