"""Curated storage, manifest and incremental loads: reruns load nothing, rewrites stay local."""

from pyspark.sql import functions as F

from conftest import data_dir
from pitwall.plans import jobs
from pitwall.sources import curated


def test_incremental_refresh_rerun_loads_nothing(spark, tmp_path):
    root = str(data_dir() / "sf0.01")
    store = str(tmp_path / "store")
    curated.seed_manifest(spark.read.parquet(f"{root}/track_manifest.parquet"), store)
    first = jobs.incremental_refresh(spark, root, store=store).collect()
    assert first, "some catalog track is pending in the sample manifest"
    pending = {r.track for r in first}
    stored = spark.read.parquet(f"{store}/curated/laps").select("track").distinct().collect()
    assert {r.track for r in stored} <= pending
    files_before = sorted(p.name for p in (tmp_path / "store" / "curated" / "laps").rglob("*.parquet"))
    again = jobs.incremental_refresh(spark, root, store=store).collect()
    assert again == []
    files_after = sorted(p.name for p in (tmp_path / "store" / "curated" / "laps").rglob("*.parquet"))
    assert files_before == files_after
    progress = curated.training_progress(spark.read.parquet(f"{root}/landing_files.parquet"), curated.read_manifest(spark, store))
    assert progress.collect()[0].remaining == 0


def test_partition_rewrite_is_local(spark, tmp_path):
    laps = spark.read.parquet(str(data_dir() / "sf0.01" / "laps.parquet"))
    path = str(tmp_path / "laps")
    curated.write_partitions(laps, path)
    one = laps.where(F.col("track") == "barber").limit(5)
    curated.write_partitions(one, path)
    back = curated.read_partitions(spark, path, laps.schema)
    counts = {r.track: r["count"] for r in back.groupBy("track").count().collect()}
    expected = {r.track: r["count"] for r in laps.groupBy("track").count().collect()}
    assert counts["barber"] == 5
    assert all(counts[t] == n for t, n in expected.items() if t != "barber")
    assert back.schema == laps.schema


def test_board_resumes_and_ignores_arrival_order(spark, tmp_path):
    from pitwall.plans import jobs
    from pitwall.streaming import timing

    root = str(data_dir() / "odd")
    laps, feed, store = spark.read.parquet(f"{root}/laps.parquet"), str(tmp_path / "feed"), str(tmp_path / "store")
    for part in (2, 0, 1):
        laps.where(F.abs("row_ord") % 3 == part).write.mode("append").parquet(feed)
        timing.follow_laps(spark, feed, store)
    timing.follow_laps(spark, feed, store)
    assert sorted(timing.timing_board(spark, store).collect(), key=str) == sorted(jobs.live_timing_board(spark, root).collect(), key=str)
