"""The enriched lap table agrees with the standalone jobs it combines, one row per timing row."""

import pytest

from compare import close
from conftest import data_dir
from pitwall.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_table_matches_parts(spark, folder):
    root = str(data_dir() / folder)
    wide = jobs.lap_feature_table(spark, root)
    assert wide.count() == spark.read.parquet(f"{root}/laps.parquet").count()
    parts = (
        jobs.clean_laps(spark, root).select("row_ord", "track", "number", "lap_number", "lap_time_seconds")
        .join(jobs.tire_degradation(spark, root).drop("laps"), ["track", "number"], "left")
        .join(jobs.sector_degradation(spark, root), ["track", "number"], "left")
        .join(jobs.tire_age_consistency(spark, root), "row_ord")
        .join(jobs.lap_gforce(spark, root).drop("track", "number", "lap_number"), "row_ord")
        .join(jobs.lap_speed_gear(spark, root), "row_ord")
        .join(jobs.lap_fuel_proxies(spark, root), "row_ord")
        .join(jobs.overtaking_potential(spark, root), "track")
        .join(jobs.session_weather_impact(spark, root), "track", "left")
    )
    cols = [c for c in parts.columns if c != "row_ord"]
    a = {r.row_ord: r for r in wide.select("row_ord", *cols).collect()}
    b = {r.row_ord: r for r in parts.select("row_ord", *cols).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in cols:
            assert close(a[k][c], b[k][c], rel=1e-9, abs_=1e-9), (k, c, a[k][c], b[k][c])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tire_training_set_matches_stint_jobs(spark, folder):
    root = str(data_dir() / folder)
    key = ["track", "number", "start_row_ord"]
    got = jobs.tire_training_set(spark, root)
    parts = (
        jobs.stint_features(spark, root)
        .join(jobs.stint_driving_style(spark, root), key)
        .join(jobs.stint_targets(spark, root), key)
    )
    cols = [c for c in parts.columns if c not in key]
    assert set(cols) <= set(got.columns)
    a = {tuple(r[k] for k in key): r for r in got.select(*key, *cols).collect()}
    b = {tuple(r[k] for k in key): r for r in parts.select(*key, *cols).collect()}
    assert a.keys() == b.keys() and len(a) > 0
    for k in a:
        for c in cols:
            assert close(float(a[k][c]), float(b[k][c]), rel=1e-9, abs_=1e-9), (k, c, a[k][c], b[k][c])
