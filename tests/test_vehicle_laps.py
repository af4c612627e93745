"""Kept vehicle laps: equal to sums of all samples, and renewed only where samples changed."""

import pytest
from pyspark.sql import functions as F

import builders as B
from compare import close
from conftest import data_dir
from pitwall.operators import telemetry
from pitwall.operators.datasets import fuel_training_set
from pitwall.session import materialize
from pitwall.sources import vehicle_laps
from pitwall.sources.vehicle_laps import read_vehicle_laps, refresh_vehicle_laps
from pitwall.sources.versions import data_version, track_states


def actions(report):
    return {r.track: r.action for r in report.collect()}


def assert_equal(a, b):
    key = lambda r: [str(v) for v in r[:3]]
    a, b = sorted(a.collect(), key=key), sorted(b.select(a.columns).collect(), key=key)
    assert len(a) == len(b)
    assert all(close(x, y) for r, s in zip(a, b) for x, y in zip(r, s))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_vehicle_laps_stand_for_samples(spark, tmp_path, folder):
    samples = spark.read.parquet(str(data_dir() / folder / "telemetry.parquet"))
    laps = spark.read.parquet(str(data_dir() / folder / "laps.parquet"))
    refresh_vehicle_laps(samples, str(tmp_path))
    kept = read_vehicle_laps(spark, str(tmp_path))
    assert_equal(telemetry.lap_telemetry_rollup(samples), telemetry.lap_telemetry_rollup(kept))
    assert_equal(telemetry.gear_changes(samples), telemetry.gear_changes(kept))
    assert_equal(fuel_training_set(laps, samples), fuel_training_set(laps, kept))


def sample(track, at, lap=1, gear=3):
    return {"row_ord": at, "track": track, "timestamp": f"2025-05-04T10:00:{at:02d}.000Z", "vehicle_id": "GR86-001-000", "lap": lap,
            "gear": gear, "speed": 100.0 + at, "accx_can": 0.1, "accy_can": 0.2}


def test_only_changed_tracks_are_summed(spark, tmp_path):
    store = str(tmp_path)
    rows = [sample(t, i) for t in ("a", "", None) for i in range(6)]
    assert actions(refresh_vehicle_laps(B.telemetry(spark, rows), store)) == {"a": "summed", "": "summed", None: "summed"}
    parts = sorted(tmp_path.rglob("*.parquet"))
    assert actions(refresh_vehicle_laps(B.telemetry(spark, rows[::-1]), store)) == {"a": "kept", "": "kept", None: "kept"}
    assert sorted(tmp_path.rglob("*.parquet")) == parts

    later = [*rows[:6], *rows[12:], sample(None, 7, lap=2), sample("b", 1)]
    report = refresh_vehicle_laps(B.telemetry(spark, later), store)
    assert actions(report) == {"a": "kept", None: "summed", "b": "summed", "": "removed"}
    assert {r.track: r.vehicle_laps for r in report.collect()} == {"a": 1, None: 2, "b": 1, "": 0}
    kept = read_vehicle_laps(spark, store)
    assert_equal(telemetry.vehicle_lap_table(B.telemetry(spark, later)), kept)


def test_tables_without_samples(spark, tmp_path):
    store, none = str(tmp_path), B.telemetry(spark, [])
    assert actions(refresh_vehicle_laps(none, store)) == {}
    assert read_vehicle_laps(spark, store).count() == 0
    unreadable = B.telemetry(spark, [{**sample("a", 1), "timestamp": "NaT"}])
    assert [tuple(r) for r in refresh_vehicle_laps(unreadable, store).collect()] == [("a", "summed", 1, 0)]
    assert actions(refresh_vehicle_laps(none, store)) == {"a": "removed"}
    assert actions(refresh_vehicle_laps(none, store)) == {}
    assert read_vehicle_laps(spark, store).where(F.col("n") > 0).count() == 0


def test_samples_stay_where_they_are_read_to_find_changed_tracks(spark, tmp_path, monkeypatch):
    plans = []

    def keep_plan(samples):
        plans.append(samples._jdf.queryExecution().executedPlan().toString())
        return telemetry.vehicle_lap_table(samples)

    monkeypatch.setattr(vehicle_laps, "vehicle_lap_table", keep_plan)
    refresh_vehicle_laps(B.telemetry(spark, [sample(t, i) for t in "ab" for i in range(6)]), str(tmp_path))
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]


def test_telemetry_is_hashed_once_per_scoring_job(spark, tmp_path):
    samples = B.telemetry(spark, [sample("a", i) for i in range(6)])
    states = materialize(track_states(samples))
    assert data_version({"telemetry": samples}) == data_version({"telemetry": None}, {"telemetry": states})
    assert actions(refresh_vehicle_laps(samples, str(tmp_path), states)) == {"a": "summed"}
    assert actions(refresh_vehicle_laps(samples, str(tmp_path))) == {"a": "kept"}
