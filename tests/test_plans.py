"""Plan shape: no Python evaluation, no Cartesian products, pruned and pushed-down scans."""

import pytest

from conftest import data_dir
from pitwall.operators import matching
from pitwall.plans import jobs
from pitwall.session import materialize

JOBS = [
    "clean_laps", "tire_degradation", "stint_features", "stint_driving_style", "gear_changes", "lap_gforce",
    "lap_telemetry_match", "nearest_lap", "nearest_weather", "fuel_label", "strategy_label", "lap_feature_table",
    "clean_profile", "weather_training_set",
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_or_cartesian(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_dir() / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan has {bad}"


def test_scan_reads_only_needed_columns(spark):
    plan = plan_text(jobs.tire_degradation(spark, str(data_dir() / "sf0.001")))
    assert "ReadSchema" in plan
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("hour", "elapsed", "im1a_time", "manufacturer"):
        assert unused not in read


def test_telemetry_never_windowed_by_car(spark):
    plan = plan_text(jobs.lap_telemetry_rollup(spark, str(data_dir() / "sf0.001")))
    assert "Window" not in plan
    assert "HashAggregate" in plan


@pytest.mark.parametrize("name", ["clean_laps", "pace_drop", "tire_age_consistency", "lap_feature_table"])
def test_car_statistics_are_aggregates_not_windows(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, str(data_dir() / "sf0.001")))
    assert "Window" not in plan
    assert "HashAggregate" in plan


def test_weather_matching_is_range_partitioned(spark, monkeypatch):
    stored = []

    def keep_plan(df):
        stored.append(plan_text(df))
        return materialize(df)

    monkeypatch.setattr(matching, "materialize", keep_plan)
    jobs.nearest_weather(spark, str(data_dir() / "sf0.001"))
    assert any("rangepartitioning" in plan.lower() for plan in stored)
