"""Hand-worked cases for the parsers, statistics, stints, joins, labels and heuristics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders as B
from pitwall.functions.durations import duration_seconds, gap_seconds
from pitwall.functions.vehicles import canonical_vehicle_id, vehicle_number
from pitwall.operators import cleaning, fuel, matching, pace, race, stints, telemetry, weather
from pitwall.operators.features import weather_label


def col_values(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr_fn(F.col("v"))).collect()]


def test_durations(spark):
    got = col_values(spark, ["1:54.168", "2:13.691", "1:02:03.5", "-1.5", "-1:30", "0:00", " 1:40.5\t", "+2.5"], duration_seconds)
    assert got == pytest.approx([114.168, 133.691, 3723.5, -1.5, 90.0, 0.0, 100.5, 2.5])
    bad = [None, "", "-", "nan", "1d", "1:2:3:4", "NULL", "inf", "1:x"]
    assert col_values(spark, bad, duration_seconds) == [0.0] * len(bad)
    assert col_values(spark, bad, lambda c: duration_seconds(c, 60.0)) == [60.0] * len(bad)
    assert col_values(spark, bad, lambda c: duration_seconds(c, None)) == [None] * len(bad)


def test_gaps(spark):
    got = col_values(spark, ["+0.5", "-1.5", "+1:02.5", "1 Lap", "3 Laps", "-", None, ""], gap_seconds)
    assert got == pytest.approx([0.5, 1.5, 62.5, 0, 0, 0, 0, 0])


def test_vehicle_crosswalk(spark):
    assert col_values(spark, ["GR86-002-000", "GR86-x-1", "abc", None], vehicle_number) == [2, 0, 0, 0]
    assert col_values(spark, [1234, 7], canonical_vehicle_id, "bigint") == ["GR86-1234-000", "GR86-007-000"]


def test_tire_degradation_gate(spark):
    rows = B.lap_rows("t", 1, [100 + 0.2 * i for i in range(1, 10)]) + B.lap_rows(
        "t", 2, [100 + 0.2 * i for i in range(1, 9)], start_ord=100
    )
    out = {r.number: r for r in pace.tire_degradation(B.laps(spark, rows)).collect()}
    assert out[1].tire_degradation_rate == pytest.approx(0.2)
    assert out[2].tire_degradation_rate is None
    assert out[1].laps == 9


def test_pace_drop(spark):
    out = cleaning.clean_laps(B.laps(spark, B.lap_rows("t", 5, [100, 102, 104]))).orderBy("row_ord").collect()
    assert [r.performance_drop for r in out] == pytest.approx([0, 2, 4])
    assert out[0].consistency == pytest.approx(2.0)
    single = cleaning.clean_laps(B.laps(spark, B.lap_rows("t", 6, [90]))).collect()[0]
    assert single.consistency == 0.0


def test_stint_counts_and_fit(spark):
    rows = (
        B.lap_rows("t", 1, [100] * 6)
        + B.lap_rows("t", 2, [100] * 7, start_ord=100)
        + B.lap_rows("t", 3, [100] * 12, start_ord=200)
    )
    feats = stints.stint_features(B.laps(spark, rows))
    counts = {r.number: r["count"] for r in feats.groupBy("number").count().collect()}
    assert counts.get(1, 0) == 0 and counts[2] == 1 and counts[3] == 6
    assert all(r.lap_time_consistency == 0 for r in feats.collect())


def test_stint_targets_grip_loss(spark):
    rows = B.lap_rows("t", 1, [100 + 0.2 * i for i in range(1, 8)])
    out = stints.stint_targets(B.laps(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].grip_loss_rate == pytest.approx(0.35)


def _ts(sec):
    return (dt.datetime(2024, 1, 1, 12, 0, 0) + dt.timedelta(seconds=sec)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def test_gear_changes_and_slices(spark):
    gears = [2, 5, 5, 3, 4]
    rows = [
        {"row_ord": i, "track": "t", "timestamp": _ts(i * 50), "vehicle_id": "GR86-001-000", "lap": 1, "gear": g}
        for i, g in enumerate(gears)
    ]
    df = B.telemetry(spark, rows)
    for slices in (1, 3, 17):
        assert telemetry.gear_changes(df, partitions=slices).collect()[0].gear_changes == 6


def test_gear_changes_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for i in range(400):
        rows.append(
            {"row_ord": i, "track": "t", "timestamp": _ts(rnd.randint(0, 900)), "vehicle_id": f"GR86-00{rnd.randint(1, 2)}-000",
             "lap": rnd.choice([1, 2, None]), "gear": rnd.choice([1, 2, 3, 4, 5, 6, None])}
        )
    df = B.telemetry(spark, rows)
    expected = {}
    by_key = {}
    for r in rows:
        by_key.setdefault((r["vehicle_id"], r["lap"] or 0), []).append((r["timestamp"], r["row_ord"], r["gear"] or 0))
    for k, v in by_key.items():
        v.sort()
        expected[k] = sum(abs(a[2] - b[2]) for a, b in zip(v[1:], v[:-1]))
    for slices in (1, 5, 31):
        got = {(r.vehicle_id, r.lap): r.gear_changes for r in telemetry.gear_changes(df, partitions=slices).collect()}
        assert got == expected


def test_nearest_lap(spark):
    lap_df = B.laps(spark, [
        {"row_ord": 1, "track": "t", "number": 7, "lap_number": 3, "lap_time": "1:40.000"},
        {"row_ord": 2, "track": "t", "number": 7, "lap_number": 5, "lap_time": "1:40.000"},
    ])
    tel = B.telemetry(spark, [
        {"row_ord": i, "track": "t", "timestamp": _ts(i), "vehicle_id": "GR86-007-000", "lap": lap}
        for i, lap in enumerate([4, 7, 8])
    ])
    got = {r.lap: r.matched_lap_number for r in matching.nearest_lap(lap_df, tel).collect()}
    assert got == {4: 3, 7: 5}


def test_nearest_weather_ties_and_bounds(spark):
    noon = dt.datetime(2024, 1, 1, 12, 0, 0)
    lt = spark.createDataFrame(
        [(1, "t", noon + dt.timedelta(minutes=10)), (2, "t", noon + dt.timedelta(minutes=30)), (3, "t", noon + dt.timedelta(minutes=30, seconds=1))],
        "row_ord bigint, track string, lap_ts_utc timestamp_ntz",
    )
    wt = spark.createDataFrame([(10, "t", noon), (11, "t", noon + dt.timedelta(minutes=20))], "row_ord bigint, track string, ts timestamp_ntz")
    got = {r.row_ord: r.weather_row_ord for r in matching.nearest_weather(lt, wt).collect()}
    assert got == {1: 10, 2: 11}


def test_baseline_pace(spark):
    out = pace.baseline_pace(B.laps(spark, B.lap_rows("t", 1, list(range(100, 110))))).collect()[0]
    assert out.baseline == pytest.approx(101.5)
    short = pace.baseline_pace(B.laps(spark, B.lap_rows("t", 2, [100, 104]))).collect()[0]
    assert short.baseline == pytest.approx(102.0)


def test_fuel_estimate_cases(spark):
    row = spark.range(1).select(
        fuel.fuel_estimate(F.lit(120.0), F.lit(0.4), F.lit(3.5), F.lit(170.0)).alias("a"),
        fuel.fuel_estimate(F.lit(30.0), F.lit(0.0), F.lit(3.5), F.lit(0.0)).alias("b"),
        fuel.heuristic_fuel(F.lit(120.0), F.lit(90.0), F.lit(0.4)).alias("p3"),
    ).collect()[0]
    assert row.a == pytest.approx(15.7248)
    assert min(6.0, row.a) == 6.0
    assert row.b == pytest.approx(4.68)
    assert row.p3 == pytest.approx(4.78)
    scored = spark.createDataFrame([("t", "v", 1, row.p3)], "track string, vehicle_id string, lap bigint, predicted_fuel double")
    cal = B.calendar(spark, [{"track": "t", "race_date": dt.date(2024, 1, 1), "utc_offset_minutes": 0, "fuel_capacity_litres": 50.0}])
    assert fuel.fuel_range(scored, cal).collect()[0].remaining_laps == 10
    assert fuel.fuel_rating(scored).collect()[0].rating == "Poor"


def test_weather_heuristics(spark):
    row = spark.range(1).select(
        weather.heuristic_weather_impact(F.lit(27.0), F.lit(60.0), F.lit(5.0), F.lit(1.0), F.lit(0.8)).alias("p8"),
        weather.tire_temperature_expr(F.lit(25.0), F.lit(30.0), F.lit(10.0), F.lit(0.8)).alias("p9"),
    ).collect()[0]
    assert row.p8 == pytest.approx(3.28)
    assert row.p9 == pytest.approx(40.05)


@pytest.mark.parametrize(
    "d,p,lead,g,a,label",
    [
        (0.05, 0.1, 5, 0, 0.6, "late"),
        (0.2, 0.5, 25, 0, 0.8, "early"),
        (0.15, 0.8, 45, 0, 0.7, "early"),
        (0.1, 0.3, 8, 0.5, 0.5, "overcut"),
        (0.11, 0.3, 8, 0.5, 0.5, "undercut"),
    ],
)
def test_strategy_rule(spark, d, p, lead, g, a, label):
    expr = race.strategy_rule(F.lit(d), F.lit(p), F.lit(float(g)), F.lit(float(lead)), F.lit(0.0), F.lit(a))
    assert spark.range(1).select(expr).collect()[0][0] == label
    caution = race.strategy_rule(F.lit(d), F.lit(p), F.lit(float(g)), F.lit(float(lead)), F.lit(0.3), F.lit(a))
    assert spark.range(1).select(caution).collect()[0][0] == "middle"


def test_weather_label_cases(spark):
    # Ten made-up laps one minute apart; the fastest 4 (90 and three 100s) give a baseline of 100.
    times = [100.0] * 6 + [105.0, 106.0, 120.0, 90.0]
    rows = B.lap_rows("t", 1, times)
    for i, r in enumerate(rows):
        r["hour"] = f"12:{i:02d}:00.000"
    wrows = [{"row_ord": 1, "track": "t", "time_utc_seconds": 1704110400 + 60 * k, "air_temp": 20.0} for k in range(12)]
    cal = B.calendar(spark, [{"track": "t", "race_date": dt.date(2024, 1, 1), "utc_offset_minutes": 0}])
    wdf = B.weather(spark, [dict(w, row_ord=k) for k, w in enumerate(wrows)])
    out = {r.row_ord: r for r in weather_label(B.laps(spark, rows), wdf, cal).collect()}
    assert len(out) == 10
    assert out[1].baseline == pytest.approx(100.0)
    assert [out[i].weather_impact for i in range(7, 11)] == pytest.approx([0.0, 6.0, 8.0, -8.0])


def test_missing_laps_are_lap_zero_for_gforce_and_match_no_speed(spark):
    laps = B.laps(spark, [{"row_ord": 1, "track": "t", "number": 2}, {"row_ord": 2, "track": "t", "number": 2, "lap_number": 0},
                          {"row_ord": 3, "track": "t", "number": 2, "lap_number": 1}])
    sample = {"track": "t", "vehicle_id": "GR86-002-000", "timestamp": "2025-05-04T10:00:00Z", "speed": 100.0, "gear": 4}
    tel = B.telemetry(spark, [{**sample, "row_ord": 1, "accy_can": 0.2, "accx_can": 0.4},
                              {**sample, "row_ord": 2, "accy_can": 0.6, "lap": 0, "speed": 50.0}])
    g = {r.row_ord: r for r in telemetry.lap_gforce(laps, tel).collect()}
    for row, lap in ((1, None), (2, 0)):
        assert (g[row].lap_number, g[row].lateral_g_mean, g[row].longitudinal_g_mean) == (lap, pytest.approx(0.4), pytest.approx(0.2))
        assert g[row].lateral_g_std == pytest.approx(0.08**0.5)
    assert g[3].lateral_g_mean is None
    speed = {r.row_ord: r.telemetry_speed_mean for r in telemetry.lap_speed_gear(laps, tel).collect()}
    assert speed == {1: None, 2: 50.0, 3: None}


def test_driving_style_of_single_samples_and_samples_without_a_lap(spark):
    rows = B.lap_rows("t", 1, [100] * 7) + [dict(r, lap_number=None if i == 0 else i) for i, r in enumerate(B.lap_rows("t", 2, [100] * 7, 50))]
    sample = {"track": "t", "timestamp": "2025-05-04T10:00:00Z", "accy_can": -0.8, "gear": 3}
    tel = B.telemetry(spark, [{**sample, "row_ord": 1, "vehicle_id": "GR86-001-000", "lap": 3, "speed": 90.0},
                              {**sample, "row_ord": 2, "vehicle_id": "GR86-002-000", "speed": 90.0},
                              {**sample, "row_ord": 3, "vehicle_id": "GR86-002-000", "lap": 1, "accx_can": -0.5, "speed": 110.0}])
    out = {r.number: r for r in stints.stint_driving_style(B.laps(spark, rows), tel).collect()}
    assert (out[1].estimated_lateral_force, out[1].driving_aggressiveness) == (pytest.approx(0.8), 0.6)
    assert (out[2].estimated_braking_force, out[2].driving_aggressiveness) == (0.5, pytest.approx(0.4))


def test_stints_across_short_blocks_equal_those_of_one_block(spark):
    rows = B.lap_rows("t", 1, [100 + i * i % 13 for i in range(70)], kph=120.0) + B.lap_rows("t", 2, [100] * 8, start_ord=90)
    laps = B.laps(spark, rows)
    figures = stints._feature_figures() | stints._target_figures()
    cut, whole = ({r.start_row_ord: r for r in stints._frames(laps, figures, block=b).collect()} for b in (9, 512))
    assert len(whole) == 70 - 6 + 2 and cut == whole


def test_fuel_training_reads_timestamps_once(spark, monkeypatch):
    from conftest import data_dir
    from pitwall.operators import datasets
    from pitwall.plans import jobs

    parsed = []
    monkeypatch.setattr(telemetry, "parse_iso_utc", lambda c: parsed.append(c) or F.col(c).try_cast("timestamp_ntz"))
    assert jobs.fuel_training_set(spark, str(data_dir() / "sf0.001")).count() > 0
    assert len(parsed) == 1 and datasets.stored_samples is telemetry.stored_samples


def test_baseline_pace_equals_sorting(spark):
    # Made-up lap times with many ties, several laps in one second, laps of no time and cars of every small size.
    import random
    from statistics import median

    rnd = random.Random(5)
    times = {n: [rnd.choice([0, 90.25, 90.5, 90.75, 91, round(rnd.uniform(88, 94), 3)]) for _ in range(n)] for n in [*range(1, 15), 200]}
    rows = [r for n, laps in times.items() for r in B.lap_rows("t", n, laps)]
    got = {r.number: r.baseline for r in pace.baseline_pace(B.laps(spark, rows)).collect()}
    fastest = lambda t: sorted(t)[: max(2, int(0.4 * len(t)))]
    assert got == pytest.approx({n: sum(t) / n if n < 3 else median(fastest(t)) for n, t in times.items()})
