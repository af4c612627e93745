"""The weather as-of join agrees with a brute-force nearest search."""

import datetime as dt
import random

import pytest

from pitwall.operators import matching


def brute_force(laps, obs, max_seconds):
    out = {}
    for ro, track, t in laps:
        best = None
        for wro, wtrack, wt in obs:
            if wtrack != track:
                continue
            d = abs((t - wt).total_seconds())
            if d <= max_seconds:
                cand = (d, wt, wro)
                best = cand if best is None or cand < best else best
        if best is not None:
            out[ro] = (best[2], best[0])
    return out


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_nearest_weather_matches_brute_force(spark, partitions):
    rnd = random.Random(partitions)
    base = dt.datetime(2025, 3, 1, 12, 0)
    obs, laps = [], []
    for i in range(120):
        track = rnd.choice(["a", "a", "a", "b", "c"])
        # whole minutes, so several observations share a time; some rows are copies
        t = base + dt.timedelta(minutes=rnd.randrange(0, 240))
        obs.append((1000 + i, track, t))
        if i % 10 == 0:
            obs.append((5000 + i, track, t))
    for i in range(300):
        track = rnd.choice(["a", "a", "b", "c", "d"])
        t = base + dt.timedelta(seconds=rnd.randrange(-1800, 260 * 60))
        laps.append((i, track, t))
    laps.append((900, "a", obs[0][2]))  # a lap exactly at an observation's time
    lt = spark.createDataFrame(laps, "row_ord bigint, track string, lap_ts_utc timestamp_ntz")
    wt = spark.createDataFrame(obs, "row_ord bigint, track string, ts timestamp_ntz")
    got = {
        r.row_ord: (r.weather_row_ord, r.distance_seconds)
        for r in matching.nearest_weather(lt, wt, max_seconds=600, partitions=partitions).collect()
    }
    assert got == brute_force(laps, obs, 600)


def test_stints_of_a_long_car_match_brute_force(spark):
    import random

    import builders as B
    from pitwall.operators import stints

    rnd = random.Random(3)
    rows = B.lap_rows("t", 7, [100 + 0.1 * i + rnd.random() for i in range(60)])
    # the lap times as written (minutes and seconds to the millisecond)
    times = [int(r["lap_time"].split(":")[0]) * 60 + float(r["lap_time"].split(":")[1]) for r in rows]
    laps = B.laps(spark, rows + B.lap_rows("t", 8, [101, 102, 103, 104, 105, 106, 107], start_ord=100))
    got = {r.start_row_ord: r for r in stints.stint_targets(laps).collect()}
    feats = {r.start_row_ord: r for r in stints.stint_features(laps).collect()}
    # car 7: stints start at every lap with at least six laps after it
    expected_starts = set(range(1, 60 - 6 + 1)) | {100}
    assert set(got) == expected_starts and set(feats) == expected_starts
    for start in range(1, 55):
        cur = times[start - 1:start + 4]
        nxt = times[start + 4:start + 9]
        rate = (sum(nxt) / len(nxt) - sum(cur) / len(cur)) / len(nxt)
        assert got[start].grip_loss_rate == pytest.approx(min(max(rate, 0.001), 1.0), rel=1e-9)
        mean = sum(cur) / 5
        assert feats[start].lap_time_variance == pytest.approx(sum((v - mean) ** 2 for v in cur) / 5, rel=1e-9)
        assert feats[start].cumulative_laps == start + 4


def test_nearest_weather_is_linear_in_a_busy_track(spark):
    """240,000 laps against 60,000 observations of one track, at known distances."""
    from pyspark.sql import functions as F

    from pitwall.operators.matching import nearest_weather

    at = lambda seconds: F.timestamp_seconds(seconds).cast("timestamp_ntz")
    weather = spark.range(60_000).select(F.col("id").alias("row_ord"), F.lit("t").alias("track"), at(F.col("id") * 60).alias("ts"))
    laps = spark.range(240_000).select(F.col("id").alias("row_ord"), F.lit("t").alias("track"), at(F.col("id") * 15).alias("lap_ts_utc"))
    got = nearest_weather(laps, weather)
    seen = got.select("row_ord", [c for c in got.columns if "weather" in c and "ord" in c or c == "matched_row_ord"][0]).toDF("lap", "obs")
    # a lap 30 s between two observations takes the earlier one
    assert seen.count() == 240_000
    assert seen.where(F.col("obs") != F.least(F.floor((F.col("lap") * 15 + 29) / 60), F.lit(59_999))).count() == 0
