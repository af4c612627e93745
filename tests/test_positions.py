"""Group positions from range partitions agree with a per-group row number."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pitwall.operators.positions import group_position


def brute_force(df, group, key):
    w = Window.partitionBy(*group).orderBy(key)
    return df.withColumn("pos", F.row_number().over(w) - 1)


def rows_of(df):
    return sorted(tuple(r) for r in df.select("k", "g", "h", "pos").collect())


def test_positions_match_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    keys = rnd.sample(range(100_000), 3000)
    rows = []
    for i, k in enumerate(keys):
        # one group holds about half the rows; a few rows have a NULL group
        g = "hot" if i % 2 == 0 else (None if i % 97 == 0 else f"g{i % 13}")
        rows.append((k, g, i % 3))
    df = spark.createDataFrame(rows, "k bigint, g string, h int")
    got = group_position(df, ["g"], "k", "pos", partitions=16)
    assert got.count() == len(rows)
    assert rows_of(got) == rows_of(brute_force(df, ["g"], "k"))
    got2 = group_position(df, ["g", "h"], "k", "pos", partitions=5)
    assert rows_of(got2) == rows_of(brute_force(df, ["g", "h"], "k"))


def test_positions_on_empty_and_single_row(spark):
    empty = spark.createDataFrame([], "k bigint, g string, h int")
    assert group_position(empty, ["g"], "k", "pos").count() == 0
    one = spark.createDataFrame([(5, "a", 0)], "k bigint, g string, h int")
    assert [r.pos for r in group_position(one, ["g"], "k", "pos").collect()] == [0]


def test_file_order_fallbacks(spark):
    import datetime as dt

    import builders as B
    from pitwall.operators import cleaning

    # track "p" has no time source at all, track "e" has epoch seconds; row_ord is shuffled
    w = B.weather(
        spark,
        [{"row_ord": o, "track": "p", "time_utc_str": "not a time"} for o in (30, 10, 20)]
        + [{"row_ord": 5, "track": "e", "time_utc_seconds": 1_700_000_000}],
    )
    got = {r.row_ord: r.ts for r in cleaning.clean_weather(w).collect()}
    base = dt.datetime(2024, 1, 1)
    assert got[10] == base and got[20] == base + dt.timedelta(seconds=60) and got[30] == base + dt.timedelta(seconds=120)
    assert got[5] == dt.datetime(2023, 11, 14, 22, 13, 20)

    # laps of track "p" have neither hour nor elapsed: 14:00 local plus 120 s per row, then UTC
    laps = B.laps(spark, [{"row_ord": o, "track": "p", "number": 1, "lap_number": None} for o in (7, 3, 5)])
    cal = B.calendar(spark, [{"track": "p", "race_date": dt.date(2025, 5, 1), "utc_offset_minutes": 60}])
    stamped = {r.row_ord: r.lap_ts_utc for r in cleaning.lap_timestamps(laps, cal, cleaning.clean_weather(w)).collect()}
    start = dt.datetime(2025, 5, 1, 13, 0)
    assert stamped == {3: start, 5: start + dt.timedelta(seconds=120), 7: start + dt.timedelta(seconds=240)}

    # NULL lap numbers become the 1-based file-order position among the car's rows
    keys = {r.row_ord: r.lap_number for r in cleaning.resolve_lap_keys(laps).collect()}
    assert keys == {3: 1, 5: 2, 7: 3}


def test_group_aggregates_keep_every_row_and_null_groups(spark):
    from pyspark.sql import functions as F

    from pitwall.operators.groups import attach_group_aggregates

    rows = [(1, "a", 1, 10.0), (2, "a", 1, 14.0), (3, "a", None, 5.0), (4, None, None, 7.0), (5, None, None, 9.0), (6, "b", 2, None)]
    df = spark.createDataFrame(rows, "id int, g string, h int, v double")
    got = {r.id: (r.lo, r.n) for r in attach_group_aggregates(df, ["g", "h"], F.min("v").alias("lo"), F.count("*").alias("n")).collect()}
    assert got == {1: (10.0, 2), 2: (10.0, 2), 3: (5.0, 1), 4: (7.0, 2), 5: (7.0, 2), 6: (None, 1)}


def test_every_row_of_a_large_table_keeps_its_position(spark, tmp_path):
    """More rows than the range sampler reads, from files, with columns that the branches prune differently."""
    from pyspark.sql import functions as F

    from pitwall.operators.positions import group_position

    path = str(tmp_path / "rows")
    ids = spark.range(1_000_000).withColumns({"g": F.xxhash64("id") % 3, "k": F.xxhash64("id", F.lit(1)), "extra": F.md5(F.col("id").cast("string"))})
    ids.write.parquet(path)
    got = group_position(spark.read.parquet(path), ["g"], "k", "position", 16)
    stats = got.groupBy("g").agg(F.count("*").alias("n"), F.count_distinct("position").alias("d"), F.max("position").alias("m")).collect()
    assert sum(r.n for r in stats) == 1_000_000 and all(r.n == r.d == r.m + 1 for r in stats)
    before = got.alias("a").join(got.alias("b"), F.expr("a.g = b.g AND a.position + 1 = b.position"))
    assert before.where("a.k > b.k").count() == 0
