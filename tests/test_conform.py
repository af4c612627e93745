"""Conforming raw tables to the declared schemas and reading landing CSV files back."""

import datetime as dt

import pytest


def test_strip_and_timestamp_text(spark):
    from pyspark.sql import functions as F

    from pitwall.functions.durations import strip_ws
    from pitwall.functions.timestamps import parse_iso_utc

    vals = [" \t1:40.5\n", "\x0b\f\r x \r", "a b", "", "   ", None, " 2024-8-8T7:05:09.25Z\t", "2024-08-08", "Z", "2024-08-08T17:00Z"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v string")
    got = df.orderBy("i").select(strip_ws("v").alias("s"), parse_iso_utc("v").alias("t")).collect()
    assert [r.s for r in got] == [None if v is None else v.strip(" \t\n\x0b\f\r") for v in vals]
    assert [r.t for r in got] == [None] * 6 + [dt.datetime(2024, 8, 8, 7, 5, 9, 250000), None, None, dt.datetime(2024, 8, 8, 17, 0)]
    assert df.select(F.lit(1)).count() == len(vals)
