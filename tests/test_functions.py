"""Golden cases of the column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.functions import (
    agency_label, clock_label, clock_text, delay_band, delay_label, haversine_m,
    hex_to_rgb, latest_report_date, local_time, nearest_delay, reverse_bearing, service_seconds,
)

# (zone, scheduled clock, observed epoch, expected delay seconds)
DELAY_CASES = [
    ("America/Phoenix", "08:00:00", 1704207750, 150.0),
    ("America/Phoenix", "08:00:00", 1704207480, -120.0),
    ("America/Phoenix", "24:05:00", 1704179220, 120.0),
    ("America/Phoenix", "24:05:00", 1704178680, -420.0),
    ("America/Phoenix", "23:55:00", 1704178980, 480.0),
    ("America/Phoenix", "00:00:00", 1704222000, 43200.0),
    ("America/Phoenix", "20:00:00", 1704207600, 43200.0),
    ("America/Phoenix", "7:05:00", 1704204360, 60.0),
    ("America/Phoenix", "49:00:00", 1704182460, 60.0),
    ("America/Phoenix", None, 1704207600, None),
    ("America/New_York", "02:30:00", 1710055860, 60.0),
    ("America/New_York", "01:30:00", 1730611860, 60.0),
    ("America/New_York", "01:30:00", 1730615460, 3660.0),
]


def test_arrival_delay_golden(spark):
    df = spark.createDataFrame(DELAY_CASES, "tz string, clock string, epoch long, want double")
    secs = service_seconds("clock")
    day = F.to_date(local_time("epoch", "tz"))
    got = df.select("want", nearest_delay("epoch", day, secs, "tz").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]



@pytest.mark.parametrize(
    "text,seconds,clock",
    [("25:10:00", 4200, "01:10:00"), ("1:10:00", 4200, "01:10:00"), ("7:05:00", 25500, "07:05:00"),
     (" 08:00:00 ", 28800, "08:00:00"), ("", None, None), (None, None, None), ("8:0:00", None, None),
     ("08:60:00", None, None), ("abc", None, None), ("48:00:01", 1, "00:00:01")],
)
def test_service_seconds(spark, text, seconds, clock):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(service_seconds("t").alias("s")).select("s", clock_text("s").alias("c")).first()
    assert (r.s, r.c) == (seconds, clock)


def test_local_time_ignores_session_zone(spark):
    df = spark.createDataFrame([(1704207750, "America/Phoenix")], "e long, tz string")
    assert df.select(local_time("e", "tz")).first()[0] == dt.datetime(2024, 1, 2, 8, 2, 30)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        assert df.select(local_time("e", "tz")).first()[0] == dt.datetime(2024, 1, 2, 8, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")


def test_scalars(spark):
    df = spark.createDataFrame([(1,)], "x int")
    r = df.select(
        haversine_m(F.lit(33.4484), F.lit(-112.0740), F.lit(42.3601), F.lit(-71.0589)).alias("d"),
        hex_to_rgb(F.lit("371D4F")).alias("rgb"),
        hex_to_rgb(F.lit("#00ff7f")).alias("rgb2"),
        hex_to_rgb(F.lit("12345")).alias("bad"),
        agency_label(F.lit("SunvaleTransit")).alias("label"),
        delay_label(F.lit(12.3), F.lit(4.5)).alias("dl"),
        delay_label(F.lit(12.3), F.lit(None).cast("double")).alias("dl1"),
    ).first()
    assert r.d == pytest.approx(3693712.84, abs=0.01)
    assert r.rgb == [55, 29, 79] and r.rgb2 == [0, 255, 127] and r.bad is None
    assert r.label == "Sunvale Transit"
    assert r.dl == "12.30 ± 4.50" and r.dl1 == "12.30"


def test_bearing_clock_and_bands(spark):
    df = spark.createDataFrame([(270.0,), (None,), (-200.0,)], "b double")
    assert [r[0] for r in df.select(reverse_bearing("b")).collect()] == [90.0, 180.0, 340.0]
    t = spark.createDataFrame([(1704207750 + 7 * 3600 + 300,), (1704178980,)], "e long")
    labels = [r[0] for r in t.select(clock_label("e", F.lit("America/Phoenix"))).collect()]
    assert labels == ["3:07 PM", "12:03 AM"]
    s = spark.createDataFrame([(x,) for x in (0.0, 0.125, 0.2, 0.5, 0.74, 0.875, 1.0)], "s double")
    bands = [r[0] for r in s.select(delay_band("s")).collect()]
    assert bands == ["Very Early", "Early", "Early", "On Time", "Late", "Very Late", "Very Late"]


def test_latest_report_date(spark):
    df = spark.createDataFrame([(1704207750,), (1704178980,)], "e long")
    got = [r[0] for r in df.select(latest_report_date("e", F.lit("America/Phoenix"))).collect()]
    # 08:02 local: yesterday; 00:03 local (before 03:00): the day before yesterday.
    assert got == [dt.date(2024, 1, 1), dt.date(2023, 12, 31)]
