"""Event-time parsing and window arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.times import (
    iso_millis_text,
    parse_attribute_time,
    parse_iso_timestamp,
    utc_date,
    window_end,
    window_start,
)

UTC = dt.timezone.utc


def _ts(*a):
    return dt.datetime(*a)


def test_iso_forms(spark):
    vals = [
        "2024-03-01T12:34:28.724Z",
        "2024-03-01T12:34:28Z",
        "2024-03-01T12:34:28.724567Z",
        "2024-03-01T14:34:28.724+02:00",
        "2024-03-01 12:34:28.724",
        "",
        None,
        "2024-02-30T00:00:00Z",
        "12:00:00",
        "2024-03-01",
    ]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    want = _ts(2024, 3, 1, 12, 34, 28, 724000)
    assert got[:4] == [want, _ts(2024, 3, 1, 12, 34, 28), want, want]
    assert got[4:] == [None] * 6


def test_attribute_time(spark):
    vals = ["1709318568406", "2024-03-01T18:42:48.406Z", "not-a-time", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r[0] for r in df.select(parse_attribute_time(F.col("t"))).collect()]
    want = _ts(2024, 3, 1, 18, 42, 48, 406000)
    assert got == [want, want, None, None]


def test_windows_are_epoch_aligned_and_half_open(spark):
    df = spark.createDataFrame([(_ts(2024, 3, 1, 10, 5, 0),), (_ts(2024, 3, 1, 10, 5, 59, 999999),)], "t timestamp")
    rows = df.select(window_start(F.col("t"), 60), window_end(F.col("t"), 60), window_start(F.col("t"), 7 * 60)).collect()
    for r in rows:
        assert r[0] == _ts(2024, 3, 1, 10, 5) and r[1] == _ts(2024, 3, 1, 10, 6)
        # 7-minute windows count from the epoch, not from the hour.
        epoch_minutes = int((_ts(2024, 3, 1, 10, 5) - _ts(1970, 1, 1)).total_seconds() // 60)
        assert r[2] == _ts(1970, 1, 1) + dt.timedelta(minutes=epoch_minutes - epoch_minutes % 7)


def test_text_and_date_ignore_session_zone(spark):
    df = spark.createDataFrame([(_ts(2024, 3, 1, 23, 30),)], "t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Same instant, now read through a different session zone.
        df2 = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 30, tzinfo=UTC),)], "t timestamp")
        r = df2.select(iso_millis_text(F.col("t")), utc_date(F.col("t"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r[0] == "2024-03-01T23:30:00.000Z"
    assert r[1] == dt.date(2024, 3, 1)
    assert df.count() == 1


def test_zone_less_times_are_read_as_utc(spark):
    from eventide.functions.times import utc_instants

    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            df = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-01 12:00:00' AS t, TIMESTAMP_NTZ '2024-07-01 23:30:00' AS u")
            r = utc_instants(df, "t", "u").select(F.unix_micros("t").alias("t"), F.unix_micros("u").alias("u")).first()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert r.t == int((_ts(2024, 3, 1, 12) - _ts(1970, 1, 1)).total_seconds()) * 1_000_000, zone
        assert r.u == int((_ts(2024, 7, 1, 23, 30) - _ts(1970, 1, 1)).total_seconds()) * 1_000_000, zone
