import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshape.functions.timeparse import (
    day_label, epoch_seconds_of_text, floor_epoch_seconds, parse_event_time,
)

FEB1 = 1706745600  # 2024-02-01T00:00:00Z

CASES = [
    ("2024-02-01T00:00:00Z", FEB1),
    ("2024-02-01T00:00:00.999Z", FEB1),
    ("2024-02-01T01:00:00+01:00", FEB1),
    ("2024-01-31T19:00:00-05:00", FEB1),
    ("2024-02-01 00:00:00", FEB1),
    ("2024-02-01T00:00:00", FEB1),
    ("1706745600", FEB1),
    ("1706745600123", FEB1),
    ("7", 7),
    ("99999999999", 99999999999),
    ("170674560012345", None),
    ("N/A", None),
    ("NaN", None),
    ("", None),
    ("yesterday", None),
    ("0000-00-00", None),
    ("31/01/2024 13:45", None),
    ("2024-13-45T99:00:00Z", None),
    ("2024-02-30T00:00:00Z", None),
    (" 2024-02-01T00:00:00Z", None),
    ("2024-02-01T00:00:00Z ", None),
    ("-1706745600", None),
    ("2024-02-01 00:00:00\n", None),
    ("1706745600\n", None),
    ("2024-02-01 00:00:00+0100", None),
    ("2024-02-01T00:00:00ZZ", None),
    ("2024-02-01T24:00:00Z", None),
    ("2024-02-01T00:00:00+01:00Z", None),
    ("2024-02-01T00:00:00z", None),
    ("2024-02-01", None),
    ("2024-2-1 00:00:00", None),
    ("2024-02-01T00:00", None),
    ("2024-02-01T00:00:00 UTC", None),
    ("2024-02-01T00:00:00+18:01", None),
    ("2024-02-01T00:00:60Z", None),
    ("0000-01-01 00:00:00", -62167219200),
    ("+12024-02-01 00:00:00", FEB1 + 25 * 146097 * 86400),
    ("+12024-02-01T00:00:00Z", None),
    (None, None),
]


def test_epoch_seconds(spark):
    df = spark.createDataFrame([(c,) for c, _ in CASES], "created string")
    got = [r[0] for r in df.select(epoch_seconds_of_text("created")).collect()]
    assert got == [want for _, want in CASES]


def test_text_without_offset_is_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-02-01 00:00:00",), ("2024-02-01T00:00:00.25",)], "created string")
        got = df.select(epoch_seconds_of_text("created"), F.unix_micros(parse_event_time("created"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [tuple(r) for r in got] == [(FEB1, FEB1 * 10**6), (FEB1, FEB1 * 10**6 + 250_000)]


def test_times_are_cast_and_not_rewritten(spark):
    df = spark.createDataFrame([("2024-02-01 00:00:00",)], "created string").select(epoch_seconds_of_text("created"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_" not in plan and "gettimestamp" not in plan


def test_timestamp_keeps_microseconds(spark):
    df = spark.createDataFrame([("2024-02-01T00:00:00.1234567Z",), ("2024-02-01T00:00:00.5+01:00",),
                                ("1706745600123",), ("bad",)], "created string")
    got = [r[0] for r in df.select(parse_event_time("created")).collect()]
    utc = dt.timezone.utc
    want = [dt.datetime(2024, 2, 1, 0, 0, 0, 123456, tzinfo=utc),
            dt.datetime(2024, 1, 31, 23, 0, 0, 500000, tzinfo=utc),
            dt.datetime(2024, 2, 1, 0, 0, 0, 123000, tzinfo=utc), None]
    got = [g.replace(tzinfo=utc) if g else None for g in got]
    assert got == want


def test_floor_seconds_before_1970(spark):
    df = spark.createDataFrame([("1969-12-31T23:59:59.5Z",), ("1970-01-01T00:00:00.5Z",)], "created string")
    got = [r[0] for r in df.select(floor_epoch_seconds(parse_event_time("created"))).collect()]
    assert got == [-1, 0]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_day_label_ignores_session_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(FEB1,), (FEB1 - 1,), (-1,), (None,)], "s bigint")
        got = [r[0] for r in df.select(day_label("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024 02 01", "2024 01 31", "1969 12 31", None]


def test_parse_never_errors_in_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([("2024-99-99T00:00:00Z",), ("99999999999999999999",)], "created string")
    assert df.select(epoch_seconds_of_text("created"), parse_event_time(F.col("created"))).collect()
