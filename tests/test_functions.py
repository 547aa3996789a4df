"""Column functions on small hand-made inputs, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kioskpulse.functions import (
    drop_error_keys,
    duration_seconds,
    format_amount,
    json_string_list,
    parse_timestamp,
    session_key,
    utc_date,
    weekday_monday0,
)

UTC = dt.timezone.utc


def micros(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(F.unix_micros(parse_timestamp("t"))).collect()]


def test_parse_timestamp_accepts_full_date_times_only(spark):
    texts = [
        "2024-06-05T06:00:00.000+07:00",
        "2024-06-05T06:00:00.123Z",
        "2024-06-05 06:00:00",
        "2024-06-05T06:00:00.5-03:30",
        "10:00:00",
        "",
        "undefined",
        "NaN",
        "Invalid Date",
        "2024-02-30T01:00:00Z",
        " 2024-06-05T06:00:00Z",
        None,
    ]
    got = micros(spark, texts)
    expect = [
        dt.datetime(2024, 6, 4, 23, 0, tzinfo=UTC),
        dt.datetime(2024, 6, 5, 6, 0, 0, 123000, tzinfo=UTC),
        dt.datetime(2024, 6, 5, 6, 0, tzinfo=UTC),
        dt.datetime(2024, 6, 5, 9, 30, 0, 500000, tzinfo=UTC),
    ]
    assert got[:4] == [int(e.timestamp() * 1_000_000) for e in expect]
    assert got[4:] == [None] * 8


def test_date_and_weekday_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Jakarta")
    try:
        df = spark.createDataFrame([("2024-06-05T06:00:00.000+07:00",)], "t string")
        row = df.select(utc_date(parse_timestamp("t")).alias("d")).first()
        assert row["d"] == dt.date(2024, 6, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    days = spark.createDataFrame([(dt.date(2024, 7, 1),), (dt.date(2024, 7, 7),)], "d date")
    assert [r[0] for r in days.select(weekday_monday0("d")).collect()] == [0, 6]


def test_duration_keeps_fraction_and_sign(spark):
    df = spark.createDataFrame(
        [("2024-01-01T00:00:00.250Z", "2024-01-01T00:00:01.750Z"), ("2024-01-01T00:00:01.750Z", "2024-01-01T00:00:00.250Z"),
         ("junk", "2024-01-01T00:00:00Z")],
        "s string, e string",
    )
    got = [r[0] for r in df.select(duration_seconds(parse_timestamp("s"), parse_timestamp("e"))).collect()]
    assert got == [1.5, -1.5, None]


def test_json_string_list(spark):
    # Made-up link lists, including a quote, a newline, non-ASCII text and a null element.
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,), (['x"y', "é\n", None],)], "u array<string>")
    got = [r[0] for r in df.select(json_string_list("u")).collect()]
    assert got == ['["a", "b"]', "[]", "[]", '["x\\"y", "é\\n", null]']


def test_drop_error_keys_is_case_sensitive(spark):
    df = spark.createDataFrame(
        [({"errorMsg": "x", "printError": "y", "errorCode": "E1", "startTime": "t"},), (None,), ({"errorA": "1"},)],
        "p map<string,string>",
    )
    got = [r[0] for r in df.select(drop_error_keys("p")).collect()]
    assert got == [{"printError": "y", "startTime": "t"}, None, {}]


def test_format_amount_rounds_half_even_from_binary(spark):
    df = spark.createDataFrame([(1234.125,), (1234.5,), (None,), (-1234567.005,), (0.015,)], "x double")
    grouped = [r[0] for r in df.select(format_amount("x")).collect()]
    plain = [r[0] for r in df.select(format_amount("x", grouping=False, null_text="")).collect()]
    assert grouped == ["1,234.12", "1,234.50", "N/A", "-1,234,567.00", "0.01"]
    assert plain == ["1234.12", "1234.50", "", "-1234567.00", "0.01"]


def test_session_key_keeps_prefixes_and_short_ids(spark):
    df = spark.createDataFrame([("abc123_01_x",), ("gif/abc123_x",), ("ab",), (None,), ("éàü123_1",)], "p string")
    assert [r[0] for r in df.select(session_key("p")).collect()] == ["abc123", "gif/ab", "ab", None, "éàü123"]
