"""Column functions: null tokens, blanks, numbers, event times and UTC text."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from adledger.functions.numbers import cost_value, count_value, number_greater
from adledger.functions.text import is_blank, null_if_token
from adledger.functions.timestamps import parse_event_time, utc_date, utc_iso_text


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first()[0]


@pytest.mark.parametrize(
    "text,expected",
    [("NA", None), ("", None), ("#N/A", None), ("-nan", None), ("na", "na"), (" NA", " NA"), ("x", "x")],
)
def test_null_tokens(spark, text, expected):
    assert _one(spark, null_if_token, text) == expected


@pytest.mark.parametrize(
    "text,blank",
    [(None, True), ("", True), ("  ", True), ("\t", True), ("　", True), ("\xa0", True), ("NA", True), (" a", False)],
)
def test_blank_ids(spark, text, blank):
    assert _one(spark, is_blank, text) is blank


@pytest.mark.parametrize(
    "text,expected",
    [
        ("10", 10), (" 5 ", 5), ("10.0", 10), ("1e3", 1000), ("120.0", 120), ("-1", -1), ("+7", 7),
        ("10.5", None), ("inf", None), ("NaN", None), ("1d", None), ("1,000", None), ("abc", None),
        ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
        ("99999999999999999999999", None), (None, None), ("", None), (".5", None), ("5.", 5),
    ],
)
def test_count_values(spark, text, expected):
    assert _one(spark, count_value, text) == expected


@pytest.mark.parametrize(
    "text,expected",
    [("12.345", 12.345), ("-0.5", -0.5), ("1e2", 100.0), (" 7.10", 7.1), ("NaN", None), ("x", None),
     ("€4.20", None), ("4,20", None), ("1e400", None), (None, None)],
)
def test_cost_values(spark, text, expected):
    assert _one(spark, cost_value, text) == expected


def test_number_greater_even_when_negative(spark):
    rows = [("0", "-1"), ("11", "10"), ("5", "5"), ("x", "1"), ("13", "12.5")]
    df = spark.createDataFrame(rows, "c string, i string")
    got = [r[0] for r in df.select(number_greater(F.col("c"), F.col("i"))).collect()]
    assert got == [True, True, False, False, True]


UTC = dt.timezone.utc


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-01-01", dt.datetime(2025, 1, 1)),
        ("2025-01-02T00:30:00+01:00", dt.datetime(2025, 1, 1, 23, 30)),
        ("2025-03-01T03:01:07-05:00", dt.datetime(2025, 3, 1, 8, 1, 7)),
        ("2025-03-04 12:00:01", dt.datetime(2025, 3, 4, 12, 0, 1)),
        ("2025-03-04T12:00:01Z", dt.datetime(2025, 3, 4, 12, 0, 1)),
        ("2025-03-04 12:00:01.250000", dt.datetime(2025, 3, 4, 12, 0, 1, 250000)),
        ("2025-03-04 12:00", dt.datetime(2025, 3, 4, 12, 0)),
        (" 2025-03-04 ", dt.datetime(2025, 3, 4)),
        ("2025/03/04 12:00:01", dt.datetime(2025, 3, 4, 12, 0, 1)),
        ("03/04/2025 12:00", dt.datetime(2025, 3, 4, 12, 0)),
        ("01/02/2025", dt.datetime(2025, 1, 2)),
        ("13/02/2025", dt.datetime(2025, 2, 13)),
        ("2025-02-30 10:00:00", None),
        ("2025-04-31", None),
        ("12:30:00", None),
        ("bad-date", None),
        ("not-a-timestamp", None),
        ("2025-03-04 24:00:00", None),
        ("2025-03-04 12:00:60", None),
        ("13/13/2025", None),
        ("2025-03-04\u2028", None),
        ("2025-03-04 12:00:01\u0085", None),
        ("NA", None),
        (None, None),
    ],
)
def test_event_times(spark, text, expected):
    got = spark.createDataFrame([(text,)], "x string").select(
        F.unix_micros(parse_event_time(F.col("x")))
    ).first()[0]
    want = None if expected is None else int(expected.replace(tzinfo=UTC).timestamp() * 1_000_000)
    assert got == want


def test_event_times_ignore_session_zone(spark):
    rows = [("2025-01-02T00:30:00+01:00",), ("2025-01-01",), ("03/04/2025 23:30",)]
    df = spark.createDataFrame(rows, "x string")
    query = df.select(
        F.unix_micros(parse_event_time(F.col("x"))).alias("m"),
        utc_date(parse_event_time(F.col("x"))).cast("string").alias("d"),
        utc_iso_text(parse_event_time(F.col("x"))).alias("t"),
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in query.collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert [r[1] for r in results[0]] == ["2025-01-01", "2025-01-01", "2025-03-04"]
    assert results[0][0][2] == "2025-01-01T23:30:00+00:00"


def test_utc_text_fraction_only_when_present(spark):
    df = spark.createDataFrame(
        [("2025-01-01 00:00:00",), ("2025-01-03 10:11:12.000500",)], "x string"
    ).select(utc_iso_text(parse_event_time(F.col("x"))))
    assert [r[0] for r in df.collect()] == [
        "2025-01-01T00:00:00+00:00",
        "2025-01-03T10:11:12.000500+00:00",
    ]


def test_counts_are_whole_by_their_digits(spark):
    texts = ["1e-30", "1.0000000000000000000001", "0.000e-50", "1200e-2", "12.50e1", "1.25e1", "7.000", "5e-1"]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(count_value(F.col("t")))
    assert [r[0] for r in frame.collect()] == [None, None, 0, 12, 125, None, 7, None]
    pair = spark.createDataFrame([("1e-30", "0")], "a string, b string")
    assert pair.select(number_greater(F.col("a"), F.col("b"))).first()[0]
