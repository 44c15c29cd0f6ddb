"""Day counts and dates: table-driven cases, including the exporter's odd forms."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetsync.functions.parse import DAY_FIRST, parse_days, parse_timestamp
from fleetsync.functions.text import is_blank, text_key, trim_spaces

DAYS = [
    ("3 days", 3), ("3days", 3), ("3 DAYS", 3), ("1 day", 1), (" 12 ", 12), ("7", 7), ("-2", -2),
    ("3 dáys", 3), ("3.5 days", None), ("1e2 days", None), ("3 dias", None), ("72 hours", None),
    ("n/a", None), ("days", None), ("", None), ("   ", None), (None, None), ("2147483648", None),
    ("2147483647 days", 2147483647), ("1 day days", 1),
]


@pytest.mark.parametrize("text,expected", DAYS)
def test_parse_days(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_days("t")).collect()[0][0] == expected


STAMPS = [
    ("2026-01-05", dt.datetime(2026, 1, 5)),
    ("2026-01", dt.datetime(2026, 1, 1)),
    ("2026-01-05 08:30:15", dt.datetime(2026, 1, 5, 8, 30, 15)),
    ("2026-01-05T08:30", dt.datetime(2026, 1, 5, 8, 30)),
    ("2026-01-05T08:30:15.1234567", dt.datetime(2026, 1, 5, 8, 30, 15, 123456)),
    ("2026-01-05T08:30:15-03:00", dt.datetime(2026, 1, 5, 8, 30, 15)),
    ("2026-01-05T08:30:15Z", dt.datetime(2026, 1, 5, 8, 30, 15)),
    (" 2026-01-05 ", dt.datetime(2026, 1, 5)),
    ("2026-02-30", None), ("02/03/2026", None), ("08:30", None), ("not a date", None),
    ("N/D", None), ("", None), (None, None),
]


@pytest.mark.parametrize("text,expected", STAMPS)
def test_parse_timestamp(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_timestamp("t")).collect()[0][0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [("02/03/2026", dt.datetime(2026, 3, 2)), ("30/02/2026", None), ("2026-01-05", dt.datetime(2026, 1, 5)),
     ("2/3/2026", None)],
)
def test_parse_timestamp_day_first(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_timestamp("t", [DAY_FIRST])).collect()[0][0] == expected


def test_parsing_ignores_the_session_time_zone(spark):
    df = spark.createDataFrame([("2026-10-18 00:30:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    a = df.select(parse_timestamp("t", [DAY_FIRST])).collect()[0][0]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    b = df.select(parse_timestamp("t", [DAY_FIRST])).collect()[0][0]
    assert a == b == dt.datetime(2026, 10, 18, 0, 30)


def test_trim_strips_spaces_only(spark):
    df = spark.createDataFrame([("  a\t ",), ("   ",), (None,)], "t string")
    assert [r[0] for r in df.select(trim_spaces("t")).collect()] == ["a\t", "", None]


def test_blank_covers_null_empty_and_spaces_but_not_tabs(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("\t",)], "t string")
    assert [r[0] for r in df.select(is_blank("t")).collect()] == [True, True, True, False]


def test_text_key_ignores_case_accents_and_trailing_spaces(spark):
    df = spark.createDataFrame([("Clínica São José",), ("CLINICA SAO JOSE  ",), ("  clinica sao jose",)], "t string")
    keys = df.groupBy(text_key("t")).count().collect()
    # A leading space still makes a different name.
    assert sorted(r["count"] for r in keys) == [1, 2]
    nfd = "São"
    pair = spark.createDataFrame([("São", nfd)], "a string, b string")
    assert pair.select(text_key("a") == text_key("b")).collect()[0][0] is True
