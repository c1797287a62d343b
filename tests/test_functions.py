"""Column helpers: strict parsing, lenient numbers, formatting, time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import (
    compact_utc_time,
    file_safe_key,
    finite_number,
    iso_instant,
    lenient_date,
    lenient_number,
    new_york_time,
    plain_number_text,
    strip_ws,
)
from tidemark.operators.topics import match_topics


def _col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_compact_time_is_strict(spark):
    got = [r[0] for r in _col(spark, ["20241215T143052Z", "20241215T143052Z ", "20240230T000000Z", "2024-07-03 10:22:00"])
           .select(compact_utc_time("x")).collect()]
    assert got == [dt.datetime(2024, 12, 15, 14, 30, 52), None, None, None]


def test_finite_and_lenient_numbers(spark):
    vals = [" 1.25 ", "NaN", "inf", "1_000", "abc", "-", ".", "n/a", "", "1,234.5", "0x1p3", "1d", "+3.", ".5"]
    fin = [r[0] for r in _col(spark, vals).select(finite_number("x")).collect()]
    assert fin == [1.25, None, None, None, None, None, None, None, None, None, None, None, 3.0, 0.5]
    len_ = [r[0] for r in _col(spark, ["1,234.5", "N/A", "null"]).select(lenient_number("x")).collect()]
    assert len_ == [1234.5, None, None]


def test_lenient_date_and_iso_instant(spark):
    d = [r[0] for r in _col(spark, ["2024-1-5", "2024-01-05T10:00", "05/01/2024", "2024-13-01"])
         .select(lenient_date("x")).collect()]
    assert d == [dt.date(2024, 1, 5), dt.date(2024, 1, 5), None, None]
    t = [r[0] for r in _col(spark, ["2024-07-01T00:51:43.782508Z", "2024-07-01T00:51:43+00:00", "2024-07-01",
                                     "2024-07-01T00:51:43.1234567Z", "junk"]).select(iso_instant("x")).collect()]
    assert t[0] == dt.datetime(2024, 7, 1, 0, 51, 43, 782508) and t[1] == dt.datetime(2024, 7, 1, 0, 51, 43)
    assert t[2:] == [None, None, None]


def test_new_york_autumn_hour_repeats(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 11, 3, 5, 30),), (dt.datetime(2024, 11, 3, 6, 30),)], "x timestamp")
    ny = [r[0] for r in df.select(new_york_time("x")).collect()]
    assert ny == [dt.datetime(2024, 11, 3, 1, 30)] * 2


def test_number_text_and_file_keys(spark):
    vals = [13486900.0, 84.62000274658203, 0.001953125, None]
    got = [r[0] for r in _col(spark, vals, "double").select(plain_number_text("x")).collect()]
    assert got == ["13486900", "84.62000275", "0.00195312", None]
    keys = [r[0] for r in _col(spark, ["DGS10", "a/b c", "é-x_1"]).select(file_safe_key("x")).collect()]
    assert keys == ["DGS10", "a_b_c", "é-x_1"]


def test_strip_unicode_white_space(spark):
    got = [r[0] for r in _col(spark, ["\t x 　", "\x1f y\n"]).select(strip_ws("x")).collect()]
    assert got == ["x", "y"]


def test_topic_rules_whole_words(spark):
    titles = [("1", "Fed signals  RATE\tCUT soon"), ("2", "Federal Reserve eyes CPI"), ("3", "Federal Reserve meets"),
              ("4", "QEII sails"), ("5", None), ("6", "hawkish tone; dovish hopes")]
    df = spark.createDataFrame(titles, "article_id string, title string")
    got = sorted((r.article_id, r.topic) for r in match_topics(df).collect())
    assert got == [("1", "rate_decision"), ("2", "inflation_fed"), ("6", "monetary_policy")]
