"""Column rules on hand-made values, including awkward ones.

The phone numbers, dates and ids here are made up for the test; some are malformed on purpose.
"""

import datetime as dt

from pyspark.sql import functions as F

from workforce.functions.dates import default_datetime_text, parse_request_date
from workforce.functions.text import (is_numeric_text, matches_like, mobile_ok, text_before,
                                      text_key)


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_text_key_ignores_case_and_trailing_blanks_only(spark):
    assert _one(spark, ["Dhaka ", " Dhaka", "DHAKA", None], text_key) == ["dhaka", " dhaka", "dhaka", None]


def test_mobile_forms(spark):
    values = ["01712 345 678", "01712 345 678  ", "01712345678", "+880 1712 345 678",
              "01712 345 678\n", " 01712 345 678", "01012 345 678", "0171a 345 678", None,
              "０1712 345 678"]
    assert _one(spark, values, mobile_ok) == [True, True, False, False, False, False, True, False,
                                              None, False]
    assert _one(spark, values, lambda c: mobile_ok(c, strict=True))[:7] == [
        True, True, False, False, False, False, False]


def test_request_dates(spark):
    values = ["1/5/2019", "01/05/2019", " 2020-01-05 ", "02/30/2022", "13/1/2020", "2020-1-5", "",
              None, "12/31/2008", "2/29/2024"]
    got = _one(spark, values, parse_request_date)
    assert got == [dt.date(2019, 1, 5), dt.date(2019, 1, 5), dt.date(2020, 1, 5), None, None, None,
                   None, None, dt.date(2008, 12, 31), dt.date(2024, 2, 29)]


def test_numeric_text(spark):
    values = ["123", " -1.5e3 ", "+.5", "1.", ".", "1.2.3", "pending", "12-34", "", None, "1e", "NaN"]
    assert _one(spark, values, is_numeric_text) == [1, 1, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0]


def test_like_without_escape(spark):
    values = ["01852 1", "01852", "0185", "x01852", "a\\b", "a_b", "aXb"]
    assert _one(spark, values, lambda c: matches_like(c, "01852%")) == [True, True, False, False,
                                                                        False, False, False]
    assert _one(spark, values, lambda c: matches_like(c, "a\\b")) == [False] * 4 + [True, False, False]
    assert _one(spark, values, lambda c: matches_like(c, "a_b")) == [False] * 4 + [True, True, True]
    assert _one(spark, ["Baalu", "bAx", "ab"], lambda c: matches_like(c, "ba%", ignore_case=True)) == [
        True, True, False]


def test_text_before_marker(spark):
    values = ["Name@Host", "@host", "no marker", None, "a@b@c", "X AT y"]
    assert _one(spark, values, lambda c: text_before(c, "@")) == ["Name", "", None, None, "a", None]
    assert _one(spark, values, lambda c: text_before(c, "at")) == [None, None, None, None, None, "X "]


def test_default_datetime_text(spark):
    stamps = [dt.datetime(2024, 9, 4, 15, 7, 59), dt.datetime(2024, 12, 25, 0, 5),
              dt.datetime(2024, 1, 10, 12, 0)]
    got = _one(spark, stamps, default_datetime_text, "v timestamp_ntz")
    assert got == ["Sep  4 2024  3:07PM", "Dec 25 2024 12:05AM", "Jan 10 2024 12:00PM"]
