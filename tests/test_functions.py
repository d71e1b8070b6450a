"""Parsing rules on hand-made values, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions import email_key, is_valid_price, parse_price, parse_ymd_timestamp, price_problem, split_full_name
from larder.functions.dates import date_partition_columns, file_day


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"x {kind}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize("text", ["2022-09-01", "2022-9-1", "2022-Sep-01", "2022-sep-1", " 2022-09-01 ", "\t2022-SEP-1"])
def test_dates_that_parse(spark, text):
    assert _one(spark, parse_ymd_timestamp, text) == dt.datetime(2022, 9, 1)


@pytest.mark.parametrize("text", ["2022/09/01", "2022-02-30", "2022-September-01", "2022-09-01 10:00:00",
                                  "", None, "01.09.2022", "2022-13-01", "22-09-01", "2022-Sept-01"])
def test_dates_that_do_not_parse(spark, text):
    assert _one(spark, parse_ymd_timestamp, text) is None


def test_leap_day(spark):
    assert _one(spark, parse_ymd_timestamp, "2024-Feb-29") == dt.datetime(2024, 2, 29)
    assert _one(spark, parse_ymd_timestamp, "2023-02-29") is None


@pytest.mark.parametrize("text, value", [("12.5", 12.5), ("1e3", 1000.0), (".5", 0.5), ("-3", -3.0),
                                         (" 629.50", 629.5), ("6.3e+02", 630.0), ("1.", 1.0), ("+7", 7.0)])
def test_valid_prices(spark, text, value):
    assert _one(spark, is_valid_price, text) is True
    assert _one(spark, parse_price, text) == value


def test_special_prices(spark):
    import math
    assert math.isnan(_one(spark, parse_price, "NaN"))
    assert _one(spark, parse_price, "inf") == float("inf")
    assert _one(spark, parse_price, "-Infinity") == float("-inf")


@pytest.mark.parametrize("text", ["12$", "12.5 USD", "1,200", "12d", "0x1p3", "1_000", "n/a", "", None, "629.50$"])
def test_invalid_prices(spark, text):
    assert _one(spark, is_valid_price, text) is False
    assert _one(spark, parse_price, text) is None


def test_price_problem(spark):
    assert _one(spark, price_problem, None) == "missing"
    assert _one(spark, price_problem, "   ") == "missing"
    assert _one(spark, price_problem, "n/a") == "unreadable"
    assert _one(spark, price_problem, "12") is None


@pytest.mark.parametrize("name, first, last", [("A B", "A", "B"), ("A B C", "A", "B"), ("A", "A", None),
                                               ("A  B", "A", ""), (" A B", "", "A"), (None, None, None)])
def test_split_full_name(spark, name, first, last):
    row = spark.createDataFrame([(name,)], "n string").select(*split_full_name("n")).first()
    assert (row[0], row[1]) == (first, last)


def test_email_key(spark):
    assert _one(spark, email_key, "  A.B@X.com ") == "a.b@x.com"
    assert _one(spark, email_key, "   ") is None
    assert _one(spark, email_key, None) is None


def test_file_day_and_partition_columns(spark):
    assert _one(spark, file_day, "sales/2022-08-03/store_1__sales.csv") == dt.date(2022, 8, 3)
    assert _one(spark, file_day, "no-day-here.csv") is None
    row = spark.createDataFrame([(dt.date(2022, 8, 1),)], "d date").select(*date_partition_columns("d")).first()
    assert (row.year, row.month, row.day) == ("2022", "08", "01")
