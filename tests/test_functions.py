"""Column expressions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from paddock.functions import (
    completed_years, parse_date, parse_integer, parse_truncated,
    round_half_even, round_percent, round_ratio,
)
from paddock.functions.parsing import clean_text
from paddock.plans.dimensions import full_name


def test_null_tokens_become_null(spark):
    rows = [("\\N",), ("NA",), ("NULL",), ("",), ("nan",), ("None",), ("n/a",), ("x",), (" NA",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(clean_text(F.col("s"))).collect()]
    assert got == [None] * 7 + ["x", " NA"]


def test_integer_and_truncated_numbers(spark):
    rows = [("44",), (" 44",), ("44.0",), ("1:5490740",), ("\\N",), ("5490740.0",), ("-3.7",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(parse_integer(F.col("s")), parse_truncated(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [
        (44, 44), (44, 44), (None, 44), (None, None), (None, None), (None, 5490740), (None, -3)]


def test_dates_must_be_valid_iso_calendar_dates(spark):
    rows = [("2023-02-28",), ("2023-02-30",), ("31/06/2020",), ("2023-2-1",), ("\\N",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_date(F.col("s"))).collect()]
    assert got == [dt.date(2023, 2, 28), None, None, None, None]


def test_full_name_never_null(spark):
    rows = [(None, "Lee"), (None, None), ("\tAna ", " Ruiz\t"), ("Jo", None)]
    got = [r[0] for r in spark.createDataFrame(rows, "f string, s string")
           .select(full_name(F.col("f"), F.col("s"))).collect()]
    assert got == ["Lee", "", "Ana   Ruiz", "Jo"]


def test_exact_rounding_half_away_from_zero(spark):
    rows = [(23, 80), (-23, 80), (1, 8), (-1, 8), (5, 0), (2, 3)]
    df = spark.createDataFrame(rows, "k long, n long")
    got = df.select(round_percent(F.col("k"), F.col("n")),
                    round_ratio(F.col("k"), F.col("n"), 2, 6)).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("28.8"), Decimal("0.29")), (Decimal("-28.8"), Decimal("-0.29")),
        (Decimal("12.5"), Decimal("0.13")), (Decimal("-12.5"), Decimal("-0.13")),
        (None, None), (Decimal("66.7"), Decimal("0.67"))]


def test_half_even_rounding_of_doubles(spark):
    got = [r[0] for r in spark.createDataFrame([(0.25,), (0.35,), (-0.25,), (6.25,)], "x double")
           .select(round_half_even(F.col("x"))).collect()]
    assert got == [0.2, 0.4, -0.2, 6.2]


def test_completed_years_leap_day(spark):
    rows = [(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 3, 1)),
            (dt.date(1990, 6, 15), dt.date(2020, 6, 15)), (dt.date(1990, 6, 16), dt.date(2020, 6, 15))]
    got = [r[0] for r in spark.createDataFrame(rows, "b date, d date")
           .select(completed_years(F.col("b"), F.col("d"))).collect()]
    assert got == [0, 1, 30, 29]


def test_lap_time_text_to_exact_seconds(spark):
    from paddock.plans.qualifying import lap_seconds_text
    texts = ["1:49.094", "49.5", "\\N", "", "2:05", "1:2:3", "abc", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(lap_seconds_text(F.col("t"))).collect()]
    assert got == [Decimal("109.094"), Decimal("49.500"), None, None, Decimal("125.000"),
                   None, None, None]
