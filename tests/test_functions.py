"""Column functions on small made-up values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from melodex.functions import clean_title, iso8601_seconds, norm, parse_release_date, strip_marks


def _eval(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_clean_title(spark):
    got = _eval(spark, ["  Hit 🎵  #Pop (Live)! ", "Don't Stop - Beyoncé", "🎵", None,
                        "a\u00a0\u2003b\x1ec", "\u00e9t\u00e9 e\u0301"], clean_title)
    assert got == ["Hit Pop Live!", "Dont Stop - Beyoncé", "", None, "a b c", "\u00e9t\u00e9 e"]


def test_clean_title_is_idempotent(spark):
    values = ["  Hit 🎵  #Pop (Live)! ", "x\t\ty | z // w", "Ⅻ № 5 ½"]
    once = _eval(spark, values, clean_title)
    assert _eval(spark, once, clean_title) == once


def test_iso_durations(spark):
    got = _eval(spark, ["PT4M13S", "P1DT2H", "P0D", "PT1.5S", "junk", "P", "PT", "P1W", None], iso8601_seconds)
    assert got == [253.0, 93600.0, 0.0, 1.5, None, None, None, 604800.0, None]


def test_release_dates(spark):
    got = _eval(spark, ["2019", "2020-05", "2021-02-30", "2024-02-29", "0000", "0000-01-05", "",
                        " 2019", "2019 ", "2019\n", None], parse_release_date)
    assert got == [dt.date(2019, 1, 1), None, None, dt.date(2024, 2, 29), None, None, None, None, None, None, None]


def test_norm_and_strip(spark):
    assert _eval(spark, [' "Glow" (Live) - X ', None], norm) == ['glow live  x', None]
    assert _eval(spark, [' A-b ', "\tT "], strip_marks) == [' ab ', "\tt "]
    assert _eval(spark, ["\tT "], norm) == ["\tt"]
