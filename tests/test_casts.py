"""Strict casts and the completion rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from campusflow.functions import casts


def _one(spark, value, ddl, expr):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("v")).first().v


@pytest.mark.parametrize("text,expected", [(" 42 ", 42), ("\t7\n", 7), ("+12", 12), ("-3", -3),
                                           ("0000000000042", 42), ("2147483647", 2147483647), (None, None)])
def test_text_to_int(spark, text, expected):
    assert _one(spark, text, "a string", casts.to_int32("a", StringType(), "t.a")) == expected


@pytest.mark.parametrize("text", ["1.5", "", "3000000000", "x7", "1 2", "-2147483649"])
def test_bad_text_fails(spark, text):
    with pytest.raises(Exception, match="cannot convert t.a"):
        _one(spark, text, "a string", casts.to_int32("a", StringType(), "t.a"))


def test_bigint_range(spark):
    assert _one(spark, 2147483647, "a bigint", casts.to_int32("a", LongType(), "t.a")) == 2147483647
    with pytest.raises(Exception, match="cannot convert"):
        _one(spark, 3000000000, "a bigint", casts.to_int32("a", LongType(), "t.a"))


@pytest.mark.parametrize("text,expected", [
    ("2025-09-01 23:59:59", dt.date(2025, 9, 1)), ("2025-09-01", dt.date(2025, 9, 1)),
    ("2025-09-01T10:00", dt.date(2025, 9, 1)), ("2024-02-29", dt.date(2024, 2, 29)), (None, None)])
def test_iso_dates(spark, text, expected):
    assert _one(spark, text, "a string", casts.to_date_strict("a", StringType(), "t.a")) == expected


@pytest.mark.parametrize("text", ["2025-02-30", "20250901", "2025-09", " 2025-09-01", "2025-09-01 junk"])
def test_bad_dates_fail(spark, text):
    with pytest.raises(Exception, match="cannot convert"):
        _one(spark, text, "a string", casts.to_date_strict("a", StringType(), "t.a"))


def test_validity_flags(spark):
    df = spark.createDataFrame([(" 5 ",), ("1.5",), (None,)], "a string")
    got = [r.v for r in df.select(casts.int32_is_valid("a", StringType()).alias("v")).collect()]
    assert got == [True, False, None]


@pytest.mark.parametrize("num,den,expected", [(1, 8, Decimal("0.13")), (29, 200, Decimal("0.15")),
                                              (2, 3, Decimal("0.67")), (1, 3, Decimal("0.33")),
                                              (0, 5, Decimal("0.00")), (5, 5, Decimal("1.00")), (1, 0, None)])
def test_rounded_fraction(spark, num, den, expected):
    df = spark.createDataFrame([(num, den)], "n bigint, d bigint")
    out = df.select(casts.rounded_fraction(F.col("n"), F.col("d")).alias("r"))
    assert out.first().r == expected
    assert str(out.schema["r"].dataType) == "DecimalType(23,2)"


def test_bad_user_id_on_a_view_without_lesson_fails(spark):
    from campusflow.operators.star import fact_lesson_views
    lessons = spark.createDataFrame([(1, 2)], "lesson_id int, course_id int")
    for lesson in (None, 7, 1):
        views = spark.createDataFrame([(2 ** 40, lesson, None), (1, 1, None)], "user_id bigint, lesson_id bigint, viewed_at timestamp_ntz")
        with pytest.raises(Exception, match="cannot convert lesson_views.user_id"):
            fact_lesson_views(views, lessons, check_dropped=True).collect()
