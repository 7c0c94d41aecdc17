"""Strict conversions used when raw values enter the typed core layer.

A value that cannot be converted stops the whole query with an error rather
than turning into NULL, whatever ``spark.sql.ansi.enabled`` says. Every helper
returns a built-in SQL expression (built as one expression string, so the
driver spends one call on it), which stays inside whole-stage code
generation; none of them needs Python at run time.

Helpers take a column name and the column's source type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, DecimalType, IntegerType, LongType, ShortType,
                               StringType)

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Text that reads as a base-10 integer: an optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# An ISO calendar date, alone or followed by a space or 'T' and a time of day.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?$"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _stripped(name: str) -> str:
    """SQL text: the value as text without surrounding white space of any kind."""
    return f"regexp_replace(CAST({_q(name)} AS STRING), {_lit(r'^\s+|\s+$')}, '')"


def _fail(label: str, name: str, sql_type: str) -> str:
    return (f"CAST(raise_error(concat({_lit('cannot convert ' + label + ': ')}, "
            f"CAST({_q(name)} AS STRING))) AS {sql_type})")


def _int32_valid_sql(name: str, dtype: DataType) -> str:
    c = _q(name)
    if isinstance(dtype, (IntegerType, ShortType, ByteType)):
        return "TRUE"
    if isinstance(dtype, (LongType, DecimalType)):
        return f"({c} BETWEEN {INT32_MIN} AND {INT32_MAX})"
    text = _stripped(name)
    digits = f"regexp_replace({text}, {_lit('^[+-]?0*')}, '')"
    return (f"(({text}) RLIKE {_lit(INTEGER_TEXT)} AND length({digits}) <= 10 "
            f"AND CAST({text} AS DECIMAL(11,0)) BETWEEN {INT32_MIN} AND {INT32_MAX})")


def int32_is_valid(name: str, dtype: DataType) -> Column:
    """True when a non-NULL value converts to a 32-bit integer (NULL for NULL)."""
    return F.expr(f"CASE WHEN {_q(name)} IS NULL THEN NULL ELSE {_int32_valid_sql(name, dtype)} END")


def to_int32(name: str, dtype: DataType, label: str) -> Column:
    """Convert to ``int``; NULL stays NULL, anything out of range or malformed fails."""
    c = _q(name)
    if isinstance(dtype, IntegerType):
        return F.col(name)
    if isinstance(dtype, (ShortType, ByteType)):
        return F.col(name).cast("int")
    if isinstance(dtype, (LongType, DecimalType)):
        value = f"round({c}, 0)" if isinstance(dtype, DecimalType) else c
        return F.expr(f"CASE WHEN {c} IS NULL THEN NULL "
                      f"WHEN {value} BETWEEN {INT32_MIN} AND {INT32_MAX} THEN CAST({value} AS INT) "
                      f"ELSE {_fail(label, name, 'INT')} END")
    return F.expr(f"CASE WHEN {c} IS NULL THEN NULL "
                  f"WHEN {_int32_valid_sql(name, StringType())} THEN CAST(CAST({_stripped(name)} AS DECIMAL(11,0)) AS INT) "
                  f"ELSE {_fail(label, name, 'INT')} END")


def _iso_date_valid_sql(name: str) -> str:
    c = f"CAST({_q(name)} AS STRING)"
    return (f"({c} RLIKE {_lit(ISO_DATE_TEXT)} "
            f"AND try_to_date(substring({c}, 1, 10), 'yyyy-MM-dd') IS NOT NULL)")


def iso_date_is_valid(name: str) -> Column:
    """True when text starts with a valid ISO date as the core load accepts it."""
    return F.expr(f"CASE WHEN {_q(name)} IS NULL THEN NULL ELSE {_iso_date_valid_sql(name)} END")


def to_date_strict(name: str, dtype: DataType, label: str) -> Column:
    """Convert to ``date``. Text must be an ISO date, optionally with a time of
    day, which is dropped; timestamps keep their wall-clock date."""
    if not isinstance(dtype, StringType):
        return F.col(name).cast("date")
    c = _q(name)
    return F.expr(f"CASE WHEN {c} IS NULL THEN NULL "
                  f"WHEN {_iso_date_valid_sql(name)} THEN try_to_date(substring({c}, 1, 10), 'yyyy-MM-dd') "
                  f"ELSE {_fail(label, name, 'DATE')} END")


def to_wall_clock(c: Column) -> Column:
    """Convert to a timestamp without time zone, keeping the wall-clock value."""
    return c.cast("timestamp_ntz")


def strip_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def rounded_fraction(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, as ``decimal(23, scale)``.

    Exact integer arithmetic for non-negative counts: no floating point, and a
    zero or NULL denominator gives NULL (1/8 gives 0.13, 29/200 gives 0.15).
    """
    factor = 10 ** scale
    den = F.nullif(denominator.cast("long"), F.lit(0))
    x = numerator.cast("long") * (2 * factor) + den
    y = den * 2
    # x - x % y is an exact multiple of y, so the decimal quotient is an exact integer.
    scaled = (x - x % y).cast("decimal(38,0)") / y.cast("decimal(38,0)")
    return (scaled / factor).cast(f"decimal(23,{scale})")
