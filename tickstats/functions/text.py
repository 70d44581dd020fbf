"""Column expressions for comma-separated text records.

All helpers return ``Column`` objects built from Spark built-ins, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal numeral: optional minus, ASCII digits, optional fraction.
NUMERAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# A numeral that fits decimal(18,8) without rounding: at most 10 significant
# integer digits and at most 8 fraction digits (trailing zeros aside).
NUMERAL_18_8_PATTERN = r"^-?0*[0-9]{1,10}(\.[0-9]{1,8}0*)?\z"

# A finite decimal number with optional sign and exponent, as in CSV series.
SERIES_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

# 'yyyy-MM-dd HH:mm:ss' with 0 to 6 fraction digits.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Type of decoded tick prices and sizes.
TICK_DECIMAL = DecimalType(18, 8)

# Type used to add prices exactly: wide enough for any realistic price, and a
# window sum over it (precision + 10) still fits Spark's 38 digits.
VALUE_DECIMAL = DecimalType(28, 10)
# Running totals are kept one digit below the maximum so that adding two of
# them never forces Spark to drop fraction digits.
TOTAL_DECIMAL = DecimalType(37, 10)


def strip_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF line endings."""
    return F.regexp_replace(c, r"\r\z", "")


def csv_fields(c: Column) -> Column:
    """Split on every comma, keeping empty fields (no quoting)."""
    return F.split(c, ",", -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (1-based) of a split record, NULL when absent."""
    return F.get(fields, i - 1)


def is_numeral(c: Column) -> Column:
    return F.coalesce(c.rlike(NUMERAL_PATTERN), F.lit(False))


def is_numeral_18_8(c: Column) -> Column:
    return F.coalesce(c.rlike(NUMERAL_18_8_PATTERN), F.lit(False))


def to_tick_decimal(c: Column) -> Column:
    """decimal(18,8) of a numeral that fits without rounding, else NULL."""
    return F.when(is_numeral_18_8(c), c.try_cast(TICK_DECIMAL))


def exact_decimal(c: Column) -> Column:
    """Decimal of a number or numeral for running sums.

    NULL for one that is too large or too finely graded for the type; such
    values are added as doubles.
    """
    exact = c.try_cast(VALUE_DECIMAL)
    return F.when(exact.cast("double") == c.cast("double"), exact)


def double_beyond_decimal(c: Column) -> Column:
    """The double of a value for which ``exact_decimal`` is NULL, else NULL."""
    return F.when(exact_decimal(c).isNull(), c.cast("double"))


def utc_time(c: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.ffffff]' as a UTC instant, else NULL.

    The explicit zone suffix makes the result independent of the session
    time zone; impossible dates such as Feb 30 give NULL.
    """
    return F.when(
        F.coalesce(c.rlike(TIME_PATTERN), F.lit(False)),
        F.concat(c, F.lit("Z")).try_cast("timestamp"),
    )


def iso_to_space_time(c: Column) -> Column:
    """Feed time normalisation: every 'T' becomes a space, every 'Z' is removed."""
    return F.translate(c, "TZ", " ")


def utc_text(c: Column) -> Column:
    """A timestamp as UTC text ``yyyy-MM-dd HH:mm:ss.SSSSSS``.

    Built by adding the time since 1970 to a time without zone, so hours that
    the session zone skips or repeats come out right.
    """
    seconds = (F.unix_micros(c).cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    text = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def utc_hour(c: Column) -> Column:
    """The instant truncated to its UTC hour (independent of the session zone)."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / hour_us) * hour_us)


def hour_folder(c: Column) -> Column:
    """UTC hour folder name such as ``2026-03-04--13`` for result files."""
    text = utc_text(c)
    return F.concat(F.substring(text, 1, 10), F.lit("--"), F.substring(text, 12, 2))
