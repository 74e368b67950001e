"""Casts with explicit strictness.

ANSI mode makes a bad cast throw wherever Catalyst happens to evaluate it.
Instead, values convert through ``try_`` functions, and strictness is an
explicit check of what did not convert (``does_not_convert``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted as numbers and integers by the strict checks.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
INTEGER = r"^-?\d+\z"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"

# The Unix epoch as wall-clock text.
EPOCH = "1970-01-01 00:00:00"


def flag_to_boolean(text: Column, true_text: str = "True") -> Column:
    """True only for the exact text ``true_text``; anything else, null included, is false."""
    return text.eqNullSafe(F.lit(true_text))


def lenient_double(text: Column) -> Column:
    """Text to double; text that is not a number gives null."""
    return F.when(F.trim(text).rlike(DECIMAL_NUMBER), F.trim(text).try_cast("double"))


def number_to_bigint(text: Column) -> Column:
    """Numeric text ("13", "13.0", "1.3e1") to bigint; other text gives null."""
    d = lenient_double(text)
    return F.when(d.isNotNull(), F.trim(text).try_cast("decimal(38,6)").try_cast("bigint"))


def whole_number_to_bigint(text: Column) -> Column:
    """Numeric text without a fraction ("13", "13.0", "1.3e1") to bigint.

    Other text, fractions and numbers outside the range of bigint give null.
    """
    number = F.when(F.trim(text).rlike(DECIMAL_NUMBER), F.trim(text).try_cast("decimal(38,18)"))
    return F.when(number == F.floor(number), number.try_cast("bigint"))


def integer_to_bigint(text: Column) -> Column:
    """Integer text ("-12", "30000000") to bigint; other text gives null."""
    return F.when(text.rlike(INTEGER), text.try_cast("bigint"))


def iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text to a date; other text or an impossible date gives null."""
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def does_not_convert(text: Column, convert: Callable[[Column], Column]) -> Column:
    """True for a non-null text that ``convert`` turns into null."""
    return text.isNotNull() & convert(text).isNull()


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds to a timestamp without time zone, in UTC wall-clock time.

    The result does not depend on the session time zone: it is 1970-01-01
    00:00:00 plus that many seconds.
    """
    return F.timestamp_add("SECOND", seconds, F.lit(EPOCH).cast("timestamp_ntz"))


def epoch_seconds_to_utc_date(seconds: Column) -> Column:
    """The UTC calendar day of epoch seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def cast_lenient(text: Column, default: float | None = None) -> Column:
    """Text to double; text that is not a number, or is empty, gives ``default``."""
    return F.coalesce(lenient_double(text), F.lit(default).cast("double"))
