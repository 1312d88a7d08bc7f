"""Numeric parsing of dirty strings and exact ratios, independent of Spark's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_replace,
    try_divide,
    when,
)

DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_DOUBLE_PATTERN = rf"\A\s*+(?:{DECIMAL_PATTERN}|NaN|[+-]?Infinity)\s*+\z"
_DECIMAL_PARTS_PATTERN = r"\A\s*+(?<sign>[+-]?)(?=\.?\d)(?<whole>\d*+)(?:\.\d*+)?\s*+\z"


def lenient_double(text: Column) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity as a double; otherwise return null.

    The pattern rejects formats that a plain cast accepts, such as `96f` and `0x1p3`.
    """
    return when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def any_double(text: Column) -> Column:
    """Cast to double, or null if invalid. Spark's cast also accepts `96f`, `0x1p3` and `inf`."""
    return text.try_cast("double")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def finite_double(text: Column) -> Column:
    """Parse like `lenient_double`, but also return null for NaN and infinite values."""
    return finite_or_null(lenient_double(text))


def lenient_int(text: Column) -> Column:
    """Parse a signed decimal as a 32-bit integer, truncating any fraction; null if invalid."""
    integer_part = regexp_replace(text, _DECIMAL_PARTS_PATTERN, "${sign}0${whole}")
    return when(text.rlike(_DECIMAL_PARTS_PATTERN), integer_part.try_cast("int"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def ratio(dividend: Column, divisor: Column) -> Column:
    """Perform floating-point division, returning null for a zero divisor."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """Compute 100 * part / whole for two counts, rounded half up to two decimal places.

    Rounding uses integer arithmetic to avoid precision loss on large counts.
    """
    part = part.cast("decimal(19,0)")
    whole = whole.cast("decimal(19,0)")
    basis_points = integer_divide(part * 20_000 + whole, when(whole != 0, whole * 2))
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")


def add_known(left: Column, right: Column) -> Column:
    """Add two columns, ignoring nulls like the `sum` aggregate."""
    return coalesce(left + right, left, right)
