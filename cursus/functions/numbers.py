"""Numeric parsing for dirty data. These expressions never raise on malformed input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cursus.functions.text import strip

# Validate with a regex because Spark's casts also accept "1d", "inf" and hexadecimal forms.
_DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
# Fast path for typical values, which need no magnitude check.
_PLAIN_DECIMAL_PATTERN = r"^[0-9]{1,12}(?:\.[0-9]*)?\z"

_MIN_MAGNITUDE = 1e-9
_MAX_MAGNITUDE = 1e12


def from_french(text: Column | str) -> Column:
    """Normalize French number formatting: ``1 970,5`` becomes ``1970.5``."""
    return F.replace(F.replace(strip(text), F.lit(","), F.lit(".")), F.lit(" "))


def number(text: Column) -> Column:
    """Parse a decimal string as a double. Returns null if it is invalid or out of range."""
    is_number = text.rlike(_PLAIN_DECIMAL_PATTERN) | (
        F.abs(_parse_double(text)) < math.inf
    )
    return F.when(is_number, text.cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a :func:`number` and truncate it to an integer. Returns null on 32-bit overflow."""
    return _parse_double(text).try_cast("int")


def is_integer(text: Column) -> Column:
    """Check whether the text is a number with no decimal point or exponent."""
    return text.rlike(_INTEGER_PATTERN)


def parse_decimal(text: Column, places: int) -> Column:
    """Parse a :func:`number` directly as a decimal, rounding half away from zero.

    Casting via a double would misround values such as 100.00499999999999999. Magnitudes above
    10^12, which fit no stored column, are returned as 10^12 so that range checks still catch them.
    """
    decimal_type = f"decimal({13 + places},{places})"
    magnitude = F.abs(_parse_double(text))
    in_range = text.rlike(_PLAIN_DECIMAL_PATTERN) | magnitude.between(
        _MIN_MAGNITUDE, _MAX_MAGNITUDE
    )
    saturated = F.least(magnitude, F.lit(_MAX_MAGNITUDE)).cast(decimal_type)
    return F.when(in_range, text.cast(decimal_type)).when(
        magnitude < math.inf, saturated
    )


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``. Nulls are preserved."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _parse_double(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))
